"""DataFrame size estimates and session limits for broadcasts and shuffles."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NullType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Per-task size limit for a join's hash table, which cannot spill.
HASH_TABLE_BYTES = 64 << 20
# Broadcast limit for tables that do not grow with the fact table. Applies even when auto-broadcast is disabled.
SMALL_TABLE_BYTES = 8 << 20
# The equivalent limit for plan tables with one small row per file or per million rows; fits a few million entries.
PLAN_BYTES = 256 << 20
# Keys are hash-partitioned, so several small splits per partition even out the skew from collisions.
PIECES_PER_PARTITION = 8

# Safety factor, since Spark can only estimate the on-disk size of the selected columns.
_STORED_MARGIN = 4
_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 16
_FIXED_WIDTH = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
    NullType,
)
_SIZE_SETTING = re.compile(r"(-?\d+)([kmgtp]?)b?")
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of splits a shuffle is divided into. A key larger than one split is a heavy hitter."""
    return PIECES_PER_PARTITION * get_shuffle_partitions(spark)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if auto-broadcast is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = _SIZE_SETTING.fullmatch(threshold.strip().lower()).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def decoded_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of ``df`` in bytes, in a single pass without shuffling its rows.

    Spark's own estimate is based on file size, which compression can make
    hundreds of times smaller than the in-memory size.
    """
    return df.agg(F.sum(row_bytes(df.schema))).first()[0] or 0


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether ``df`` fits in ``max_bytes``, which defaults to the session's broadcast threshold.

    An unfiltered table whose on-disk size is already several times the limit is rejected without a scan.
    """
    max_bytes = broadcast_limit(df.sparkSession) if max_bytes is None else max_bytes
    return (
        max_bytes > 0
        and _estimate_scan_bytes(df) <= _STORED_MARGIN * max_bytes
        and decoded_bytes(df) <= max_bytes
    )


def fits_hash_tables(
    df: DataFrame, keys: Sequence[str], max_bytes: int = HASH_TABLE_BYTES
) -> bool:
    """Return whether every partition of ``df`` would fit in ``max_bytes`` after a shuffle on ``keys``."""
    partition_id = pmod(F.hash(*keys), lit(get_shuffle_partitions(df.sparkSession)))
    partition_sizes = df.groupBy(partition_id).agg(
        F.sum(row_bytes(df.schema)).alias("bytes")
    )
    return partition_sizes.filter(col("bytes") > max_bytes).isEmpty()


def row_bytes(schema: StructType) -> Column:
    """Return an expression for the in-memory size, in bytes, of a row with ``schema``."""
    size = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema)).cast("long")
    for field in schema:
        if not isinstance(field.dataType, _FIXED_WIDTH):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size


def _estimate_scan_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a projected file scan, or 0 for other plans, which may have far fewer rows."""
    plan = node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() == "Project":
        node = node.child()
    return (
        int(str(plan.stats().sizeInBytes()))
        if node.nodeName() == "LogicalRelation"
        else 0
    )
