"""Exact ranks and percentiles that never sort a whole table or group in one task.

Both operate on counts per distinct value, so ties collapse to a single row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
)

from farelake.functions.arithmetic import ceil_div, int_div
from farelake.operators.frequencies import count_by_key, value_counts
from farelake.operators.joins import lookup_join
from farelake.operators.salting import with_row_tag
from farelake.plans.sizing import get_shuffle_partitions
from farelake.sources.literals import create_literal_df
from farelake.sources.workspace import materialize

BLOCK_BITS = 16

_TAG = "_rank_tag"
_RANK = "_rank"
_BAND = "_rank_band"


def rank_descending(
    df: DataFrame,
    value: str,
    name: str = "rank",
    tag: Column | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Sort by ``value`` descending and prepend a bigint rank column called ``name``.

    NaN sorts first and null last. Ties share a rank and leave a gap after it. The target partition is
    derived from the rank, so rows are shuffled once with no sampling pass. Tied rows are spread across
    their shared positions by a row tag (see ``with_row_tag``) to keep partitions balanced.
    Ranks are computed per distinct value and joined back; see ``lookup_join`` for ``broadcast_bytes``.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        _with_rank_and_bucket(df, value, num_partitions, tag, broadcast_bytes)
        .repartitionById(num_partitions, _BAND)
        .select(col(_RANK).alias(name), *df.columns)
        .sortWithinPartitions(name)
    )


def with_quantile_bucket(
    df: DataFrame,
    value: str,
    num_buckets: int,
    name: str,
    tag: Column | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Assign each row to one of ``num_buckets`` roughly equal-sized buckets, in ``rank_descending`` order."""
    return (
        _with_rank_and_bucket(df, value, num_buckets, tag, broadcast_bytes)
        .drop(_RANK)
        .withColumnRenamed(_BAND, name)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of the integer ``weight``, ordered by ``order_by``, which must have no ties."""
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    return _running_total_with_offsets(
        partitioned,
        _collect_partition_totals(partitioned, weight),
        order_by,
        weight,
        name,
    )


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Compute percentiles of the integer column ``value``: one row per group and ``pct``, with ``row_count``.

    Uses the nearest-rank method: the percentile is at position ceil(n * pct / 100) among a group's n
    non-null values in ascending order. Values are bucketed into blocks of ``2 ** BLOCK_BITS``. One
    window runs over a group's blocks and another over a block's values, so neither has to sort all
    of a group's values.
    """
    if not percents or not all(0 < percent <= 100 for percent in percents):
        raise ValueError(f"percents must lie between 1 and 100, got {percents}")
    counts = value_counts(df, value, by).select(
        *by,
        shiftright(value, BLOCK_BITS).alias("_block"),
        value,
        col("row_count").alias("_rows"),
    )
    num_rows = col("_rows")
    group_window = Window.partitionBy(*by).orderBy("_block")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Each block gets a header row with its row offset and the group size. The header's null value
    # sorts first, so a running sum over the block gives positions within the group.
    headers = (
        counts.groupBy(*by, "_block")
        .agg(F.sum(num_rows).alias("_rows"))
        .select(
            *by,
            "_block",
            (F.sum(num_rows).over(group_window) - num_rows).alias("_rows"),
            F.sum(num_rows).over(full_group_window).alias("row_count"),
        )
    )
    block_window = (
        Window.partitionBy(*by, "_block")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_counts = counts.unionByName(
        headers, allowMissingColumns=True
    ).withColumns(
        {
            "_last_place": F.sum(num_rows).over(block_window),
            "row_count": F.max("row_count").over(block_window),
        }
    )
    target_rank = ceil_div(col("row_count") * col("pct"), 100)
    return (
        cumulative_counts.filter(col(value).isNotNull())
        .withColumn("pct", explode(lit(list(percents))))
        .filter(
            target_rank.between(col("_last_place") - num_rows + 1, col("_last_place"))
        )
        .select(*by, "pct", "row_count", value)
    )


def _with_rank_and_bucket(
    df: DataFrame,
    value: str,
    num_buckets: int,
    tag: Column | None,
    broadcast_bytes: int | None,
) -> DataFrame:
    ranks, non_null_count, null_count = _rank_distinct_values(df, value)
    ranked = lookup_join(
        with_row_tag(df, _TAG, tag), ranks, [value], "left", col(_TAG), broadcast_bytes
    )
    rank = coalesce(_RANK, lit(non_null_count + 1))
    tie_count = coalesce("_ties", lit(null_count))
    bucket = int_div(
        (rank - 1 + pmod(_TAG, tie_count)) * num_buckets, non_null_count + null_count
    )
    return ranked.select(
        *df.columns, rank.alias(_RANK), bucket.cast("int").alias(_BAND)
    )


def _rank_distinct_values(df: DataFrame, value: str) -> tuple[DataFrame, int, int]:
    """Return the rank and tie count of each distinct non-null value, plus the non-null and null row counts."""
    partitioned = count_by_key(df, [value]).repartitionByRange(desc(value))
    num_rows = col("row_count")
    counts = materialize(
        partitioned.withColumn(
            "_range", when(col(value).isNotNull(), spark_partition_id())
        )
    )
    partition_totals = _collect_partition_totals(counts, num_rows)
    null_count = partition_totals.pop(None, 0)
    cumulative_counts = _running_total_with_offsets(
        counts, partition_totals, [desc(value)], num_rows, "_through"
    )
    ranks = cumulative_counts.select(
        value, (col("_through") - num_rows + 1).alias(_RANK), num_rows.alias("_ties")
    )
    return ranks, sum(partition_totals.values()), null_count


def _collect_partition_totals(df: DataFrame, weight: Column) -> dict[int | None, int]:
    """Collect the sum of ``weight`` to the driver, with one entry per shuffle partition."""
    return dict(df.groupBy("_range").agg(F.sum(weight)).collect())


def _running_total_with_offsets(
    df: DataFrame,
    totals: Mapping[int, int],
    order_by: Sequence[Column | str],
    weight: Column,
    name: str,
) -> DataFrame:
    """Add a running total within each range partition, offset by the ``totals`` of the preceding partitions."""
    prefix_sums = [0, *accumulate(totals[index] for index in sorted(totals))]
    offsets = create_literal_df(
        df.sparkSession, zip(sorted(totals), prefix_sums), "_range int, _before bigint"
    )
    running_total = col("_before") + F.sum(weight).over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        df.join(broadcast(offsets), "_range")
        .withColumn(name, running_total)
        .drop("_range", "_before")
    )
