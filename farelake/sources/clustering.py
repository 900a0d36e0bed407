"""Cluster an unpartitioned dataset by two keys, so that a filter on either skips most files using min/max statistics.

This suits keys whose cardinality is too high for directory partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, stack

from farelake.functions.keys import position_hash
from farelake.operators.ranking import with_quantile_bucket, with_running_total
from farelake.plans.sizing import SMALL_TABLE_BYTES
from farelake.sources.compaction import CompactionError
from farelake.sources.datasets import write_dataset

# Target this fraction of the per-file row limit, so that few tasks overflow into a second, small file.
TARGET_FILL = 0.8


def cluster_dataset(
    df: DataFrame,
    path: str,
    first_key: Column,
    second_key: Column,
    max_file_rows: int,
    mode: str = "error",
) -> DataFrame:
    """Rewrite the Parquet scan ``df`` to ``path``, clustered by two keys, and return the result.

    Uses sort-tile-recursive packing: for n files, rows are split into sqrt(n) equal buckets by ``first_key``, and
    each bucket into files by ``second_key``. A value of either key then falls in the min/max range of about sqrt(n)
    files, in addition to those it fills. Hot values are split like any other range of rows. ``first_key`` should
    have the lower cardinality. Raises ``CompactionError`` if the row count has changed.
    """
    if max_file_rows < 1:
        raise ValueError(f"max_file_rows must be at least 1, got {max_file_rows}")
    row_count = df.count()
    num_files = max(1, math.ceil(row_count / (TARGET_FILL * max_file_rows)))
    keyed_df = df.withColumns(
        {"_first": first_key, "_second": second_key, "_tag": position_hash()}
    )
    bucketed_df = with_quantile_bucket(
        keyed_df,
        "_first",
        round(math.sqrt(num_files)),
        "_band",
        col("_tag"),
        SMALL_TABLE_BYTES,
    )
    clustered_df = bucketed_df.repartitionByRange(
        num_files, "_band", "_second", "_tag"
    ).sortWithinPartitions("_band", "_second")
    written_df = write_dataset(
        clustered_df.select(*df.columns), path, mode=mode, max_file_rows=max_file_rows
    )
    if (written_count := written_df.count()) != row_count:
        raise CompactionError(
            f"{row_count} rows became {written_count} while clustering into {path}"
        )
    return written_df


def files_to_open(df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Return ``row_count`` and ``files_to_open`` for each ``filter_key`` and ``value`` in a Parquet scan.

    A file must be opened if its min/max range includes the value or, for null, if it contains a null. Files are
    counted with a sweep line over the values, which avoids a range join. All ``keys`` must have the same type.
    """
    stack_args = [arg for name, key in keys.items() for arg in (lit(name), key)]
    stacked = stack(lit(len(keys)), *stack_args).alias("filter_key", "value")
    # Aggregate first so that each window partition holds only the distinct values of one file.
    counts = (
        df.select("_metadata.file_path", stacked)
        .groupBy("file_path", "filter_key", "value")
        .count()
    )
    file_window = Window.partitionBy("file_path", "filter_key")
    value = col("value")
    bounds = {
        "opens": F.min(value).over(file_window),
        "closes": F.max(value).over(file_window),
    }
    value_stats = (
        counts.withColumns(
            {name: value.isNull() | (value == bound) for name, bound in bounds.items()}
        )
        .groupBy("filter_key", "value")
        .agg(
            F.sum("count").alias("row_count"),
            *(count_if(name).alias(name) for name in bounds),
        )
    )
    running_totals = with_running_total(
        value_stats, ["filter_key", "value"], col("opens") - col("closes"), "still_open"
    )
    return running_totals.selectExpr(
        "filter_key", "value", "row_count", "still_open + closes AS files_to_open"
    )
