"""Sketch-based estimates for keys whose cardinality is too high to count exactly.

Each task builds a fixed-size sketch of its rows, and only the sketches are shuffled. They are merged in two
stages, via ``MERGE_BUCKETS`` buckets, so that no task has to merge one sketch per input file.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    split,
    stack,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from farelake.functions.keys import all_of
from farelake.operators.frequencies import count_by_key
from farelake.operators.salting import drop_null_keys
from farelake.sources.literals import create_literal_df

MERGE_BUCKETS = 256

# 2**15 HyperLogLog registers give a standard error of 0.6 percent.
_HLL_BITS = 15
# The error of a frequent-items sketch with m counters is at most this factor times row_count / m.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_key_counts(
    df: DataFrame, keys: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample rows with probability ``1 / one_in``; return ``sampled_rows`` and ``estimated_rows`` per sampled key."""
    counts = count_by_key(df.select(*keys).sample(1 / one_in, seed), keys)
    sampled_rows = col("row_count")
    return counts.select(
        *keys,
        sampled_rows.alias("sampled_rows"),
        (sampled_rows * one_in).alias("estimated_rows"),
    )


def find_heavy_hitters(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Return every integer key that accounts for at least ``share`` of the rows, with its ``estimated_rows``.

    Rows with a null key are ignored. Regardless of row order, the estimation error is at most ``share / 4``
    of the rows, and no key with less than ``share / 2`` of the rows is returned.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must lie above 0 and at most at 1, got {share}")
    if not all(isinstance(df.schema[key].dataType, IntegralType) for key in keys):
        raise TypeError(f"keys must be integer columns, got {df.select(*keys).dtypes}")
    num_counters = lit(math.ceil(_FREQUENT_ITEMS_ERROR / (share / 4)))
    # The sketch does not support structs, so encode the composite key as a single string.
    encoded_key = concat_ws(" ", *(col(key).cast("string") for key in keys))
    items = drop_null_keys(df, keys).select(encoded_key.alias("item"), _lane())
    partial_sketches = items.groupBy("_lane").agg(
        call_function("approx_top_k_accumulate", col("item"), num_counters).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # Group by a constant: a global aggregate makes every empty task merge zero sketches, which Spark cannot do.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("rows").alias("rows"),
    )
    estimates = merged.select(
        "rows",
        inline(call_function("approx_top_k_estimate", col("sketch"), num_counters)),
    )
    key_parts = split("item", " ")
    return estimates.filter(col("count") >= col("rows") * share * 0.75).select(
        *(
            key_parts[i].cast(df.schema[key].dataType).alias(key)
            for i, key in enumerate(keys)
        ),
        col("count").alias("estimated_rows"),
    )


def estimate_distinct_keys(
    df: DataFrame, group_col: str, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate distinct key counts per ``group_col`` value, plus a grand total row where ``group_col`` is null.

    ``keys`` maps each output column to its key columns; keys with a null in any column are not counted.
    ``row_count`` is exact. The total merges the per-group sketches to avoid a second scan.
    """
    key_hashes = [
        when(
            all_of(col(column).isNotNull() for column in key_cols), xxhash64(*key_cols)
        ).alias(name)
        for name, key_cols in keys.items()
    ]
    partial_sketches = (
        df.select(group_col, *key_hashes, _lane())
        .groupBy(group_col, "_lane")
        .agg(
            count("*").alias("row_count"),
            *(hll_sketch_agg(name, _HLL_BITS).alias(name) for name in keys),
        )
    )
    grouping_sets = stack(lit(2), group_col, lit(False), lit(None), lit(True)).alias(
        group_col, "_whole"
    )
    # Ensure that an empty input still produces a grand total row.
    zero_total = create_literal_df(
        df.sparkSession, [(True, 0)], "_whole boolean, row_count bigint"
    )
    estimates = (hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys)
    return (
        partial_sketches.select(grouping_sets, "row_count", *keys)
        .unionByName(zero_total, allowMissingColumns=True)
        .groupBy(group_col, "_whole")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
        .drop("_whole")
    )


def _lane() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("_lane")
