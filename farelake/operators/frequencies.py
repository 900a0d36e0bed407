"""Exact frequency counts for keys and entire rows.

Counts are partially aggregated before the shuffle, so a hot key shuffles only one row per task.
Null is treated as a regular key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from farelake.sources.workspace import materialize_with_aggregate

# Small enough for a task's counts to fit in the CPU cache, large enough for a hot key to dominate its bucket.
HASH_BUCKETS = 1 << 14
SEARCHED_BUCKETS_PER_KEY = 8


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with its ``row_count``."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def merge_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial or finer-grained ``row_count`` values per key."""
    return counts.groupBy(*keys).agg(F.sum("row_count").alias("row_count"))


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` of each non-null ``value`` per group."""
    return count_by_key(df.filter(col(value).isNotNull()), [*by, value])


def grand_total(df: DataFrame, value: Column | str) -> Column:
    """Return the sum of ``value`` over all of ``df`` as a scalar subquery.

    Unlike an unpartitioned window, this does not move all rows to a single task. If ``df`` is an
    aggregate used in the same query, Spark reuses its shuffle.
    """
    return df.agg(F.sum(value)).scalar()


def key_shares(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with its ``row_count`` and its ``share`` of all rows."""
    counts = count_by_key(df, keys)
    return counts.withColumn(
        "share", col("row_count") / grand_total(counts, "row_count")
    )


def find_top_keys(df: DataFrame, keys: Sequence[str], top: int = 10) -> DataFrame:
    """Return the ``top`` most frequent keys as ``key_rank``, the key columns, ``row_count`` and ``share``.

    Ties are broken by ascending key, nulls last. Each task emits only its local ``top`` keys. The
    denominator of ``share`` is a count of ``df``, which for a Parquet scan reads only the footers.
    """
    return _with_row_share(_rank_top_keys(df, keys, top), df)


def find_top_keys_high_cardinality(
    df: DataFrame, keys: Sequence[str], top: int = 10
) -> DataFrame:
    """Compute ``find_top_keys`` for high-cardinality keys, where partial aggregation barely reduces the shuffle.

    The first pass counts rows in ``HASH_BUCKETS`` hash buckets, and the second counts only the keys in the
    largest buckets. The next largest bucket is an upper bound on the count of any other key. If that bound
    does not rule them all out, as with uniformly distributed keys, this falls back to counting every key.
    """
    bucket = pmod(xxhash64(*keys), lit(HASH_BUCKETS))
    bucket_limit = SEARCHED_BUCKETS_PER_KEY * top
    top_buckets = (
        count_by_key(df.select(bucket.alias("bucket")), ["bucket"])
        .orderBy(desc("row_count"))
        .take(bucket_limit + 1)
    )
    if len(top_buckets) <= bucket_limit:
        return find_top_keys(df, keys, top)
    candidates = df.filter(
        bucket.isin([row.bucket for row in top_buckets[:bucket_limit]])
    )
    exceeds_bound = col("row_count") > top_buckets[bucket_limit].row_count
    top_keys, confirmed_count = materialize_with_aggregate(
        _rank_top_keys(candidates, keys, top), count_if(exceeds_bound)
    )
    return (
        _with_row_share(top_keys, df)
        if confirmed_count == top
        else find_top_keys(df, keys, top)
    )


def find_top_keys_by_period(
    df: DataFrame, period_col: str, keys: Sequence[str], top: int = 10
) -> DataFrame:
    """Compute ``find_top_keys`` for each value of the integer column ``period_col``.

    ``is_new`` is true unless the key was also among the ``top`` keys of the previous period.
    Spark applies the rank limit within each task before shuffling by period.
    """
    counts = count_by_key(df, [period_col, *keys])
    totals = counts.groupBy(col(period_col).alias("_period")).agg(
        F.sum("row_count").alias("_period_rows")
    )
    rank = row_number().over(
        Window.partitionBy(period_col).orderBy(*_frequency_order(keys))
    )
    top_keys = counts.withColumn("key_rank", rank).filter(col("key_rank") <= top)
    prev_top_period = lag(period_col).over(
        Window.partitionBy(*keys).orderBy(period_col)
    )
    return top_keys.join(totals, col(period_col).eqNullSafe(col("_period"))).select(
        period_col,
        "key_rank",
        *keys,
        "row_count",
        (col("row_count") / col("_period_rows")).alias("share"),
        coalesce(prev_top_period + 1 != col(period_col), lit(True)).alias("is_new"),
    )


def compare_key_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for every key on either side, using a single shuffle."""
    combined = left.select(*keys, lit(True).alias("_left")).unionByName(
        right.select(*keys, lit(False).alias("_left"))
    )
    return combined.groupBy(*keys).agg(
        count_if(col("_left")).alias("left_rows"),
        count_if(~col("_left")).alias("right_rows"),
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two tables without a key, returning each distinct row whose ``old_copies`` and ``new_copies`` differ.

    Null equals null, NaN equals NaN and zero equals negative zero.
    """
    counts = compare_key_counts(old_df, new_df, old_df.columns).filter(
        col("left_rows") != col("right_rows")
    )
    return counts.withColumnsRenamed(
        {"left_rows": "old_copies", "right_rows": "new_copies"}
    )


def duplicate_count_histogram(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``distinct_rows`` that occur exactly ``copies`` times, per group."""
    duplicate_counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    return duplicate_counts.groupBy(*by, "copies").agg(
        count("*").alias("distinct_rows")
    )


def _rank_top_keys(df: DataFrame, keys: Sequence[str], top: int) -> DataFrame:
    order = _frequency_order(keys)
    top_keys = count_by_key(df, keys).orderBy(*order).limit(top)
    return top_keys.select(
        row_number().over(Window.orderBy(*order)).alias("key_rank"), "*"
    )


def _with_row_share(counts: DataFrame, df: DataFrame) -> DataFrame:
    return counts.withColumn("share", col("row_count") / count_by_key(df, []).scalar())


def _frequency_order(keys: Sequence[str]) -> list[Column]:
    return [desc("row_count"), *(asc_nulls_last(key) for key in keys)]
