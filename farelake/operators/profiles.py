"""Column profiles, each computed in a single table scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from farelake.functions.arithmetic import is_finite
from farelake.operators.frequencies import count_by_key


def profile_measures(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and measure (``column_name``) with ``row_count`` and summary statistics.

    Values counted in ``null_count`` and ``non_finite_count`` are excluded from ``negative_count``,
    ``min_value``, ``max_value`` and ``mean_value``. Measures are unpivoted after aggregation to
    avoid multiplying the input rows.
    """
    profiles = array(*(_measure_statistics(name) for name in measures))
    wide = df.groupBy(*by).agg(
        count("*").alias("row_count"), profiles.alias("_profiles")
    )
    return wide.select(*by, "row_count", inline("_profiles")).select(
        *by, "column_name", "row_count", "statistics.*"
    )


def profile_key_skew(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Measure the skew of each ``candidate`` key column, treating nulls as one group.

    Returns the number of ``groups``, the exact group sizes ``null_rows``, ``largest_rows`` and
    ``median_rows`` (the lower median), and ``skew_ratio``, the largest size divided by the median.
    Candidates of mixed types are cast to string, which is slower.
    """
    keys = df.select(*candidates)
    if len({field.dataType for field in keys.schema}) > 1:
        keys = keys.select(*(col(name).cast("string") for name in candidates))
    key_counts = count_by_key(
        keys.unpivot([], list(candidates), "candidate", "key"), ["candidate", "key"]
    )
    group_size = col("row_count")
    size_histogram = key_counts.groupBy("candidate", group_size).agg(
        count("*").alias("groups"),
        F.max(when(col("key").isNull(), group_size).otherwise(0)).alias("null_rows"),
    )
    # With n rows there are fewer than sqrt(2n) distinct group sizes, so these windows stay small.
    window = Window.partitionBy("candidate")
    reaches_median = 2 * F.sum("groups").over(window.orderBy(group_size)) >= F.sum(
        "groups"
    ).over(window)
    return (
        size_histogram.withColumn("past_half", reaches_median)
        .groupBy("candidate")
        .agg(
            F.sum("groups").alias("groups"),
            F.max("null_rows").alias("null_rows"),
            F.max(group_size).alias("largest_rows"),
            F.min(when(col("past_half"), group_size)).alias("median_rows"),
        )
        .withColumn("skew_ratio", col("largest_rows") / col("median_rows"))
    )


def _measure_statistics(col_name: str) -> Column:
    value = col(col_name).cast("double")
    finite_value = when(is_finite(value), value)
    statistics = struct(
        (count("*") - count(value)).alias("null_count"),
        (count(value) - count(finite_value)).alias("non_finite_count"),
        count_if(finite_value < 0).alias("negative_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        avg(finite_value).alias("mean_value"),
    )
    return struct(lit(col_name).alias("column_name"), statistics.alias("statistics"))
