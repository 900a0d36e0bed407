"""Exact statistics per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from farelake.operators.ranking import exact_percentiles


def describe_groups(
    df: DataFrame, key: str, distinct: str, value: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute ``row_count``, the ``distinct_values`` count of column ``distinct``, and percentiles of ``value`` per ``key``.

    ``percents`` maps output column names to percentiles; see ``exact_percentiles``. Null keys form their own
    group, while null values are ignored. Percentiles are null for a group with no non-null values.

    Two column-pruned scans pre-aggregate counts per value before any shuffle. No group is held in memory, and every step can spill.
    """
    totals = df.groupBy(key).agg(
        count("*").alias("row_count"), count_distinct(distinct).alias("distinct_values")
    )
    percentiles = (
        exact_percentiles(df, [key], value, list(percents.values()))
        .groupBy(col(key).alias("_key"))
        .agg(
            *(
                F.max(when(col("pct") == percent, col(value))).alias(name)
                for name, percent in percents.items()
            )
        )
    )
    return totals.join(percentiles, col(key).eqNullSafe(col("_key")), "left").drop(
        "_key"
    )
