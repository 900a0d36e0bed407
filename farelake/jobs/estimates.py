"""Low-cost estimates for sizing joins and partition layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.ranking import exact_percentiles
from farelake.operators.sketches import (
    estimate_distinct_keys,
    find_heavy_hitters,
    estimate_key_counts,
)
from farelake.sources.landing import MONTH_COLUMN
from farelake.trips.columns import rename_to_trip_count, trip_duration
from farelake.trips.schema import ROUTE
from farelake.trips.tables import read_trips

DURATION_PERCENTILES = (1, 25, 50, 75, 99)


def sampled_vendor_counts(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Estimate trip counts per vendor from a sample, as a cheap check for skew.

    Each trip is sampled with probability 1 / ``one_in``, and ``estimated_trips`` extrapolates the sample count.
    Rare vendors may be missed.
    """
    counts = estimate_key_counts(
        read_trips(spark, data_dir), ["vendorid"], one_in, seed
    )
    return counts.withColumnRenamed("estimated_rows", "estimated_trips")


def approx_hot_routes(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find all heavy-hitter routes with at least ``share`` of the trips, without counting every route.

    Trips with a null zone are ignored. The error in ``estimated_trips`` is at most ``share`` / 4 of the
    trips, and routes below ``share`` / 2 are never returned.
    """
    routes = find_heavy_hitters(read_trips(spark, data_dir), ROUTE, share)
    return routes.withColumnRenamed("estimated_rows", "estimated_trips")


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pickup zones and routes per monthly file, plus an overall row with a null month.

    The estimates help size joins and partition layouts, and have a standard error below one percent. Null zones
    are not counted. ``trip_count`` is exact.
    """
    keys = {"pickup_zones": ["pulocationid"], "routes": ROUTE}
    return rename_to_trip_count(
        estimate_distinct_keys(
            read_trips(spark, data_dir, with_month=True), MONTH_COLUMN, keys
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five trip duration percentiles per vendor.

    Returns one row per vendor and ``pct``. Only trips with both timestamps are used and counted in ``trip_count``.

    Percentiles are computed from a histogram with one-second buckets. Unlike a quantile sketch, this is
    exact and does not require a single-task merge for the skewed vendor.
    """
    trips = read_trips(spark, data_dir).withColumn("duration_seconds", trip_duration())
    return rename_to_trip_count(
        exact_percentiles(trips, ["vendorid"], "duration_seconds", DURATION_PERCENTILES)
    )
