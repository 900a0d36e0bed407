"""Reports on fares, distances and durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, to_date, trunc, try_divide

from farelake.functions.keys import position_hash
from farelake.functions.times import elapsed_seconds, to_instant
from farelake.operators.caching import run_reports_with_cache
from farelake.operators.groups import describe_groups
from farelake.operators.joins import WEIGHED_ONE_IN, balanced_join
from farelake.operators.ranking import rank_descending
from farelake.operators.reports import stack_reports
from farelake.operators.schema import union_all
from farelake.plans.sizing import fits_broadcast
from farelake.sources.datasets import write_dataset
from farelake.sources.workspace import resolve_output_path
from farelake.trips.columns import (
    DISTANCE_BY_RATE,
    FARE_BY_PAYMENT,
    LARGEST_VENDOR,
    REPORTS,
    rename_to_trip_count,
    fare_total,
    filter_by_vendor,
    build_report_base,
    trip_count,
    with_duration,
)
from farelake.trips.lookups import get_lookup_broadcast_threshold
from farelake.trips.schema import DROPOFF, PICKUP
from farelake.trips.tables import read_lookup, read_trips
from farelake.trips.vendors import with_vendor_name


def fare_by_payment_type(
    spark: SparkSession, data_dir: str, vendor: int = LARGEST_VENDOR
) -> DataFrame:
    """Report one vendor's total fare per payment type.

    Reversals and implausible fares are included. A payment type with only null fares has a null total.
    """
    return FARE_BY_PAYMENT.of(
        filter_by_vendor(read_trips(spark, data_dir), vendor), "fare_total"
    )


def distance_by_rate_code(
    spark: SparkSession, data_dir: str, vendor: int = LARGEST_VENDOR
) -> DataFrame:
    """Report one vendor's mean trip distance per rate code.

    Null rate codes form their own group, and null distances are excluded from the mean.
    """
    return DISTANCE_BY_RATE.of(
        filter_by_vendor(read_trips(spark, data_dir), vendor), "mean_distance"
    )


def shared_base_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vendor: int = LARGEST_VENDOR,
) -> DataFrame:
    """Write and return one vendor's fare and distance reports, computed from a shared base DataFrame.

    The base DataFrame is cached while the reports run, so the source is read once. Each report is
    written under its name. In the result, ``code`` is the payment type or rate code, depending on ``report``.
    """
    written_reports = run_reports_with_cache(
        build_report_base(read_trips(spark, data_dir), vendor),
        {report.name: report.of for report in REPORTS},
        lambda name, df: write_dataset(
            df, resolve_output_path(spark, output_dir, name), mode="overwrite"
        ),
    )
    return union_all(
        df.select(lit(name), "*").toDF("report", "code", "value")
        for name, df in written_reports.items()
    )


def vendor_month_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fare and distance reports for every vendor and pickup month in a single scan.

    Returns one row per vendor, ``pickup_month`` (first day of the month), ``report`` and ``code``, including
    null keys. ``value`` is the total fare for a payment type or the mean distance for a rate code.
    """
    trips = read_trips(spark, data_dir).withColumn(
        "pickup_month", trunc(to_date(PICKUP), "month")
    )
    return rename_to_trip_count(
        stack_reports(trips, REPORTS, by=["vendorid", "pickup_month"])
    )


def district_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip counts, fares, distance and duration by vendor name, pickup district and drop-off district.

    Vendors not in the lookup table are excluded. Null or unmatched zones have a null district.
    Durations are in seconds.

    If the zone lookup can be broadcast, no trip rows are shuffled. Otherwise, only the pickup zone is joined
    at trip level, with hot keys salted. Pre-aggregating by pickup district then removes skew from the drop-off join.
    """
    zones = read_lookup(spark, data_dir, "taxi_zones").select("locationid", "district")
    pickup_zones = zones.toDF("pulocationid", "pickup_district")
    dropoff_zones = zones.toDF("dolocationid", "dropoff_district")
    trips = with_duration(read_trips(spark, data_dir))
    if fits_broadcast(zones, get_lookup_broadcast_threshold(spark)):
        enriched_trips = trips.join(
            broadcast(pickup_zones), "pulocationid", "left"
        ).join(broadcast(dropoff_zones), "dolocationid", "left")
        flows = _aggregate_district_flows(enriched_trips, "dropoff_district")
    else:
        enriched_trips = balanced_join(
            trips,
            pickup_zones,
            ["pulocationid"],
            "left",
            position_hash(),
            WEIGHED_ONE_IN,
        )
        flows = _aggregate_district_flows(enriched_trips, "dolocationid").join(
            dropoff_zones.hint("merge"), "dolocationid", "left"
        )
    return (
        with_vendor_name(flows, read_lookup(spark, data_dir, "taxi_vendors"))
        .groupBy("vendorname", "pickup_district", "dropoff_district")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("fare_total").alias("fare_total"),
            try_divide(F.sum("miles"), F.sum("with_miles")).alias("mean_distance"),
            try_divide(F.sum("seconds"), F.sum("with_seconds")).alias("mean_duration"),
        )
    )


def zone_duration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact distinct destination count and the median and 95th-percentile duration per pickup zone.

    Percentiles are discrete (not interpolated), and null for zones where no trip has both timestamps. They and
    the destination count are derived from counts per duration and per destination, so a skewed zone's trips
    are never shuffled to a single task.
    """
    trips = with_duration(read_trips(spark, data_dir))
    percentiles = {"median_seconds": 50, "p95_seconds": 95}
    zone_stats = describe_groups(
        trips,
        "pulocationid",
        distinct="dolocationid",
        value="trip_duration",
        percents=percentiles,
    )
    return rename_to_trip_count(zone_stats).withColumnRenamed(
        "distinct_values", "destinations"
    )


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's duration in whole wall-clock seconds.

    Both timestamps are first truncated to the second. No rows are filtered out, so durations can be zero, negative
    or null. Daylight saving time (DST) transitions are ignored; ``elapsed_trip_durations`` accounts for them.
    """
    return with_duration(
        read_trips(spark, data_dir).select("vendorid", PICKUP, DROPOFF)
    )


def elapsed_trip_durations(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Convert local trip timestamps in time zone ``zone`` to instants and compute the actual elapsed seconds.

    ``elapsed_seconds`` differs from ``trip_duration`` for trips that span a DST transition.
    """
    instants = {
        "picked_up_at": to_instant(col(PICKUP), zone),
        "dropped_off_at": to_instant(col(DROPOFF), zone),
    }
    elapsed = elapsed_seconds(col("picked_up_at"), col("dropped_off_at"))
    return (
        trip_durations(spark, data_dir)
        .withColumns(instants)
        .withColumn("elapsed_seconds", elapsed)
    )


def sort_trips_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and rank all trips by total amount in descending order; ties share a rank.

    ``total_rank`` follows SQL ``RANK`` semantics, with NaN first and nulls last. Ranks are derived from
    counts per amount, so the sort stays balanced across tasks regardless of the number of ties.
    """
    trips = read_trips(spark, data_dir)
    return rank_descending(
        trips,
        "total_amount",
        "total_rank",
        position_hash(),
        get_lookup_broadcast_threshold(spark),
    )


def _aggregate_district_flows(trips: DataFrame, destination_col: str) -> DataFrame:
    """Compute the district report's partial aggregates by vendor, pickup district and ``destination_col``."""
    return trips.groupBy("vendorid", "pickup_district", destination_col).agg(
        trip_count(),
        fare_total(),
        F.sum("trip_distance").alias("miles"),
        count("trip_distance").alias("with_miles"),
        F.sum(col("trip_duration").cast("double")).alias("seconds"),
        count("trip_duration").alias("with_seconds"),
    )
