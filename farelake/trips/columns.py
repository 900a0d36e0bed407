"""Derived columns and report definitions for trips in the standard schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farelake.functions.times import duration_seconds
from farelake.operators.reports import Report
from farelake.trips.schema import DROPOFF, PICKUP

LARGEST_VENDOR = 2

FARE_BY_PAYMENT = Report(
    "fare_by_payment", key="payment_type", measure="fare_amount", statistic="sum"
)
DISTANCE_BY_RATE = Report(
    "distance_by_rate", key="ratecodeid", measure="trip_distance", statistic="mean"
)
REPORTS = (FARE_BY_PAYMENT, DISTANCE_BY_RATE)


def trip_count() -> Column:
    """Count the trips in a group, including duplicates."""
    return count("*").alias("trip_count")


def fare_total() -> Column:
    """Sum the fares in a group. The result is null if there are no non-null fares."""
    return F.sum("fare_amount").alias("fare_total")


def trip_duration() -> Column:
    """Return drop-off minus pickup time in whole wall-clock seconds. The result can be negative."""
    return duration_seconds(col(PICKUP), col(DROPOFF))


def with_duration(trips: DataFrame) -> DataFrame:
    """Add the ``trip_duration`` column."""
    return trips.withColumn("trip_duration", trip_duration())


def filter_by_vendor(trips: DataFrame, vendor_id: int) -> DataFrame:
    """Return the trips for the given vendor."""
    return trips.filter(col("vendorid") == vendor_id)


def build_report_base(trips: DataFrame, vendor_id: int) -> DataFrame:
    """Return one vendor's trips with only the report columns and duration, to keep the cache small."""
    report_columns = (
        name for report in REPORTS for name in (report.key, report.measure)
    )
    return with_duration(filter_by_vendor(trips, vendor_id)).select(
        *report_columns, "trip_duration"
    )


def rename_to_trip_count(df: DataFrame) -> DataFrame:
    """Rename an operator's generic ``row_count`` column to ``trip_count``."""
    return df.withColumnRenamed("row_count", "trip_count")
