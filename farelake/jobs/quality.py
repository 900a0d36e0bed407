"""Data quality checks on source files: schema drift, invalid values, late-arriving data and duplicates."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit
from pyspark.sql.types import DataType

from farelake.concurrency import map_concurrently
from farelake.functions.times import month_number
from farelake.operators.frequencies import duplicate_count_histogram
from farelake.operators.profiles import profile_measures
from farelake.operators.replication import repeat_for_each
from farelake.operators.schema import count_unconvertible, union_all
from farelake.sources.datasets import write_noop, read_with_merged_schema
from farelake.sources.landing import EXPECTED_MONTHS, MONTH_COLUMN, SOURCE_COLUMN
from farelake.sources.literals import create_literal_df
from farelake.trips.columns import rename_to_trip_count, trip_count
from farelake.trips.schema import MEASURES, PICKUP, TRIP_SCHEMA
from farelake.trips.tables import (
    ALL_LAYOUTS,
    read_all_trips,
    read_lookup,
    read_tables,
    read_trips,
    table_path,
)

log = logging.getLogger(__name__)


def preview_trips(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return up to ``rows`` arbitrary trips in the standard schema; the scan stops at the limit."""
    return read_trips(spark, data_dir).limit(rows)


def dry_run_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that every trip row and column is readable by writing to a no-op sink.

    Returns one row with counts of trips, null cells and rows containing a null. Logs the elapsed time.
    """
    trips = read_trips(spark, data_dir)
    null_count = col("nulls")
    start_time = time.perf_counter()
    metrics = write_noop(
        trips.withColumn(
            "nulls", sum(isnull(name).cast("int") for name in trips.columns)
        ),
        null_cells=F.sum(null_count),
        rows_with_null=count_if(null_count > 0),
    )
    log.info(
        "read %d trips through in %.1f s",
        metrics["row_count"],
        time.perf_counter() - start_time,
    )
    counts = (
        metrics["row_count"],
        metrics["null_cells"] or 0,
        metrics["rows_with_null"],
    )
    return create_literal_df(
        spark, [counts], "trip_count bigint, null_cells bigint, rows_with_null bigint"
    )


def read_merged_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read two compatible layouts with schema merging and count non-null values per month in the differing columns.

    The merged schema has every column in the Parquet footers of ``trips`` and ``trips_incomplete``. Columns
    missing from a file are read as null, so the counts show which months contain each column.
    """
    merged_df = read_with_merged_schema(
        spark, table_path(data_dir, "trips"), table_path(data_dir, "trips_incomplete")
    )
    return merged_df.groupBy(MONTH_COLUMN).agg(
        trip_count(),
        count("fare_amount").alias("with_fare"),
        count("Airport_fee").alias("with_airport_fee"),
        count("app_booked").alias("with_app_booked"),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each layout differs from the standard schema and how ingestion handles each column.

    Returns one row per layout and column. ``action`` is ``keep``, ``convert``, ``fill`` (with nulls),
    ``drop`` or ``missing`` (a required column is absent, making the layout unusable).

    Each layout's schema is merged from all of its Parquet footers, which are read on the executors.
    """
    schemas = map_concurrently(
        spark,
        lambda name: read_with_merged_schema(spark, table_path(data_dir, name)).schema,
        ALL_LAYOUTS,
    )
    rows = [
        (
            name,
            match.name,
            match.source_name,
            _format_data_type(match.source_type),
            _format_data_type(match.target_type),
            match.action,
        )
        for name, schema in zip(ALL_LAYOUTS, schemas)
        for match in TRIP_SCHEMA.match(schema)
        if match.name != MONTH_COLUMN
    ]
    columns = (
        SOURCE_COLUMN,
        "column_name",
        "source_name",
        "source_type",
        "standard_type",
        "action",
    )
    return create_literal_df(
        spark, rows, ", ".join(f"{name} string" for name in columns)
    )


def unconvertible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in the older layouts that would become null during type conversion.

    Returns one row per layout, column and ``raw_value``. Strings are reported verbatim, and floats as ``NaN``
    or ``out_of_range``. See ``functions.conversion`` for the conversion rules.
    """
    tables = read_tables(spark, data_dir, ("trips_wide", "trips_legacy"))
    unconvertible_counts = (
        count_unconvertible(table, TRIP_SCHEMA).select(
            lit(name).alias(SOURCE_COLUMN), "*"
        )
        for name, table in tables.items()
    )
    return rename_to_trip_count(union_all(unconvertible_counts))


def column_profile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure by month to detect data drift that schema checks would miss.

    Returns one row per ``file_month`` and double column across all usable layouts. Nulls and non-finite values
    (NaN, infinity) are counted separately and excluded from the negative count, min, max and mean.
    """
    return rename_to_trip_count(
        profile_measures(read_all_trips(spark, data_dir), MEASURES, by=[MONTH_COLUMN])
    )


def late_trips_by_file(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Report the count and share of each file's trips by months late, relative to the file's month in ``year``.

    This shows which month partitions a load will affect. ``months_late`` is negative for pickups after the
    file's month and null for trips without a pickup time. Erroneous timestamps are not filtered out.
    """
    months_late = col(MONTH_COLUMN).cast("long") + year * 12 - month_number(col(PICKUP))
    trips = read_trips(spark, data_dir, with_month=True)
    counts = trips.groupBy(MONTH_COLUMN, months_late.alias("months_late")).agg(
        trip_count()
    )
    return counts.withColumn(
        "share",
        col("trip_count") / F.sum("trip_count").over(Window.partitionBy(MONTH_COLUMN)),
    )


def repeated_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of duplicate trips per vendor to verify replication or detect files loaded twice.

    Returns one row per vendor and ``copies`` count, with the number of ``distinct_trips`` at that count. Trips
    are duplicates if all columns match, including nulls and NaN, regardless of source file.
    """
    histogram = duplicate_count_histogram(read_trips(spark, data_dir), ["vendorid"])
    return histogram.withColumnRenamed("distinct_rows", "distinct_trips")


def vendor_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded trips for every vendor and month, filling gaps with zero to expose missing data.

    Returns twelve rows per vendor across all usable layouts. Vendors not in the lookup table are excluded.
    """
    counts = (
        read_all_trips(spark, data_dir)
        .groupBy("vendorid", MONTH_COLUMN)
        .agg(trip_count())
    )
    grid = repeat_for_each(
        read_lookup(spark, data_dir, "taxi_vendors"), MONTH_COLUMN, EXPECTED_MONTHS
    )
    return grid.join(counts, ["vendorid", MONTH_COLUMN], "left").select(
        "vendorid",
        "vendorname",
        col(MONTH_COLUMN).cast("int"),
        coalesce("trip_count", lit(0)).alias("trip_count"),
    )


def _format_data_type(data_type: DataType | None) -> str | None:
    return None if data_type is None else data_type.simpleString()
