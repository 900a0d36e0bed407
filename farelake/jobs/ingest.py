"""Ingest monthly trip files with schema drift into the standard schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from farelake.operators.schema import harmonize, union_all
from farelake.sources.ingest import ingest
from farelake.sources.landing import (
    MONTH_COLUMN,
    SOURCE_COLUMN,
    Delivery,
    ResumableLoad,
    find_missing_months,
    find_deliveries_in_tables,
    land_readable_tables,
    build_load_report,
)
from farelake.sources.quarantine import REJECTION_REASON_COLUMN, load_or_quarantine
from farelake.sources.workspace import resolve_output_path
from farelake.trips.columns import fare_total, trip_count
from farelake.trips.schema import PICKUP, TRIP_SCHEMA
from farelake.trips.tables import ALL_LAYOUTS, USABLE_LAYOUTS, read_tables, table_path

log = logging.getLogger(__name__)

REJECTION_REASONS = {
    "vendorid": "bad_vendor",
    PICKUP: "bad_pickup",
    "ratecodeid": "bad_rate_code",
}


def ingest_monthly_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a year of monthly files into one table with the standard trip schema, skipping unloadable months.

    Source tables are first split into monthly files under ``landing``. Logs missing, unreadable and
    incomplete tables and months, as well as the total row count. Raises an error if no file can be loaded.
    """
    deliveries, _ = _land_monthly_files(spark, data_dir, output_dir)
    for month in find_missing_months(deliveries):
        log.warning("skipped month %d: no file was delivered", month)
    trips = ingest(
        spark,
        [delivery.path for delivery in deliveries],
        TRIP_SCHEMA,
        skip_unusable=True,
    ).rows
    log.info("ingested %d trips", trips.count())
    return trips


def ingest_load_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each monthly file's load status (loaded, skipped or absent), skip reason and row counts.

    Returns one row per monthly file of each ``source_table``, plus one for each month that no source
    delivered. A file that lacks required columns is skipped entirely, and ``missing_columns`` lists them.
    An unreadable table is reported as skipped with a null month, and the reason is logged.
    """
    deliveries, unreadable_tables = _land_monthly_files(spark, data_dir, output_dir)
    return build_load_report(spark, deliveries, TRIP_SCHEMA, unreadable_tables)


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load trips that pass type conversion and quarantine the rest with their raw values for repair.

    Returns trip counts and fare totals of the written data by source, month and ``outcome``, which is
    ``loaded`` or the first applicable reason in ``REJECTION_REASONS``.
    """
    tables = read_tables(spark, data_dir, USABLE_LAYOUTS)
    output_path = resolve_output_path(spark, output_dir, "screened_trips")
    load_result = load_or_quarantine(
        spark,
        tables,
        TRIP_SCHEMA,
        output_path,
        [MONTH_COLUMN],
        REJECTION_REASONS,
        mode="overwrite",
    )
    rejected_dfs = (
        harmonize(
            df, TRIP_SCHEMA, [SOURCE_COLUMN, MONTH_COLUMN, REJECTION_REASON_COLUMN]
        )
        for df in load_result.rejected.values()
    )
    all_trips = union_all(
        [
            load_result.loaded.withColumn(REJECTION_REASON_COLUMN, lit("loaded")),
            *rejected_dfs,
        ]
    )
    return all_trips.groupBy(
        SOURCE_COLUMN, MONTH_COLUMN, col(REJECTION_REASON_COLUMN).alias("outcome")
    ).agg(trip_count(), fare_total())


def resume_interrupted_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after_month: int = 7,
) -> DataFrame:
    """Load each monthly file exactly once across several runs, and summarise each file.

    The first run stops after ``stop_after_month``, the second loads the rest, and the third confirms that
    nothing is pending. The only state shared between runs is the ledger stored with the dataset.
    """
    deliveries = find_deliveries_in_tables(
        spark, {name: table_path(data_dir, name) for name in USABLE_LAYOUTS}
    )
    loader = ResumableLoad(
        spark, resolve_output_path(spark, output_dir, "trips_by_delivery"), TRIP_SCHEMA
    )
    initial_batch = [
        delivery for delivery in deliveries if delivery.month <= stop_after_month
    ]
    for batch in (initial_batch, deliveries, deliveries):
        loader.load(batch)
    return (
        loader.read()
        .groupBy(SOURCE_COLUMN, MONTH_COLUMN)
        .agg(
            trip_count(),
            count("vendorid").alias("with_vendor"),
            count(PICKUP).alias("with_pickup"),
            fare_total(),
        )
    )


def _land_monthly_files(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[list[Delivery], list[str]]:
    """Split all readable source tables into monthly files under ``landing``; see ``land_readable_tables``."""
    paths = {name: table_path(data_dir, name) for name in ALL_LAYOUTS}
    return land_readable_tables(
        spark,
        paths,
        resolve_output_path(spark, output_dir, "landing"),
        TRIP_SCHEMA,
        mode="overwrite",
    )
