"""Jobs that process revisions of republished monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farelake.operators.frequencies import diff_rows
from farelake.operators.reports import finish_reports, merge_totals, report_totals
from farelake.sources.datasets import read_dataset, write_dataset
from farelake.sources.landing import MONTH_COLUMN
from farelake.sources.ledger import CommitLog
from farelake.sources.revisions import (
    REVISION,
    RevisedDataset,
    get_latest_revisions,
    select_revisions,
)
from farelake.sources.workspace import resolve_output_path
from farelake.trips.columns import (
    LARGEST_VENDOR,
    REPORTS,
    fare_total,
    filter_by_vendor,
    trip_count,
)
from farelake.trips.layouts import MONTH_FOLDERS, with_month_folders
from farelake.trips.schema import TRIP_SCHEMA
from farelake.trips.tables import read_resent_trips, read_trips


def replace_resent_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write trips partitioned by pickup month as revision 0, then replace the rows of republished files.

    Reruns with the same ``output_dir`` are incremental and apply only new revisions.
    Returns the current revision, trip count and total fare per file month and partition.
    """
    initial_trips = with_month_folders(
        read_trips(spark, data_dir, with_month=True)
    ).withColumn(REVISION, lit(0))
    dataset = RevisedDataset.create(
        initial_trips,
        resolve_output_path(spark, output_dir, "revised_trips"),
        MONTH_FOLDERS,
    )
    dataset.apply(read_resent_trips(spark, data_dir), with_month_folders)
    return (
        dataset.read()
        .groupBy(MONTH_COLUMN, *MONTH_FOLDERS, REVISION)
        .agg(trip_count(), fare_total())
    )


def resent_month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added or removed by the latest revision of each republished month, with their counts.

    Trips have no primary key, so they are compared on all columns. Returns one row per month and trip whose
    ``old_copies`` and ``new_copies`` differ; an update appears as a delete and an insert.
    """
    resent_trips = read_resent_trips(spark, data_dir)
    revisions = get_latest_revisions(resent_trips)
    original_trips = read_trips(spark, data_dir, with_month=True).filter(
        col(MONTH_COLUMN).isin(list(revisions))
    )
    return diff_rows(
        original_trips.select(MONTH_COLUMN, *TRIP_SCHEMA.fields.names),
        select_revisions(resent_trips, revisions),
    )


def refresh_reports_after_resend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vendor: int = LARGEST_VENDOR,
) -> DataFrame:
    """Incrementally refresh one vendor's stored reports after a resend, and return the old and new values.

    Partial aggregates are stored per file month. A refresh recomputes them for the republished months
    and merges all months into a new report version, without reading trips from unchanged months.
    Version 0 holds the old values. If there is no newer revision, no files are modified.
    """
    base_path = resolve_output_path(
        spark, output_dir, f"vendor_{vendor}_revised_reports"
    )

    def compute_monthly_totals(trips: DataFrame) -> DataFrame:
        return report_totals(
            filter_by_vendor(trips, vendor), REPORTS, by=[MONTH_COLUMN]
        )

    totals = RevisedDataset.create(
        compute_monthly_totals(read_trips(spark, data_dir, with_month=True)),
        f"{base_path}/totals",
    )

    def get_or_publish_reports(version: int) -> DataFrame:
        reports = finish_reports(merge_totals(totals.read()), REPORTS)
        path = f"{base_path}/version={version}"
        CommitLog(spark, f"{base_path}/_published").once(
            str(version), lambda: write_dataset(reports, path, mode="overwrite")
        )
        return read_dataset(spark, path, reports.schema)

    old_reports = get_or_publish_reports(0).withColumnRenamed("value", "old_value")
    totals.apply(read_resent_trips(spark, data_dir), compute_monthly_totals)
    new_reports = get_or_publish_reports(totals.version()).withColumnRenamed(
        "value", "new_value"
    )
    return (
        old_reports.unionByName(new_reports, allowMissingColumns=True)
        .groupBy("report", "code")
        .agg(
            F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value")
        )
    )
