"""Load-test a cluster by replicating trips into a large dataset and running every pipeline stage on it."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from farelake.functions.arithmetic import BYTES_PER_GIB
from farelake.operators.frequencies import find_top_keys, count_by_key
from farelake.operators.replication import DEFAULT_COPIES, replicate
from farelake.operators.reports import stack_reports
from farelake.operators.schema import union_all
from farelake.session import OPEN_FILES_PER_TASK, side_session
from farelake.sources.datasets import dataset_bytes, read_dataset, write_dataset
from farelake.sources.ingest import ingest
from farelake.sources.workspace import resolve_output_path
from farelake.trips.columns import (
    LARGEST_VENDOR,
    REPORTS,
    fare_total,
    filter_by_vendor,
    build_report_base,
)
from farelake.trips.layouts import store_by_vendor
from farelake.trips.schema import TRIP_SCHEMA
from farelake.trips.tables import ALL_LAYOUTS, read_lookup, table_path
from farelake.trips.vendors import with_key_label, with_vendor_name

log = logging.getLogger(__name__)

# Each source row expands into many copies, which compress to about one byte per row. With the default input split
# and shuffle partition sizes, a single task would process over 100 million rows.
_REPLICATION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK),
    # Row groups are not splittable, and with only a byte limit a task's entire output would fit in one.
    "parquet.block.row.count.limit": "1000000",
    # The default of 20,000 rows yields pages of a few hundred bytes, each with header and compression overhead.
    "parquet.page.row.count.limit": "200000",
    # Size statistics are updated per value but never read by Spark. Min, max and null count are still written.
    "parquet.size.statistics.enabled": "false",
}


def build_replicated_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    copies: int = DEFAULT_COPIES,
) -> DataFrame:
    """Ingest every usable layout and write each trip ``copies`` times to one unpartitioned dataset.

    Writes ``replicated_trips`` and ``replication_summary``, and returns the summary: the original row count,
    stored row count and stored fare total per vendor. No trip rows are shuffled.
    """
    path = resolve_output_path(spark, output_dir, "replication_summary")
    with side_session(spark, _REPLICATION_SETTINGS) as session:
        trips, replicated_trips = _write_replicated_trips(
            session, data_dir, output_dir, copies
        )
        source_counts = trips.groupBy(col("vendorid").alias("vendor")).agg(
            count("*").alias("original_rows")
        )
        replicated_totals = replicated_trips.groupBy("vendorid").agg(
            count("*").alias("stored_rows"), fare_total()
        )
        comparison = source_counts.join(
            replicated_totals, col("vendor").eqNullSafe(col("vendorid")), "left"
        ).select(
            col("vendor").alias("vendorid"),
            "original_rows",
            "stored_rows",
            "fare_total",
        )
        summary = write_dataset(comparison, path, mode="overwrite")
    return read_dataset(spark, path, summary.schema)


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    copies: int = DEFAULT_COPIES,
    scanned_vendor: int = 1,
) -> DataFrame:
    """Ingest, replicate and partition trips by vendor, then scan, join, profile and report on the result.

    Writes ``replicated_trips``, ``trips_by_vendor`` and ``run_summary``, and returns the summary: one row
    per ``stage``, or per ``item`` for the key profile and the two reports. ``row_count`` is the number of
    underlying trips, and ``value`` is the report metric.
    """
    path = resolve_output_path(spark, output_dir, "run_summary")
    with side_session(spark, _REPLICATION_SETTINGS) as session:
        trips, replicated_trips = _write_replicated_trips(
            session, data_dir, output_dir, copies
        )
        partitioned_trips = store_by_vendor(replicated_trips, output_dir)
        stages = {
            "ingested": trips,
            "replicated": replicated_trips,
            "vendor_scan": filter_by_vendor(partitioned_trips, scanned_vendor),
            "vendor_join": with_vendor_name(
                partitioned_trips, read_lookup(session, data_dir, "taxi_vendors")
            ),
            "label_join": with_key_label(partitioned_trips),
        }
        summary = write_dataset(
            _summarize(stages, partitioned_trips), path, mode="overwrite"
        )
    return read_dataset(spark, path, summary.schema)


def _summarize(
    stages: Mapping[str, DataFrame], partitioned_trips: DataFrame
) -> DataFrame:
    """Union the two reports, the vendor key profile and the row count of each stage."""
    stage_counts = union_all(
        count_by_key(df, []).withColumn("stage", lit(stage))
        for stage, df in stages.items()
    )
    hot_keys = find_top_keys(partitioned_trips, ["vendorid"]).select(
        col("vendorid").alias("item"), "row_count"
    )
    reports = stack_reports(
        build_report_base(partitioned_trips, LARGEST_VENDOR), REPORTS
    )
    return (
        reports.withColumnsRenamed({"report": "stage", "code": "item"})
        .unionByName(
            hot_keys.withColumn("stage", lit("hot_key")), allowMissingColumns=True
        )
        .unionByName(stage_counts, allowMissingColumns=True)
    )


def _write_replicated_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None, copies: int
) -> tuple[DataFrame, DataFrame]:
    """Write ``replicated_trips`` and return the ingested and replicated DataFrames."""
    trips = ingest(
        spark,
        [table_path(data_dir, name) for name in ALL_LAYOUTS],
        TRIP_SCHEMA,
        skip_unusable=True,
    ).rows
    path = resolve_output_path(spark, output_dir, "replicated_trips")
    input_metrics = Observation()
    output_metrics = Observation()
    row_count = count(lit(1)).alias("rows")
    replicated_trips = write_dataset(
        replicate(trips.observe(input_metrics, row_count), copies).observe(
            output_metrics, row_count
        ),
        path,
        (),
        "overwrite",
    )
    size_gib = dataset_bytes(spark, path) / BYTES_PER_GIB
    log.info(
        "copied %d trips into %d rows and %.3f GiB at %s",
        input_metrics.get["rows"],
        output_metrics.get["rows"],
        size_gib,
        path,
    )
    return trips, replicated_trips
