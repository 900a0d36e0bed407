"""Process trip files incrementally with Structured Streaming.

Each job processes the files added since its last run with the same ``output_dir``, stops, and returns
the output stored so far. Run the jobs on a schedule; after an interruption the next run resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date
from pyspark.sql.types import StructType

from farelake.functions.keys import order_hash
from farelake.operators.joins import choose_join_strategy, lookup_join
from farelake.operators.reports import stack_reports
from farelake.operators.schema import union_all
from farelake.plans.sizing import SMALL_TABLE_BYTES
from farelake.sources.datasets import read_dataset
from farelake.sources.landing import MONTH_COLUMN
from farelake.sources.workspace import materialize, resolve_output_path
from farelake.streaming.files import run_available_now
from farelake.streaming.sinks import MicroBatchStore, RunningCounts, build_append_writer
from farelake.trips.columns import (
    LARGEST_VENDOR,
    REPORTS,
    rename_to_trip_count,
    fare_total,
    filter_by_vendor,
    trip_count,
    with_duration,
)
from farelake.trips.lookups import get_lookup_broadcast_threshold
from farelake.trips.schema import PICKUP
from farelake.trips.tables import USABLE_LAYOUTS, read_lookup, stream_trips

ENRICHED_TRIP_SCHEMA = (
    f"vendorid bigint, vendorname string, {PICKUP} timestamp_ntz, pulocationid bigint, "
    "pickup_district string, trip_duration bigint, fare_amount double"
)


def stream_monthly_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new files of all usable layouts into one vendor-partitioned dataset; summarise by month and vendor.

    Appends to ``streamed_trips``, including late and duplicate rows. ``with_pickup`` and ``with_rate_code``
    count the trips where these values are non-null after conversion to the common schema.
    """
    path, checkpoint = _get_stream_paths(spark, output_dir, "streamed_trips")
    trips = union_all(
        stream_trips(spark, data_dir, layout) for layout in USABLE_LAYOUTS
    )
    run_available_now(build_append_writer(trips, path, ["vendorid"]), checkpoint)
    stored_trips = read_dataset(spark, path, trips.schema)
    return stored_trips.groupBy(MONTH_COLUMN, "vendorid").agg(
        trip_count(),
        F.count(PICKUP).alias("with_pickup"),
        F.count("ratecodeid").alias("with_rate_code"),
        fare_total(),
    )


def stream_vendor_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vendor: int = LARGEST_VENDOR,
) -> DataFrame:
    """Incrementally update one vendor's fare and distance reports. The state is one row per report and code.

    There is no watermark, so late trips are never dropped and the results match ``shared_base_reports``
    over all files processed so far.
    """
    path, checkpoint = _get_stream_paths(spark, output_dir, f"vendor_{vendor}_reports")
    reports = rename_to_trip_count(
        stack_reports(filter_by_vendor(stream_trips(spark, data_dir), vendor), REPORTS)
    )
    sink = MicroBatchStore(spark, path, reports.schema)
    run_available_now(
        reports.writeStream.outputMode("complete").foreachBatch(sink.supersede),
        checkpoint,
    )
    return sink.read_latest()


def stream_enrich_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich new trips from known vendors with vendor name, pickup district and duration.

    Writes and returns ``enriched_trips``. The district is null for zones missing from the lookup. Each
    micro-batch is joined as a static DataFrame, so the zone lookup may exceed the broadcast threshold.
    """
    path, checkpoint = _get_stream_paths(spark, output_dir, "enriched_trips")
    sink = MicroBatchStore(spark, path, StructType.fromDDL(ENRICHED_TRIP_SCHEMA))
    vendors = read_lookup(spark, data_dir, "taxi_vendors").select(
        "vendorid", "vendorname"
    )
    zones = read_lookup(spark, data_dir, "taxi_zones")
    districts = zones.select(
        col("locationid").alias("pulocationid"),
        col("district").alias("pickup_district"),
    )
    join_districts = choose_join_strategy(
        districts, get_lookup_broadcast_threshold(spark), order_hash()
    )
    join_vendors = choose_join_strategy(vendors, SMALL_TABLE_BYTES)

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_district = join_districts(batch_df, districts, ["pulocationid"], "left")
        sink.store(
            join_vendors(with_district, vendors, ["vendorid"], "inner"), batch_id
        )

    trips = with_duration(stream_trips(spark, data_dir))
    projected = trips.select(
        *(name for name in sink.schema.names if name in trips.columns)
    )
    run_available_now(projected.writeStream.foreachBatch(enrich_batch), checkpoint)
    return sink.read()


def stream_hot_zone_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_in: int = 20,
    min_trips: int = 2,
) -> DataFrame:
    """Update trip counts per day and pickup zone, and list zones with at least ``1 / one_in`` of a day's trips.

    Late trips are always counted, so a listed zone can later fall below the threshold.
    """
    path, checkpoint = _get_stream_paths(spark, output_dir, "daily_zone_counts")
    trips = stream_trips(spark, data_dir).filter(col(PICKUP).isNotNull())
    keys = trips.select(to_date(PICKUP).alias("pickup_date"), "pulocationid")
    running_counts = RunningCounts(spark, path, keys.schema)
    run_available_now(keys.writeStream.foreachBatch(running_counts.add), checkpoint)
    count = col("trip_count")
    zone_counts = rename_to_trip_count(running_counts.read()).filter(count >= min_trips)
    daily_totals = materialize(
        running_counts.read(["pickup_date"]).withColumnRenamed("row_count", "day_trips")
    )
    joined = lookup_join(
        zone_counts, daily_totals, ["pickup_date"], broadcast_bytes=SMALL_TABLE_BYTES
    )
    return joined.filter(count * one_in >= col("day_trips"))


def _get_stream_paths(
    spark: SparkSession, output_dir: str | None, name: str
) -> tuple[str, str]:
    """Return the output path and checkpoint location for a stream."""
    return resolve_output_path(spark, output_dir, name), resolve_output_path(
        spark, output_dir, f"checkpoints/{name}"
    )
