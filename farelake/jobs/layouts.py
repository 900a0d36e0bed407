"""Write trips partitioned by vendor or month, and query them with partition pruning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    lit,
    to_date,
    unix_date,
    when,
)

from farelake.functions.arithmetic import gibibytes
from farelake.functions.times import epoch_seconds, month_number
from farelake.operators.checksums import reconcile
from farelake.operators.profiles import profile_key_skew
from farelake.operators.ranges import bisect_skewed_ranges
from farelake.session import UNSORTED_WRITES, side_session
from farelake.sources.clustering import cluster_dataset, files_to_open
from farelake.sources.compaction import DEFAULT_FILE_ROWS, compact
from farelake.sources.datasets import get_file_stats, read_dataset, write_dataset
from farelake.sources.landing import MONTH_COLUMN
from farelake.sources.workspace import resolve_output_path
from farelake.trips.columns import (
    rename_to_trip_count,
    fare_total,
    filter_by_vendor,
    trip_count,
)
from farelake.trips.layouts import (
    MONTH_FOLDERS,
    picked_up_between,
    store_by_month,
    store_by_vendor,
    vendor_layout,
)
from farelake.trips.requests import run_vendor_queries
from farelake.trips.schema import PICKUP
from farelake.trips.tables import read_lookup, read_trips
from farelake.trips.vendors import with_vendor_name

MIN_COMPACTED_FILES = 8
MIN_CLUSTERED_FILES = 64


def partition_by_vendor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trips partitioned by vendor and summarise each written partition.

    This enables partition pruning for downstream single-vendor jobs. Null vendors get their own partition.
    Writes ``trips_by_vendor`` and returns each vendor's trip count, fare total and first and last pickup.
    """
    partitioned_trips = store_by_vendor(read_trips(spark, data_dir), output_dir)
    return partitioned_trips.groupBy("vendorid").agg(
        trip_count(),
        fare_total(),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )


def partition_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trips partitioned by pickup year and month and summarise each written partition.

    Partition values come from the pickup timestamp rather than the source file; a null pickup gives a null year
    and month. Writes ``trips_by_month`` and returns each partition's trip count and fare total.
    """
    partitioned_trips = store_by_month(read_trips(spark, data_dir), output_dir)
    return partitioned_trips.groupBy(*MONTH_FOLDERS).agg(trip_count(), fare_total())


def verify_vendor_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each vendor partition against the source trips using checksums.

    Run this before retiring the unpartitioned dataset. Writes ``trips_by_vendor`` to ``output_dir`` only if it is
    missing and never modifies existing files. Returns one row per vendor with both row counts and a ``matches`` flag.
    """
    return reconcile(
        read_trips(spark, data_dir),
        vendor_layout(spark, data_dir, output_dir),
        ["vendorid"],
    )


def query_stored_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a vendor scan, two joins, the key profile and two reports on the vendor-partitioned dataset.

    The first run writes the dataset to ``output_dir``. Later runs, like the ``query_layout`` tool, read only that
    dataset and the vendor lookup and modify no files. See ``run_vendor_queries`` for the output.
    """
    return run_vendor_queries(
        vendor_layout(spark, data_dir, output_dir),
        read_lookup(spark, data_dir, "taxi_vendors"),
    )


def scan_vendor_flat(spark: SparkSession, data_dir: str, vendor: int = 1) -> DataFrame:
    """Read one vendor's trips from the unpartitioned table. The predicate is pushed down, but every file is opened."""
    return filter_by_vendor(read_trips(spark, data_dir), vendor)


def scan_vendor_partition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, vendor: int = 1
) -> DataFrame:
    """Partition the trips by vendor and read one vendor's trips using partition pruning."""
    return filter_by_vendor(
        store_by_vendor(read_trips(spark, data_dir), output_dir), vendor
    )


def scan_vendor_group(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, vendor: int = 1
) -> DataFrame:
    """Read the partitions of all vendor ids that share the given vendor's name.

    The ids come from the vendor lookup, and the join passes them to the scan at runtime (dynamic partition
    pruning), so no other vendor's files are opened. Returns the trips with their ``vendorname``.
    The partitioned dataset is written only if it is missing from ``output_dir``.
    """
    vendors = read_lookup(spark, data_dir, "taxi_vendors")
    vendor_name = filter_by_vendor(vendors, vendor).select("vendorname").scalar()
    partitioned_trips = vendor_layout(spark, data_dir, output_dir)
    return with_vendor_name(
        partitioned_trips, vendors.filter(col("vendorname") == vendor_name)
    )


def scan_month_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = datetime(2023, 8, 15),
    end: datetime = datetime(2023, 10, 1),
) -> DataFrame:
    """Partition the trips by month and read a time range using partition pruning.

    Filters on wall-clock pickup time from ``start`` (inclusive) to ``end`` (exclusive).
    """
    partitioned_trips = store_by_month(read_trips(spark, data_dir), output_dir)
    return picked_up_between(partitioned_trips, start, end)


def dataset_footprint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition the trips by vendor and report each partition's row count, data file count and size.

    Sizes are as reported by the file system. Marker and checksum files are excluded.
    """
    partitioned_trips = store_by_vendor(read_trips(spark, data_dir), output_dir)
    return (
        get_file_stats(partitioned_trips, ["vendorid"])
        .groupBy("vendorid")
        .agg(
            F.sum("row_count").alias("trip_count"),
            count("*").alias("files"),
            F.sum("size_bytes").alias("bytes"),
            gibibytes(F.sum("size_bytes")).alias("gib"),
        )
    )


def compact_vendor_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_file_rows: int = DEFAULT_FILE_ROWS,
) -> DataFrame:
    """Compact each vendor partition's monthly files into evenly sized files.

    Files are capped at ``max_file_rows`` rows, or fewer if needed to produce ``MIN_COMPACTED_FILES`` files
    for read parallelism. Returns the trip count, fare total and file statistics of each compacted partition.
    """
    source_path, target_path = (
        resolve_output_path(spark, output_dir, f"trips_by_vendor_{suffix}")
        for suffix in ("monthly", "compacted")
    )
    with side_session(spark, UNSORTED_WRITES) as session:
        trips = read_trips(session, data_dir, with_month=True)
        monthly_trips = write_dataset(
            trips, source_path, ["vendorid", MONTH_COLUMN], "overwrite"
        )
        rows_per_file = max(
            1, min(max_file_rows, -(-monthly_trips.count() // MIN_COMPACTED_FILES))
        )
        compacted_trips = compact(
            monthly_trips, target_path, ["vendorid"], rows_per_file, "overwrite"
        )
    return (
        get_file_stats(
            read_dataset(spark, target_path, compacted_trips.schema),
            ["vendorid"],
            fare_total(),
        )
        .groupBy("vendorid")
        .agg(
            F.sum("row_count").alias("trip_count"),
            F.sum("fare_total").alias("fare_total"),
            count("*").alias("files"),
            F.max("row_count").alias("largest_file_rows"),
        )
    )


def cluster_trips_for_skipping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_file_rows: int = DEFAULT_FILE_ROWS,
) -> DataFrame:
    """Write an unpartitioned dataset of trips clustered by pickup day and zone to enable data skipping.

    Files in ``clustered_trips`` are capped at ``max_file_rows`` rows, or fewer if needed to produce
    ``MIN_CLUSTERED_FILES`` files. Returns one row per ``filter_key`` (zone or day) and ``key_value``, including null,
    with its trip count and the ``files_to_open`` out of all ``files``, based on each file's min/max range.
    """
    trips = read_trips(spark, data_dir)
    cluster_keys = {"day": _pickup_day(), "zone": col("pulocationid")}
    rows_per_file = max(1, min(max_file_rows, -(-trips.count() // MIN_CLUSTERED_FILES)))
    clustered_trips = cluster_dataset(
        trips,
        resolve_output_path(spark, output_dir, "clustered_trips"),
        *cluster_keys.values(),
        rows_per_file,
        "overwrite",
    )
    file_count, largest_file_rows = (
        get_file_stats(clustered_trips, []).agg(count("*"), F.max("row_count")).first()
    )
    is_day = col("filter_key") == "day"
    day = date_from_unix_date(when(is_day, col("value")).cast("int"))
    return files_to_open(clustered_trips, cluster_keys).select(
        "filter_key",
        coalesce(day.cast("string"), col("value").cast("string")).alias("key_value"),
        col("row_count").alias("trip_count"),
        lit(file_count).cast("long").alias("files"),
        lit(largest_file_rows).cast("long").alias("largest_file_rows"),
        "files_to_open",
    )


def partition_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate partition keys by cardinality and skew.

    Returns one row per ``candidate`` with the exact sizes of its null, largest and median partitions. A good key
    has few partitions (``folders``) and a ``skew_ratio`` (largest / median) close to 1.
    """
    candidates = read_trips(spark, data_dir).select(
        "vendorid",
        "payment_type",
        "ratecodeid",
        "pulocationid",
        month_number(col(PICKUP)).alias("pickup_month"),
        _pickup_day().alias("pickup_date"),
    )
    return profile_key_skew(candidates, candidates.columns).withColumnRenamed(
        "groups", "folders"
    )


def split_time_ranges(spark: SparkSession, data_dir: str, parts: int = 64) -> DataFrame:
    """Split pickup times into ranges with at most 1 / ``parts`` of the trips each, for balanced partitioning.

    The full pickup range is bisected recursively until each range is within the limit or spans a single
    second. Returns one row per non-empty range, with its inclusive bounds in epoch seconds and its
    bisection ``depth``.
    """
    pickup_seconds = read_trips(spark, data_dir).select(
        epoch_seconds(col(PICKUP)).alias("second")
    )
    ranges = bisect_skewed_ranges(pickup_seconds, "second", parts)
    return rename_to_trip_count(ranges).withColumnsRenamed(
        {"first": "first_second", "last": "last_second"}
    )


def _pickup_day() -> Column:
    """Return the wall-clock pickup date as days since the Unix epoch."""
    return unix_date(to_date(PICKUP)).cast("long")
