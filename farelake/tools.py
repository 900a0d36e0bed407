"""Commands that operate on user-supplied paths rather than on the tables in a data directory.

None of them overwrites an existing dataset. ``columns`` is a comma-separated list of column names.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StringType, StructField, StructType

from farelake.operators.checksums import reconcile
from farelake.operators.frequencies import find_top_keys, count_by_key
from farelake.operators.listings import recursive_folder_sizes
from farelake.operators.replication import DEFAULT_COPIES, replicate
from farelake.operators.schema import lowercase_columns
from farelake.session import UNSORTED_WRITES, side_session
from farelake.sources.compaction import DEFAULT_FILE_ROWS, compact
from farelake.sources.datasets import (
    list_data_files,
    read_dataset,
    read_committed_dataset,
    read_with_merged_schema,
    write_dataset,
    write_partitioned_dataset,
)
from farelake.sources.landing import (
    EXPECTED_MONTHS,
    MONTH_COLUMN,
    Delivery,
    ResumableLoad,
)
from farelake.sources.literals import create_literal_df
from farelake.trips.columns import fare_total, filter_by_vendor, trip_count
from farelake.trips.layouts import BY_MONTH_SCHEMA, picked_up_between
from farelake.trips.requests import run_vendor_queries
from farelake.trips.schema import TRIP_SCHEMA
from farelake.trips.tables import table_path


def import_monthly_files(
    spark: SparkSession, pattern: str, data_dir: str, source: str = "monthly"
) -> DataFrame:
    """Load monthly trip files of any layout into a data directory's ``trips`` table and count rows per month.

    ``pattern`` is a path template, such as ``raw/trips_2023_{month:02d}.parquet``. Missing and invalid months
    are logged and skipped. A rerun backfills them without reloading months already loaded from ``source``.
    """
    loader = ResumableLoad(spark, table_path(data_dir, "trips"), TRIP_SCHEMA)
    loader.load(_find_monthly_deliveries(pattern, source))
    return count_by_key(loader.read(), [MONTH_COLUMN]).orderBy(MONTH_COLUMN)


def load_deliveries(
    spark: SparkSession, pattern: str, target: str, source: str = "monthly"
) -> DataFrame:
    """Incrementally load monthly deliveries into ``target`` and report the status of every month.

    ``pattern`` is a template for each month's file or directory, such as ``landing/month={month}``. Each month loads
    atomically, with every trip column found in any of its files. Its ``status`` is ``loaded``, ``kept`` (from an
    earlier run), ``absent``, ``unreadable``, ``unconvertible`` or ``incomplete``; rerun after a failed month is
    redelivered. Monthly trip counts, airport fee counts and fare totals are computed from the stored data.
    """
    loader = ResumableLoad(spark, target, TRIP_SCHEMA)
    results = loader.attempt(_find_monthly_deliveries(pattern, source))
    statuses = [(delivery.month, status) for delivery, status in results.items()]
    fee_count = count("airport_fee").alias("with_airport_fee")
    totals = (
        loader.read().groupBy(MONTH_COLUMN).agg(trip_count(), fee_count, fare_total())
    )
    report = create_literal_df(
        spark, statuses, f"{MONTH_COLUMN} int, status string"
    ).join(totals, MONTH_COLUMN, "left")
    return report.fillna(0, ["trip_count", "with_airport_fee"])


def measure_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Report the data file count and total bytes for each directory of a dataset, without reading the files."""
    return recursive_folder_sizes(list_data_files(spark, path)).orderBy("folder")


def find_hot_keys(
    spark: SparkSession, path: str, columns: str, top: int = 10
) -> DataFrame:
    """List the most frequent values of a dataset's key ``columns``."""
    return find_top_keys(read_with_merged_schema(spark, path), columns.split(","), top)


def replicate_dataset(
    spark: SparkSession, path: str, target: str, copies: int = DEFAULT_COPIES
) -> DataFrame:
    """Write every row of a dataset ``copies`` times to ``target`` and return the output row count."""
    df = read_with_merged_schema(spark, path)
    return count_by_key(write_dataset(replicate(df, copies, df.count()), target), [])


def partition_dataset(
    spark: SparkSession, path: str, target: str, columns: str
) -> DataFrame:
    """Rewrite a dataset to ``target``, partitioned by ``columns``, and count rows per partition."""
    keys = columns.split(",")
    return count_by_key(
        write_partitioned_dataset(read_with_merged_schema(spark, path), target, keys),
        keys,
    )


def compact_dataset(
    spark: SparkSession,
    path: str,
    target: str,
    columns: str,
    max_file_rows: int = DEFAULT_FILE_ROWS,
) -> DataFrame:
    """Compact a dataset partitioned by ``columns`` into evenly sized files at ``target`` and report the output size."""
    keys = columns.split(",")
    # Read partition columns as strings; type inference would turn a partition such as code=007 into code=7.
    data_fields = (
        field
        for field in read_with_merged_schema(spark, path).schema
        if field.name not in keys
    )
    schema = StructType(
        [*data_fields, *(StructField(key, StringType()) for key in keys)]
    )
    with side_session(spark, UNSORTED_WRITES) as session:
        compact(read_dataset(session, path, schema), target, keys, max_file_rows)
    return measure_dataset(spark, target)


def verify_dataset(
    spark: SparkSession, path: str, copy: str, columns: str
) -> DataFrame:
    """Reconcile ``copy`` against the source dataset using row counts and checksums grouped by ``columns``."""
    source_df = read_with_merged_schema(spark, path)
    return reconcile(
        source_df, read_dataset(spark, copy, source_df.schema), columns.split(",")
    )


def extract_vendor(spark: SparkSession, path: str, vendor: int) -> DataFrame:
    """Read one vendor's trips from a ``trips_by_vendor`` dataset, scanning only that vendor's partition."""
    return filter_by_vendor(read_dataset(spark, path, TRIP_SCHEMA.fields), vendor)


def query_layout(spark: SparkSession, path: str, vendors: str) -> DataFrame:
    """Run the ``query_stored_layout`` queries against a ``trips_by_vendor`` dataset and the ``vendors`` table.

    Modifies no files, and raises an error if the dataset is missing or uncommitted.
    """
    return run_vendor_queries(
        read_committed_dataset(spark, path, TRIP_SCHEMA.fields),
        lowercase_columns(read_with_merged_schema(spark, vendors)),
    )


def extract_period(
    spark: SparkSession, path: str, start: datetime, end: datetime
) -> DataFrame:
    """Read trips from ``start`` up to ``end`` in a ``trips_by_month`` dataset, scanning only matching partitions."""
    return picked_up_between(read_dataset(spark, path, BY_MONTH_SCHEMA), start, end)


def _find_monthly_deliveries(pattern: str, source: str) -> list[Delivery]:
    deliveries = [
        Delivery(source, month, pattern.format(month=month))
        for month in EXPECTED_MONTHS
    ]
    if len({delivery.path for delivery in deliveries}) < len(deliveries):
        raise ValueError(f"the pattern must hold {{month}}, got {pattern}")
    return deliveries


TOOLS = (
    import_monthly_files,
    load_deliveries,
    measure_dataset,
    find_hot_keys,
    replicate_dataset,
    partition_dataset,
    compact_dataset,
    verify_dataset,
    extract_vendor,
    query_layout,
    extract_period,
)
