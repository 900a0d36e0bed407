"""Audit storage from a file listing, without accessing the files themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.listings import (
    TARGET_FILE_BYTES,
    recursive_folder_sizes,
    find_fragmented_folders,
    estimate_partition_pruning,
)
from farelake.trips.tables import read_table


def listing_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each folder's data file count and size in bytes, both direct and recursive.

    Data files match ``*.parquet``. Returns one row per ``folder`` that contains data files at any depth; the
    root has an empty name.
    """
    return recursive_folder_sizes(read_table(spark, data_dir, "storage_listing"))


def compaction_candidates(
    spark: SparkSession, data_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Find folders with too many small files for their total size, which slows down scans.

    ``target_files`` is the number of ``file_bytes``-sized files needed for the data directly in the folder.
    ``last_modified`` indicates whether the folder is still being written to.
    """
    return find_fragmented_folders(
        read_table(spark, data_dir, "storage_listing"), file_bytes
    )


def pruning_savings(spark: SparkSession, data_dir: str, vendor: int = 1) -> DataFrame:
    """Estimate partition pruning savings for a single-vendor query on each vendor-partitioned dataset.

    A ``dataset`` is a folder of ``VendorID=`` partitions, matched case-insensitively. ``saved_share`` is the
    fraction of bytes skipped compared with a full scan.
    """
    return estimate_partition_pruning(
        read_table(spark, data_dir, "storage_listing"), "VendorID", str(vendor)
    )
