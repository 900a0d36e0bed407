"""Storage usage and layout statistics computed from a file listing.

A listing has one row per file or folder: ``path`` (``/``-separated), ``size_bytes``,
``is_dir`` and ``modified_at``. Data files are the files whose path ends in ``.parquet``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    count,
    explode,
    greatest,
    left,
    length,
    lit,
    sequence,
    size,
    split,
    substr,
    substring_index,
    transform,
    try_divide,
    when,
)

from farelake.functions.arithmetic import ceil_div, gibibytes

TARGET_FILE_BYTES = 128 << 20


def folder_sizes(listing: DataFrame) -> DataFrame:
    """Return ``files``, ``bytes`` and ``last_modified`` for the data files directly in each ``folder``.

    The root folder is represented by an empty string.
    """
    data_files = listing.filter(~col("is_dir") & col("path").endswith(".parquet"))
    return data_files.groupBy(_parent_path(col("path")).alias("folder")).agg(
        count("*").alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def recursive_folder_sizes(listing: DataFrame) -> DataFrame:
    """Return each folder's direct (``own_*``) and recursive (``total_*``) data file counts and sizes.

    Files are aggregated per folder first, so only the folder totals are rolled up to ancestors.
    """
    folder = col("folder")
    depths = sequence(lit(0), size(split(folder, "/")))
    ancestors = transform(
        depths, lambda depth: call_function("substring_index", folder, lit("/"), depth)
    )
    is_same_folder = col("above") == folder
    return (
        folder_sizes(listing)
        .withColumn("above", explode(array_distinct(ancestors)))
        .groupBy("above")
        .agg(
            _sum_where(is_same_folder, "files").alias("own_files"),
            _sum_where(is_same_folder, "bytes").alias("own_bytes"),
            F.sum("files").alias("total_files"),
            F.sum("bytes").alias("total_bytes"),
            gibibytes(F.sum("bytes")).alias("total_gib"),
        )
        .withColumnRenamed("above", "folder")
    )


def find_fragmented_folders(
    listing: DataFrame, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return folders with more data files than the ``target_files`` needed at ``target_file_bytes`` per file."""
    target_files = greatest(ceil_div(col("bytes"), target_file_bytes), lit(1))
    return (
        folder_sizes(listing)
        .select(
            "folder",
            "files",
            "bytes",
            target_files.alias("target_files"),
            "last_modified",
        )
        .filter(col("files") > col("target_files"))
    )


def estimate_partition_pruning(listing: DataFrame, key: str, value: str) -> DataFrame:
    """Estimate what a ``key = value`` filter scans in each ``dataset`` whose last partition column is ``key``.

    Returns total ``files`` and ``bytes``, ``files_read``, ``bytes_read`` and ``saved_share``, the
    fraction of bytes pruned (null if the total is zero). The key match ignores ASCII case; the value
    must match exactly.
    """
    folder_name = substring_index("folder", "/", -1)
    matches_filter = substr(folder_name, lit(len(key) + 2)) == value
    return (
        folder_sizes(listing)
        .filter(folder_name.rlike(rf"(?i)\A{re.escape(key)}="))
        .groupBy(_parent_path(col("folder")).alias("dataset"))
        .agg(
            F.sum("files").alias("files"),
            F.sum("bytes").alias("bytes"),
            _sum_where(matches_filter, "files").alias("files_read"),
            _sum_where(matches_filter, "bytes").alias("bytes_read"),
        )
        .withColumn(
            "saved_share", try_divide(col("bytes") - col("bytes_read"), "bytes")
        )
    )


def _parent_path(path: Column) -> Column:
    """Return the path before its last slash, or an empty string if it has none."""
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def _sum_where(condition: Column, col_name: str) -> Column:
    return F.sum(when(condition, col(col_name)).otherwise(0))
