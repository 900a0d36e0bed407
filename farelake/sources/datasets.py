"""Read, write and list Parquet datasets, and evaluate DataFrames with the no-op sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substr
from pyspark.sql.types import StructType

from farelake.sources import storage

_SUCCESS_MARKER = "_SUCCESS"


class MissingDatasetError(RuntimeError):
    """Raised when a required dataset does not exist or was only partially written."""


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned or unpartitioned dataset, returning the columns of ``schema`` in order.

    Without an explicit schema, Spark would infer partition column types from directory names and fail on
    an empty partitioned dataset. Filters on partition columns benefit from partition pruning.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_with_merged_schema(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files with schema merging. Columns with the same name must have the same type."""
    return spark.read.option("mergeSchema", True).parquet(*paths)


def write_dataset(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
    max_file_rows: int | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet, partitioned by ``partition_by``, and return the written dataset.

    There is no shuffle, so each task writes a file to every partition directory it has rows for.
    ``mode="overwrite"`` replaces the entire dataset, regardless of the session's partition overwrite mode.
    """
    storage.validate_literal_path(path)
    writer = (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
    if max_file_rows:
        writer = writer.option("maxRecordsPerFile", max_file_rows)
    writer.parquet(path)
    return read_dataset(df.sparkSession, path, df.schema)


def write_partitioned_dataset(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "error"
) -> DataFrame:
    """Write ``df`` with few files per partition, using one scan and one shuffle. See ``rebalance_for_write``."""
    written_df = write_dataset(
        rebalance_for_write(df, partition_by), path, partition_by, mode
    )
    write_success_marker(df.sparkSession, path)
    return written_df


def write_success_marker(spark: SparkSession, path: str) -> None:
    """Write the marker that ``read_committed_dataset`` requires, in case Spark is configured not to write it."""
    storage.touch(spark, f"{path}/{_SUCCESS_MARKER}")


def read_committed_dataset(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a dataset committed by an earlier run. Raises ``MissingDatasetError`` if it is missing or incomplete."""
    if not storage.exists(spark, f"{path}/{_SUCCESS_MARKER}"):
        state = "unfinished" if storage.exists(spark, path) else "absent"
        raise MissingDatasetError(f"the layout at {path} is {state}; write it first")
    return read_dataset(spark, path, schema)


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance a batch or streaming DataFrame on ``partition_by`` into tasks of about the advisory partition size.

    Without this shuffle, every task would write a small file for each rare key. Adaptive execution assigns
    a rare key to a single task and splits a hot key across as many tasks as its runtime size requires.
    """
    return df.hint("rebalance", *partition_by)


def get_file_stats(
    df: DataFrame, partition_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``path``, ``size_bytes``, ``row_count`` and ``aggregates`` for each non-empty file in a Parquet scan."""
    with_metadata = df.withColumns(
        {"path": col("_metadata.file_path"), "size_bytes": col("_metadata.file_size")}
    )
    return with_metadata.groupBy(*partition_by, "path", "size_bytes").agg(
        count("*").alias("row_count"), *aggregates
    )


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the data files under ``path`` in the ``operators.listings`` format, with relative paths.

    File contents are not read.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.parquet", recursiveFileLookup=True)
        .load(path)
    )
    return files.select(
        substr(
            "path", lit(len(storage.qualify_path(spark, path).rstrip("/")) + 2)
        ).alias("path"),
        col("length").alias("size_bytes"),
        lit(False).alias("is_dir"),
        col("modificationTime").alias("modified_at"),
    )


def dataset_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a dataset's data files in bytes."""
    return list_data_files(spark, path).agg(F.sum("size_bytes")).first()[0] or 0


def write_noop(df: DataFrame, **aggregates: Column) -> dict[str, object]:
    """Fully evaluate ``df`` by writing it to the no-op sink.

    Returns ``row_count`` and the named ``aggregates``, collected as observed metrics in the same pass.
    """
    observation = Observation()
    metrics = (
        column.alias(name)
        for name, column in {"row_count": count(lit(1)), **aggregates}.items()
    )
    df.observe(observation, *metrics).write.format("noop").mode("overwrite").save()
    return observation.get
