"""Read incoming Parquet files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from farelake.sources import storage

BATCH_BYTES_PER_CORE = 1 << 30


def stream_files(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the directory or single file at ``path`` with an explicit schema.

    A backlog is processed in micro-batches of ``batch_bytes``, which bounds the work repeated after
    a restart. The default scales with the cluster's parallelism.
    """
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    if storage.is_file(spark, path):
        # The file source rejects a plain file path, but accepts a glob that matches only that file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process the files that have arrived since the last run with this ``checkpoint_dir``, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
