"""Idempotent Parquet sinks for Structured Streaming.

Spark replays the last micro-batch after a restart. Every sink here replaces that batch's output instead
of appending to it, so no row is lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from farelake.operators.frequencies import merge_counts, count_by_key
from farelake.sources import storage
from farelake.sources.datasets import rebalance_for_write, read_dataset
from farelake.sources.ledger import HighWaterMark
from farelake.sources.literals import create_literal_df


def build_append_writer(
    stream_df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Build an append writer for Spark's file sink, whose metadata log hides files from uncommitted batches.

    Each batch writes one file per rare key and splits hot keys across tasks; see ``rebalance_for_write``.
    """
    output_df = (
        rebalance_for_write(stream_df, partition_by) if partition_by else stream_df
    )
    return (
        output_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )


class MicroBatchStore:
    """Stores each micro-batch in its own directory with the given ``schema``. Readers see only committed batches.

    Batches commit in order, so only the latest batch ID needs to be looked up.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        storage.validate_literal_path(path)
        self.spark = spark
        self.path = path
        self.schema = schema
        self._finished = HighWaterMark(spark, f"{path}/_last_batch")
        self._stored_here: set[int] = set()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write and commit a micro-batch. Can be passed to ``foreachBatch``."""
        batch_df.to(self.schema).write.mode("overwrite").parquet(self._folder(batch_id))
        self._finished.record(batch_id)
        self._stored_here.add(batch_id)

    def supersede(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a complete-mode result. Retain the previous one for active readers and discard the one before it."""
        self.store(batch_df, batch_id)
        self.discard([batch_id - 2])

    def discard(self, batch_ids: Iterable[int]) -> None:
        """Delete the given batches if this run wrote them. Batches from earlier runs are never deleted."""
        for batch_id in self._stored_here.intersection(batch_ids):
            storage.remove(self.spark, self._folder(batch_id))
            self._stored_here.remove(batch_id)

    def last_finished(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._finished.highest()

    def read(self) -> DataFrame:
        """Read all committed batches."""
        if (last_id := self.last_finished()) < 0:
            return self.read_batches([])
        batches_df = read_dataset(
            self.spark,
            self.path,
            StructType([*self.schema, StructField("batch", LongType())]),
        )
        return batches_df.filter(col("batch") <= last_id).drop("batch")

    def read_latest(self) -> DataFrame:
        """Read the last committed batch, which is the current result of a stream in complete mode."""
        last_id = self.last_finished()
        return self.read_batches([last_id] if last_id >= 0 else [])

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read a small number of batches by ID."""
        if not batch_ids:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ids)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class RunningCounts:
    """Exact row counts per key for a stream with unbounded key cardinality and arbitrarily late data.

    Without a watermark, Spark's state store would have to keep every key on the executors indefinitely.
    Instead, each batch writes partial counts to a directory, and readers sum them. Every second batch also
    merges in the previous one, every fourth the previous three, and so on (a Fenwick tree). After n batches
    a read needs about log n directories, and each count has been rewritten at most that many times.
    """

    def __init__(self, spark: SparkSession, path: str, key_schema: StructType) -> None:
        self._keys = key_schema.names
        self._taken_in: list[int] = []
        self._batches = MicroBatchStore(
            spark, path, StructType([*key_schema, StructField("row_count", LongType())])
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the counts, unless it is already committed. Can be passed to ``foreachBatch``."""
        if batch_id <= self._batches.last_finished():
            return
        counts = count_by_key(batch_df, self._keys)
        if ids_to_merge := _covering_batches(
            _first_covered_batch(batch_id), batch_id - 1
        ):
            counts = merge_counts(
                counts.unionByName(self._batches.read_batches(ids_to_merge)), self._keys
            )
        self._batches.store(counts, batch_id)
        # Retain merged directories for one more batch, as readers may still be using them.
        self._batches.discard(self._taken_in)
        self._taken_in = ids_to_merge

    def read(self, group_by: Sequence[str] | None = None) -> DataFrame:
        """Return ``row_count`` per key over all committed batches, optionally rolled up to the ``group_by`` keys."""
        batch_ids = _covering_batches(0, self._batches.last_finished())
        partial_counts = self._batches.read_batches(batch_ids)
        if group_by is not None:
            return merge_counts(partial_counts, group_by)
        return (
            merge_counts(partial_counts, self._keys)
            if len(batch_ids) > 1
            else partial_counts
        )


def _covering_batches(first_id: int, last_id: int) -> list[int]:
    """Return the IDs of the batches whose directories together cover ``first_id`` to ``last_id`` exactly once."""
    batch_ids = []
    while last_id >= first_id:
        batch_ids.append(last_id)
        last_id = _first_covered_batch(last_id) - 1
    return batch_ids


def _first_covered_batch(batch_id: int) -> int:
    """Return the earliest batch covered by the directory of ``batch_id``, by clearing its trailing one bits."""
    return batch_id & (batch_id + 1)
