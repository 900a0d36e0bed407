"""Datasets whose monthly deliveries can be republished. Each revision is a full replacement of its month."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from farelake.concurrency import map_concurrently
from farelake.functions.keys import any_of
from farelake.sources import storage
from farelake.sources.datasets import rebalance_for_write, read_dataset
from farelake.sources.landing import MONTH_COLUMN
from farelake.sources.ledger import CommitLog
from farelake.sources.literals import create_literal_df

log = logging.getLogger(__name__)

REVISION = "revision"


def get_latest_revisions(revisions_df: DataFrame) -> dict[int, int]:
    """Return the highest ``revision`` for each ``file_month``, one entry per republished file."""
    return dict(revisions_df.groupBy(MONTH_COLUMN).agg(F.max(REVISION)).collect())


def select_revisions(
    revisions_df: DataFrame, revision_by_month: Mapping[int, int]
) -> DataFrame:
    """Filter to the given revision of each month. Predicate pushdown lets the scan skip other revisions."""
    predicates = (
        (col(MONTH_COLUMN) == month) & (col(REVISION) == revision)
        for month, revision in revision_by_month.items()
    )
    return revisions_df.filter(any_of(predicates))


@dataclass(frozen=True)
class RevisedDataset:
    """A dataset with ``schema``, partitioned by ``partition_by``, that supports replacing individual months.

    Each partition is subpartitioned by ``file_month``. Late-arriving rows spread a delivery across
    many partitions, so replacing one month would otherwise rewrite nearly all of them. With
    subpartitions, the rows of other months are neither read nor written.

    A replacement is recorded in a commit log once complete; rerun an interrupted one to recover.
    Only one writer is supported at a time, and readers are not isolated from in-progress writes.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    @classmethod
    def create(
        cls, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> RevisedDataset:
        """Write ``df`` as the initial version of every month. If an earlier run already did, ``df`` is not read."""
        dataset = cls(df.sparkSession, path, df.schema, partition_by)
        CommitLog(dataset.spark, f"{path}/_steps").once(
            "created", lambda: dataset._write(df, "static")
        )
        return dataset

    def read(self) -> DataFrame:
        """Read the current contents of the dataset."""
        return read_dataset(self.spark, self.path, self.schema)

    def version(self) -> int:
        """Return the number of revisions applied since the initial version."""
        return len(self._ledger.entries())

    def apply(
        self, revisions_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> dict[int, int]:
        """Replace or add the months for which ``revisions_df`` has a newer revision than any applied before.

        ``transform`` converts the rows of those revisions into the rows to write. Returns the applied
        revisions by month; if there are none, no files are modified.
        """
        applied_revisions = dict(
            sorted(
                (int(month), int(revision))
                for month, revision in self._ledger.entries()
            )
        )
        new_revisions = {
            month: revision
            for month, revision in get_latest_revisions(revisions_df).items()
            if month not in applied_revisions or revision > applied_revisions[month]
        }
        if new_revisions:
            self._replace_months(
                transform(select_revisions(revisions_df, new_revisions)).select(
                    *self.schema.names
                ),
                list(new_revisions),
            )
        for month, revision in new_revisions.items():
            self._ledger.record(month, revision)
            log.info("month %d of %s is now at revision %d", month, self.path, revision)
        return new_revisions

    @property
    def _ledger(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_revisions")

    @property
    def _folders(self) -> list[str]:
        return [*self.partition_by, MONTH_COLUMN]

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        """Overwrite the entire dataset (``static``) or only the partitions present in ``df`` (``dynamic``)."""
        writer = rebalance_for_write(df, self._folders).write.partitionBy(
            *self._folders
        )
        writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(self.path)

    def _replace_months(self, df: DataFrame, months: Sequence[int]) -> None:
        self._write(df, "dynamic")
        # Dynamic overwrite skips partitions that have no rows in the new revision, so truncate them explicitly.
        written_partitions = set(
            df.select(*(col(key).cast("string") for key in self._folders))
            .distinct()
            .collect()
        )
        parent_glob = "/".join([self.path, *(f"{key}=*" for key in self.partition_by)])
        existing_dirs = (
            path
            for month in months
            for path in storage.glob_paths(
                self.spark, f"{parent_glob}/{MONTH_COLUMN}={month}"
            )
        )
        stale_dirs = [
            path
            for path in existing_dirs
            if storage.parse_partition_values(path, len(self._folders))
            not in written_partitions
        ]
        empty_df = create_literal_df(self.spark, [], self.schema).drop(*self._folders)
        map_concurrently(
            self.spark,
            lambda path: empty_df.write.mode("overwrite").parquet(path),
            stale_dirs,
        )
