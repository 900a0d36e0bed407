"""Stage monthly deliveries in a landing directory and load them incrementally.

Each delivery is stored under ``source_table=NAME/file_month=N`` with its source schema.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from farelake.concurrency import map_concurrently
from farelake.operators.frequencies import count_by_key
from farelake.operators.schema import TargetSchema, harmonize, union_all
from farelake.sources import storage
from farelake.sources.datasets import write_dataset
from farelake.sources.ingest import check_files
from farelake.sources.ledger import CommitLog
from farelake.sources.literals import create_literal_df

log = logging.getLogger(__name__)

SOURCE_COLUMN = "source_table"
MONTH_COLUMN = "file_month"
ORIGIN_SCHEMA = StructType(
    [StructField(SOURCE_COLUMN, StringType()), StructField(MONTH_COLUMN, IntegerType())]
)
EXPECTED_MONTHS = range(1, 13)

_LOADED = "_loaded"


@dataclass(frozen=True)
class Delivery:
    """One month of data from one source: the files at ``path``, filtered on ``file_month`` if they have that column."""

    source: str
    month: int
    path: str


def land_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    landing_dir: str,
    mode: str = "error",
) -> list[Delivery]:
    """Partition multi-month tables into monthly deliveries, preserving each table's schema.

    ``mode`` is the Spark save mode for sources that already have deliveries in ``landing_dir``.
    """

    def write_table(name: str) -> None:
        write_dataset(
            tables[name],
            f"{landing_dir}/{storage.format_partition_dir(SOURCE_COLUMN, name)}",
            [MONTH_COLUMN],
            mode,
        )

    map_concurrently(spark, write_table, tables)
    return [
        delivery
        for delivery in find_deliveries(spark, landing_dir)
        if delivery.source in tables
    ]


def land_readable_tables(
    spark: SparkSession,
    paths: Mapping[str, str],
    landing_dir: str,
    target: TargetSchema,
    mode: str = "error",
) -> tuple[list[Delivery], list[str]]:
    """Run ``land_tables`` on the readable sources in ``paths``, and log why the others were skipped.

    Returns the deliveries and the names of the sources that exist but are unreadable.
    """
    tables, unreadable_sources = {}, []
    for name, check in zip(paths, check_files(spark, paths.values(), target)):
        if check.schema is not None:
            tables[name] = spark.read.schema(check.schema).parquet(check.path)
            continue
        log.warning("skipped %s: %s", check.path, check.problem)
        if check.fault != "absent":
            unreadable_sources.append(name)
    return land_tables(spark, tables, landing_dir, mode), unreadable_sources


def find_deliveries(spark: SparkSession, landing_dir: str) -> list[Delivery]:
    """List the deliveries in a landing directory, sorted by month and source."""
    deliveries = []
    for path in storage.glob_paths(
        spark, f"{landing_dir}/{SOURCE_COLUMN}=*/{MONTH_COLUMN}=*"
    ):
        source, month = storage.parse_partition_values(path, 2)
        deliveries.append(Delivery(source, int(month), path))
    return sorted(deliveries, key=lambda delivery: (delivery.month, delivery.source))


def find_deliveries_in_tables(
    spark: SparkSession, paths: Mapping[str, str]
) -> list[Delivery]:
    """List the deliveries in multi-month tables, given each source's path. Reads only ``file_month``."""
    months = union_all(
        spark.read.schema(f"{MONTH_COLUMN} int")
        .parquet(path)
        .select(MONTH_COLUMN, lit(name).alias(SOURCE_COLUMN))
        for name, path in paths.items()
    )
    return [
        Delivery(source, month, paths[source])
        for month, source in sorted(months.distinct().collect())
    ]


def find_missing_months(deliveries: Iterable[Delivery]) -> list[int]:
    """Return the expected months that no source has delivered."""
    return sorted(
        set(EXPECTED_MONTHS).difference(delivery.month for delivery in deliveries)
    )


def build_load_report(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    target: TargetSchema,
    unreadable_sources: Sequence[str] = (),
) -> DataFrame:
    """Report the ``status``, ``missing_columns`` and row counts for each delivery and each missing month.

    ``status`` is ``loaded``, ``skipped`` or ``absent``. ``file_rows`` counts the delivered rows (0 if
    unreadable), and ``loaded_rows`` counts those accepted for ingestion. Each of ``unreadable_sources``
    is reported as ``skipped`` with a null month, since its months cannot be determined.
    """
    checks = check_files(spark, (delivery.path for delivery in deliveries), target)
    status_rows = [
        (month, "none", "absent", None) for month in find_missing_months(deliveries)
    ]
    status_rows += [(None, source, "skipped", None) for source in unreadable_sources]
    for delivery, check in zip(deliveries, checks):
        status = "skipped" if check.problem else "loaded"
        status_rows.append(
            (
                delivery.month,
                delivery.source,
                status,
                ",".join(check.missing_columns) or None,
            )
        )
    report = create_literal_df(
        spark,
        status_rows,
        f"{MONTH_COLUMN} int, {SOURCE_COLUMN} string, status string, missing_columns string",
    )
    readable_paths = [check.path for check in checks if check.schema is not None]
    counts = count_by_key(
        _read_with_origin(spark, readable_paths, StructType()),
        [MONTH_COLUMN, SOURCE_COLUMN],
    )
    file_rows = coalesce("row_count", lit(0))
    return report.join(counts, [MONTH_COLUMN, SOURCE_COLUMN], "left").select(
        *report.columns,
        file_rows.alias("file_rows"),
        when(col("status") == "loaded", file_rows).otherwise(0).alias("loaded_rows"),
    )


@dataclass(frozen=True)
class ResumableLoad:
    """Loads deliveries into the dataset at ``path`` exactly once, across any number of runs.

    Each delivery is written to its own partition and then recorded in a commit log. Readers see only committed
    partitions, and a later run overwrites any partial write. A multi-month table is scanned once per month,
    which is cheap only if it is partitioned or clustered by month; otherwise use ``land_tables`` first.
    """

    spark: SparkSession
    path: str
    target: TargetSchema

    def load(self, deliveries: Iterable[Delivery]) -> list[Delivery]:
        """Call ``attempt`` and return only the newly loaded deliveries."""
        return [
            delivery
            for delivery, status in self.attempt(deliveries).items()
            if status == "loaded"
        ]

    def attempt(self, deliveries: Iterable[Delivery]) -> dict[Delivery, str]:
        """Load pending deliveries and return a status for each: ``loaded``, ``kept`` (already committed) or a fault.

        Deliveries that fail validation (see ``FileCheck``) are logged and left uncommitted, so they load once fixed.
        """
        committed = self._ledger.entries()
        statuses = dict.fromkeys(deliveries, "kept")
        pending = [
            delivery for delivery in statuses if _commit_key(delivery) not in committed
        ]
        schemas = {}
        for delivery, check in zip(
            pending, check_files(self.spark, (d.path for d in pending), self.target)
        ):
            statuses[delivery] = check.fault or "loaded"
            if check.fault:
                log.warning("skipped %s: %s", check.path, check.problem)
            else:
                schemas[delivery] = check.schema
        map_concurrently(
            self.spark,
            lambda delivery: self._store(delivery, schemas[delivery]),
            schemas,
        )
        log.info("loaded %d new deliveries into %s", len(schemas), self.path)
        return statuses

    def has_loaded(self) -> bool:
        """Return whether any delivery has been loaded to ``path``."""
        return storage.exists(self.spark, f"{self.path}/{_LOADED}")

    def read(self) -> DataFrame:
        """Read all committed deliveries, including the ``source_table`` and ``file_month`` columns."""
        committed = self._ledger.entries()
        partition_dirs = [
            delivery.path
            for delivery in find_deliveries(self.spark, self.path)
            if _commit_key(delivery) in committed
        ]
        return _read_with_origin(self.spark, partition_dirs, self.target.fields)

    @property
    def _ledger(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/{_LOADED}")

    def _store(self, delivery: Delivery, schema: StructType) -> None:
        df = self.spark.read.schema(schema).parquet(delivery.path)
        if MONTH_COLUMN in df.columns:
            df = df.filter(col(MONTH_COLUMN) == delivery.month)
        partition_dir = f"{self.path}/{storage.format_partition_dir(SOURCE_COLUMN, delivery.source)}/{MONTH_COLUMN}={delivery.month}"
        harmonize(df, self.target).write.mode("overwrite").parquet(partition_dir)
        self._ledger.record(*_commit_key(delivery))


def _commit_key(delivery: Delivery) -> tuple[str, str]:
    return delivery.source, str(delivery.month)


def _read_with_origin(
    spark: SparkSession, partition_dirs: Sequence[str], data_schema: StructType
) -> DataFrame:
    """Read delivery directories under one base path in a single scan, adding the source and month partition columns."""
    schema = StructType([*data_schema, *ORIGIN_SCHEMA])
    if not partition_dirs:
        return create_literal_df(spark, [], schema)
    base_path = partition_dirs[0].rsplit("/", 2)[0]
    return (
        spark.read.schema(schema).option("basePath", base_path).parquet(*partition_dirs)
    )
