"""Readers for the input tables. Each table is a Parquet file or directory ``NAME.parquet`` in the data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.concurrency import map_concurrently
from farelake.operators.schema import harmonize, lowercase_columns, union_all
from farelake.sources.datasets import read_with_merged_schema
from farelake.sources.landing import MONTH_COLUMN, ORIGIN_SCHEMA, ResumableLoad
from farelake.sources.revisions import REVISION
from farelake.streaming.files import stream_files
from farelake.trips.schema import LAYOUT_SCHEMAS, TRIP_SCHEMA

# Source layouts in which trips have been delivered. The last one is missing required columns.
USABLE_LAYOUTS = tuple(LAYOUT_SCHEMAS)
ALL_LAYOUTS = (*USABLE_LAYOUTS, "trips_incomplete")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with schema merging, which requires the executors to read every Parquet footer."""
    return read_with_merged_schema(spark, table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several raw tables concurrently and return them keyed by name."""
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, data_dir, name), names
            ),
        )
    )


def read_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``taxi_vendors``, ``taxi_zones`` or ``route_tariffs``, lowercasing column names to match trips."""
    return lowercase_columns(read_table(spark, data_dir, name))


def read_trips(
    spark: SparkSession, data_dir: str, with_month: bool = False
) -> DataFrame:
    """Read trips from the current layout into the standard schema, optionally with ``file_month``."""
    return harmonize(
        read_table(spark, data_dir, "trips"),
        TRIP_SCHEMA,
        [MONTH_COLUMN] if with_month else [],
    )


def read_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips from every usable layout into the standard schema, with ``file_month``."""
    return union_all(
        harmonize(table, TRIP_SCHEMA, [MONTH_COLUMN])
        for table in read_tables(spark, data_dir, USABLE_LAYOUTS).values()
    )


def read_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read republished trips into the standard schema, with ``file_month`` and ``revision``."""
    return harmonize(
        read_table(spark, data_dir, "trips_resent"),
        TRIP_SCHEMA,
        [MONTH_COLUMN, REVISION],
    )


def stream_trips(
    spark: SparkSession, data_dir: str, layout: str = "trips"
) -> DataFrame:
    """Stream trips from one layout in the standard schema, with ``file_month``.

    The read schema is explicit, so it is stable across restarts regardless of which files have arrived. It comes
    from ``LAYOUT_SCHEMAS``, or is the standard schema for a table populated by ``import_monthly_files``.
    """
    path = table_path(data_dir, layout)
    is_imported = ResumableLoad(spark, path, TRIP_SCHEMA).has_loaded()
    schema = (
        StructType([*TRIP_SCHEMA.fields, *ORIGIN_SCHEMA])
        if is_imported
        else LAYOUT_SCHEMAS[layout]
    )
    return harmonize(stream_files(spark, path, schema), TRIP_SCHEMA, [MONTH_COLUMN])
