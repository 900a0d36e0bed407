"""Benchmark partition pruning, broadcast joins, caching and salting on the trip data."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.functions.keys import position_hash
from farelake.operators.caching import shared
from farelake.operators.joins import salted_join, shuffle_join
from farelake.plans.costs import COST_SCHEMA, QueryCost, QueryProfiler
from farelake.session import side_session
from farelake.sources.datasets import dataset_bytes
from farelake.sources.literals import create_literal_df
from farelake.trips.columns import (
    LARGEST_VENDOR,
    REPORTS,
    filter_by_vendor,
    build_report_base,
)
from farelake.trips.layouts import store_by_vendor
from farelake.trips.tables import read_lookup, read_trips, table_path
from farelake.trips.vendors import key_labels, with_skew_key, with_vendor_name

_LEAST_TASK_BYTES = 256 << 10
_MOST_TASK_BYTES = 64 << 20


class Run(NamedTuple):
    """The measured cost of one query variant."""

    query: str
    form: str
    cost: QueryCost


def technique_cost_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scanned_vendor: int = 1,
) -> DataFrame:
    """Benchmark the baseline and optimized variants of a scan, two joins and two reports.

    Returns one row per ``query`` and ``form`` with its runtime, bytes opened, shuffle, spill and task skew (see
    ``QueryCost``). ``speedup`` and ``same_result`` are relative to the query's baseline. The first cached
    report includes the cost of populating the cache; the second shows the benefit. The baseline joins
    deliberately leave vendor skew to adaptive query execution in order to measure it. Both label joins
    are shuffled hash joins, so they differ only in salting.
    """
    with side_session(spark, _benchmark_settings(spark, data_dir)) as session:
        trips = read_trips(session, data_dir)
        vendors = read_lookup(session, data_dir, "taxi_vendors")
        runs = _run_benchmarks(
            trips, store_by_vendor(trips, output_dir), vendors, scanned_vendor
        )
    return _compare_with_baseline(spark, runs)


def _benchmark_settings(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Size partitions so every core gets a task. Spark would coalesce small inputs into one or two, hiding skew."""
    bytes_per_core = (
        dataset_bytes(spark, table_path(data_dir, "trips"))
        // spark.sparkContext.defaultParallelism
    )
    task_bytes = min(max(bytes_per_core, _LEAST_TASK_BYTES), _MOST_TASK_BYTES)
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.files.openCostInBytes": str(_LEAST_TASK_BYTES),
    }


def _run_benchmarks(
    trips: DataFrame, partitioned_trips: DataFrame, vendors: DataFrame, vendor_id: int
) -> list[Run]:
    """Profile the variants sequentially, running each query's baseline first."""
    keyed_trips = with_skew_key(partitioned_trips)
    labels = key_labels(trips.sparkSession)
    base_df = build_report_base(partitioned_trips, LARGEST_VENDOR)
    variants = [
        ("vendor_scan", "flat", filter_by_vendor(trips, vendor_id)),
        ("vendor_scan", "pruned", filter_by_vendor(partitioned_trips, vendor_id)),
        (
            "vendor_join",
            "shuffled",
            shuffle_join(partitioned_trips, vendors, ["vendorid"]),
        ),
        ("vendor_join", "broadcast", with_vendor_name(partitioned_trips, vendors)),
        (
            "label_join",
            "unsalted",
            shuffle_join(keyed_trips, labels, ["skew_key"], method="shuffle_hash"),
        ),
        (
            "label_join",
            "salted",
            salted_join(keyed_trips, labels, ["skew_key"], tag=position_hash()),
        ),
    ]
    profiler = QueryProfiler()

    def run_reports(variant: str, df: DataFrame) -> list[Run]:
        return [
            Run(
                report.name,
                variant,
                profiler.measure(_round_report_values(report.of(df)), work=df),
            )
            for report in REPORTS
        ]

    runs = [
        Run(query, variant, profiler.measure(df)) for query, variant, df in variants
    ] + run_reports("recomputed", base_df)
    with shared(base_df) as cached_df:
        return runs + run_reports("cached", cached_df)


def _round_report_values(report: DataFrame) -> DataFrame:
    """Cast report values to float, since the least significant digits of a double depend on summation order."""
    return report.withColumn("value", col("value").cast("float"))


def _compare_with_baseline(spark: SparkSession, runs: Iterable[Run]) -> DataFrame:
    """Build a DataFrame comparing each run with its baseline, the first run of the same query."""
    baselines, rows = {}, []
    for query, variant, cost in runs:
        baseline = baselines.setdefault(query, cost)
        rows.append(
            (
                query,
                variant,
                baseline.seconds / cost.seconds,
                cost.same_result(baseline),
                *cost,
            )
        )
    return create_literal_df(
        spark,
        rows,
        f"query string, form string, speedup double, same_result boolean, {COST_SCHEMA}",
    )
