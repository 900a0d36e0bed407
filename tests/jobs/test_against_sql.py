"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from farelake.catalog import discover_jobs
from tests.support.compare import assert_matches_sql, settings

JOBS = discover_jobs()


def _get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


REFERENCE_QUERIES = {name: sql for name in JOBS if (sql := _get_reference_sql(name))}
LARGE_LOOKUP_JOBS = (
    "district_flow_report",
    "join_pickup_zones",
    "join_route_tariffs",
    "sort_trips_by_total",
    "stream_enrich_trips",
    "trips_without_tariff",
    "zone_flow_rank",
)
NON_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.ansi.enabled": False,
    "spark.sql.caseSensitive": True,
    "spark.sql.maxConcurrentOutputFileWriters": 0,
    "spark.sql.parquet.enableVectorizedReader": False,
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


@pytest.fixture(scope="module")
def outcomes():
    return {}


@pytest.fixture
def compare_on(request, spark, outcomes, name):
    """Return a function that checks job ``name`` against its reference SQL on a data directory.

    Small queries leave most cores idle, so a test's first case runs all of its selected cases concurrently.
    """

    def run_comparison(job_name, data_dir):
        assert_matches_sql(
            JOBS[job_name](spark, data_dir), data_dir, REFERENCE_QUERIES[job_name]
        )

    def check_result(data_dir):
        cache_key = request.function, data_dir
        if cache_key not in outcomes:
            selected_items = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            job_names = {item.callspec.params["name"] for item in selected_items}
            with ThreadPoolExecutor(6) as pool:
                outcomes[cache_key] = {
                    job_name: pool.submit(run_comparison, job_name, data_dir)
                    for job_name in sorted(job_names)
                }
        outcomes[cache_key][name].result()

    return check_result


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_sample_tables(compare_on, sample_dir):
    compare_on(sample_dir)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_edge_case_tables(compare_on, awkward_dir):
    compare_on(awkward_dir)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_all_null_trips(compare_on, blank_dir):
    compare_on(blank_dir)


@pytest.mark.parametrize(
    "name", sorted(REFERENCE_QUERIES.keys() - {"ingest_monthly_files"})
)
def test_empty_tables(compare_on, empty_dir):
    compare_on(empty_dir)


@pytest.mark.parametrize("name", LARGE_LOOKUP_JOBS)
def test_without_broadcasting(spark, compare_on, data_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        compare_on(data_dir)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_results_do_not_depend_on_session_settings(spark, compare_on, awkward_dir):
    with settings(spark, NON_DEFAULT_SETTINGS):
        compare_on(awkward_dir)


@pytest.mark.parametrize(
    "name", ["partition_by_vendor", "partition_by_month", "replace_resent_months"]
)
def test_partitioned_writes_with_many_tasks(spark, compare_on, awkward_dir):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 512}):
        compare_on(awkward_dir)
