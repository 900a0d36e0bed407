"""Tests that job plans prune unused columns and avoid unnecessary scans and shuffles."""

import re

import pytest

from farelake.catalog import discover_jobs
from farelake.trips.tables import read_table
from tests.support.compare import final_plan, plan

JOBS = discover_jobs()
TIMESTAMP_COLUMNS = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}
ROUTE = {"PULocationID", "DOLocationID"}
COLUMNS_READ = {
    "approx_key_counts": {*ROUTE, "file_month"},
    "dataset_footprint": set(),
    "distance_by_rate_code": {"VendorID", "RatecodeID", "trip_distance"},
    "fare_by_payment_type": {"VendorID", "payment_type", "fare_amount"},
    "fare_model_by_rate_code": {
        *TIMESTAMP_COLUMNS,
        "RatecodeID",
        "trip_distance",
        "fare_amount",
    },
    "hot_vendor_keys": {"VendorID"},
    "join_size_forecast": ROUTE,
    "unconvertible_values": {"VendorID", "tpep_pickup_datetime", "RatecodeID"},
    "vendor_month_grid": {"VendorID", "VendorName", "file_month"},
    "zone_duration_report": TIMESTAMP_COLUMNS | ROUTE,
}


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_scans_are_pruned_to_required_columns(spark, awkward_dir, name):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan(JOBS[name](spark, awkward_dir))
    )
    assert schemas
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == COLUMNS_READ[name]


@pytest.mark.parametrize(
    "name",
    [
        "join_vendor_names",
        "skewed_label_join",
        "join_pickup_zones",
        "trips_without_tariff",
    ],
)
def test_small_lookup_join_broadcasts_without_shuffle(spark, awkward_dir, name):
    plan_text = plan(JOBS[name](spark, awkward_dir))
    assert "BroadcastHashJoin" in plan_text
    assert "hashpartitioning" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "approx_duration_quantiles",
        "hot_zones_by_month",
        "partition_key_profile",
        "vendor_month_reports",
    ],
)
def test_multiple_aggregates_share_one_scan(spark, awkward_dir, name):
    assert final_plan(JOBS[name](spark, awkward_dir)).count("FileScan") == 1


def test_zone_report_scans_at_most_twice_without_collect_aggregates(spark, awkward_dir):
    plan_text = final_plan(JOBS["zone_duration_report"](spark, awkward_dir))
    assert plan_text.count("FileScan") <= 2
    assert "collect_" not in plan_text
