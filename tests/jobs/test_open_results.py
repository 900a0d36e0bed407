"""Tests that jobs without an exact expected result stay within their documented bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timezone
from zoneinfo import ZoneInfo

import pytest

from farelake.jobs import (
    costs,
    estimates,
    joins,
    joins_sql,
    quality,
    reports,
    reports_sql,
    skew,
    skew_sql,
)
from farelake.trips.sql import DURATION, TRIP_COLUMNS, TRIPS
from tests.support.compare import assert_matches_sql, query, rows, count_rows_per_task


def assert_even_salts(buckets):
    """Assert that salts are evenly distributed per key, given (key, salt, salted key, row count) rows."""
    counts = defaultdict(Counter)
    for key, salt, salted_key, count in buckets:
        assert salt in range(20)
        assert salted_key == (None if key is None else f"{key}-{salt}")
        counts[key][salt] = count
    for salt_counts in counts.values():
        total = salt_counts.total()
        assert all(
            abs(salt_counts[salt] - total / 20) <= 5 + 1.5 * math.sqrt(total)
            for salt in range(20)
        )


def test_preview_returns_up_to_ten_source_trips(spark, data_dir):
    trips = Counter(
        map(repr, rows(query(data_dir, f"SELECT {TRIP_COLUMNS} FROM {TRIPS}")))
    )
    preview = Counter(map(repr, rows(quality.preview_trips(spark, data_dir))))
    assert preview.total() == min(10, trips.total())
    assert preview <= trips


def test_salted_label_join_matches_unsalted_join_and_salts_evenly(spark, data_dir):
    joined = joins.salted_label_join(spark, data_dir)
    assert joined.dtypes[-2:] == [("salt_val", "bigint"), ("salted_key", "string")]
    assert_matches_sql(
        joined.drop("salt_val", "salted_key"), data_dir, joins_sql.SKEWED_LABEL_JOIN
    )
    assert_even_salts(
        joined.groupBy("skew_key", "salt_val", "salted_key").count().collect()
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_salting_spreads_hot_key_across_tasks_without_broadcast(spark, sample_dir):
    joined = joins.salted_label_join(spark, sample_dir)
    assert_matches_sql(
        joined.drop("salt_val", "salted_key"), sample_dir, joins_sql.SKEWED_LABEL_JOIN
    )
    rows_per_task = count_rows_per_task(joined)
    assert rows_per_task[0] < sum(rows_per_task) / 4


def test_salt_buckets_are_balanced_and_sum_to_key_totals(spark, data_dir):
    buckets = skew.salt_trip_keys(spark, data_dir)
    assert_even_salts(buckets.collect())
    totals = [row[:2] for row in rows(query(data_dir, skew_sql.SKEW_KEY_COUNTS))]
    assert rows(buckets.groupBy("skew_key").sum("trip_count")) == totals


def test_balance_forecast_matches_actual_shuffle(spark, awkward_dir):
    trips = skew.salt_trip_keys(spark, awkward_dir).selectExpr(
        "*", "explode(sequence(1, trip_count))"
    )
    expected = []
    for variant, keys in (
        ("salted", ["skew_key", "salt_val"]),
        ("unsalted", ["skew_key"]),
    ):
        rows_per_task = count_rows_per_task(trips.repartition(50, *keys))
        expected.append(
            (
                variant,
                len(rows_per_task),
                rows_per_task[0],
                rows_per_task[0] / sum(rows_per_task),
            )
        )
    assert rows(skew.shuffle_balance_forecast(spark, awkward_dir, tasks=50)) == expected


def test_elapsed_durations_match_zoneinfo(spark, data_dir):
    result = reports.elapsed_trip_durations(spark, data_dir)
    assert_matches_sql(
        result.select(*result.columns[:4]), data_dir, reports_sql.TRIP_DURATIONS
    )
    local_tz = ZoneInfo("America/New_York")
    for _, *local_times, _, start, end, elapsed in rows(result):
        assert [start, end] == [
            time and time.replace(tzinfo=local_tz).astimezone(timezone.utc)
            for time in local_times
        ]
        duration = (
            start and end and end.replace(microsecond=0) - start.replace(microsecond=0)
        )
        assert elapsed == (None if duration is None else duration.total_seconds())


def test_sampled_vendor_counts_are_within_tolerance(spark, data_dir):
    exact = dict(
        rows(query(data_dir, "SELECT VendorID, count(*) FROM trips GROUP BY ALL"))
    )
    sample = rows(estimates.sampled_vendor_counts(spark, data_dir))
    assert all(
        estimate == 100 * sample_count and vendor in exact
        for vendor, sample_count, estimate in sample
    )
    approx = {vendor: estimate for vendor, _, estimate in sample}
    assert all(
        abs(approx.get(vendor, 0) - count) <= 1000 + 60 * math.sqrt(count)
        for vendor, count in exact.items()
    )


def test_approximate_hot_routes_include_all_heavy_hitters_and_no_rare_routes(
    spark, data_dir
):
    sql = "SELECT PULocationID, DOLocationID FROM trips WHERE PULocationID + DOLocationID IS NOT NULL"
    exact = Counter(rows(query(data_dir, sql)))
    total = exact.total()
    approx = {
        (start, end): estimate
        for start, end, estimate in estimates.approx_hot_routes(
            spark, data_dir
        ).collect()
    }
    assert approx.keys() >= {
        route for route, count in exact.items() if count >= total / 500
    }
    assert all(
        abs(approx[route] - exact[route]) <= total / 2000
        and exact[route] >= total / 1000
        for route in approx
    )


def test_approximate_key_counts_are_within_three_percent(spark, data_dir):
    sql = """
        SELECT file_month, count(*), count(DISTINCT PULocationID), count(DISTINCT PULocationID || ' ' || DOLocationID)
        FROM trips GROUP BY ROLLUP (file_month)
    """
    expected = [
        (
            month,
            count,
            *(pytest.approx(distinct, rel=0.03, abs=1) for distinct in distinct_counts),
        )
        for month, count, *distinct_counts in rows(query(data_dir, sql))
    ]
    assert rows(estimates.approx_key_counts(spark, data_dir)) == expected


def test_duration_quantiles_have_expected_ranks(spark, data_dir):
    sql = f"SELECT VendorID, list_sort(list({DURATION})) FROM trips WHERE {DURATION} IS NOT NULL GROUP BY ALL"
    durations = dict(rows(query(data_dir, sql)))
    quantiles = rows(estimates.approx_duration_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == rows(
        (vendor, pct) for vendor in durations for pct in (1, 25, 50, 75, 99)
    )
    for vendor, pct, count, seconds in quantiles:
        assert count == len(durations[vendor])
        assert (
            bisect_left(durations[vendor], seconds)
            < count * pct / 100
            <= bisect_right(durations[vendor], seconds)
        )


@pytest.mark.usefixtures("fixed_partitions")
def test_each_optimization_reduces_cost_and_preserves_result(spark, sample_dir):
    runs = {
        (row.query, row.form): row
        for row in costs.technique_cost_comparison(spark, sample_dir).collect()
    }
    for name, baseline, optimized, metric in (
        ("vendor_scan", "flat", "pruned", "bytes_opened"),
        ("vendor_join", "shuffled", "broadcast", "shuffle_bytes"),
        ("label_join", "unsalted", "salted", "largest_task_rows"),
    ):
        assert runs[name, optimized][metric] < runs[name, baseline][metric] / 2
        assert runs[name, optimized].checksum == runs[name, baseline].checksum
    assert all(run.same_result for run in runs.values())
    assert runs["vendor_join", "shuffled"].strategy == "SortMergeJoin"
    assert (
        runs["label_join", "unsalted"].strategy == runs["label_join", "salted"].strategy
    )
    ((reported_trips,),) = rows(
        query(sample_dir, "SELECT count(*) FROM trips WHERE VendorID = 2")
    )
    for run in (
        run for (_, variant), run in runs.items() if variant in ("recomputed", "cached")
    ):
        assert (
            run.tasks * run.largest_task_rows
            >= reported_trips
            >= run.largest_task_rows
            > run.result_rows
        )
    assert runs["vendor_join", "broadcast"].strategy == "BroadcastHashJoin"
    assert runs["distance_by_rate", "cached"].strategy == "InMemoryTableScan"
    assert (
        runs["distance_by_rate", "cached"].bytes_opened
        == 0
        < runs["distance_by_rate", "recomputed"].bytes_opened
    )
    assert (
        runs["distance_by_rate", "cached"].result_rows
        == runs["distance_by_rate", "recomputed"].result_rows
    )


def test_cost_comparison_handles_empty_input(spark, empty_dir):
    assert {
        row.result_rows
        for row in costs.technique_cost_comparison(spark, empty_dir).collect()
    } == {0}
