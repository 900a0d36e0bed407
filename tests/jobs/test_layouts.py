"""Tests for the files that the layout jobs write and the files that their scans read."""

import logging
import math
import shutil
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from farelake import tools
from farelake.jobs import (
    ingest,
    layouts,
    layouts_sql,
    reports,
    revisions,
    scale_up,
    streams,
)
from farelake.plans.costs import QueryProfiler
from farelake.sources.datasets import MissingDatasetError
from farelake.trips.tables import read_trips
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    snapshot_file_stats,
    plan,
    query,
    rows,
    settings,
)
from tests.support.tables import write_tables


def vendor_files(dataset):
    def parse_vendor_id(partition_dir):
        value = partition_dir.name.partition("=")[2]
        return int(value) if value.isdigit() else None

    return {
        parse_vendor_id(path): list(path.rglob("*.parquet"))
        for path in dataset.glob("vendorid=*")
    }


def expected_vendor_totals(data_dir):
    return [row[:3] for row in rows(query(data_dir, layouts_sql.PARTITION_BY_VENDOR))]


def test_flat_scan_pushes_filter_down_through_type_conversion(spark, awkward_dir):
    assert "EqualTo(VendorID,1)" in plan(layouts.scan_vendor_flat(spark, awkward_dir))


def test_vendor_scan_reads_one_partition(spark, awkward_dir, tmp_path):
    cost = QueryProfiler().measure(
        layouts.scan_vendor_partition(spark, awkward_dir, str(tmp_path))
    )
    assert cost.files_read == len(vendor_files(tmp_path / "trips_by_vendor")[1])


def test_vendor_group_join_prunes_partitions(spark, awkward_dir, tmp_path):
    cost = QueryProfiler().measure(
        layouts.scan_vendor_group(spark, awkward_dir, str(tmp_path))
    )
    files = vendor_files(tmp_path / "trips_by_vendor")
    lookup_file_count = 1
    assert cost.files_read == len(files[1]) + len(files[3]) + lookup_file_count


def test_month_scan_reads_only_partitions_in_date_range(spark, awkward_dir, tmp_path):
    cost = QueryProfiler().measure(
        layouts.scan_month_partitions(spark, awkward_dir, str(tmp_path))
    )
    assert cost.files_read == len(
        list(
            tmp_path.glob("trips_by_month/pickup_year=2023/pickup_month=[89]/*.parquet")
        )
    )


def test_month_scan_supports_multi_year_date_range(spark, awkward_dir):
    result = layouts.scan_month_partitions(
        spark, awkward_dir, start=datetime(1969, 12, 31), end=datetime(2023, 6, 2)
    )
    predicate = (
        "tpep_pickup_datetime >= '1969-12-31' AND tpep_pickup_datetime < '2023-06-02'"
    )
    assert [(result.count(),)] == rows(
        query(awkward_dir, f"SELECT count(*) FROM trips WHERE {predicate}")
    )


def test_dataset_footprint_matches_files_on_disk(spark, data_dir, tmp_path):
    footprint = layouts.dataset_footprint(spark, data_dir, str(tmp_path))
    files = vendor_files(tmp_path / "trips_by_vendor")
    sizes = {
        vendor: sum(file.stat().st_size for file in paths)
        for vendor, paths in files.items()
    }
    expected = [
        (vendor, count, len(files[vendor]), sizes[vendor], sizes[vendor] / 2**30)
        for vendor, count, _ in expected_vendor_totals(data_dir)
    ]
    assert_same_rows(footprint, expected)


def test_compaction_preserves_rows_and_respects_file_limits(spark, data_dir, tmp_path):
    summary = layouts.compact_vendor_partitions(spark, data_dir, str(tmp_path))
    files = vendor_files(tmp_path / "trips_by_vendor_compacted")
    sizes = {
        vendor: [pq.read_metadata(file).num_rows for file in paths]
        for vendor, paths in files.items()
    }
    totals = expected_vendor_totals(data_dir)
    assert_same_rows(
        summary, [(*row, len(sizes[row[0]]), max(sizes[row[0]])) for row in totals]
    )
    limit = math.ceil(sum(count for _, count, _ in totals) / 8)
    assert all(
        max(counts) <= limit and len(counts) <= 2 * math.ceil(sum(counts) / limit)
        for counts in sizes.values()
    )


def test_compaction_uses_concurrent_writers_even_if_disabled_in_session(
    spark, awkward_dir, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def spy_write(writer, path):
        writer_limits.append(int(writer._spark.conf.get(conf_key)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    with settings(spark, {conf_key: 0}):
        summary = layouts.compact_vendor_partitions(spark, awkward_dir, str(tmp_path))
        tools.compact_dataset(
            spark,
            str(tmp_path / "trips_by_vendor_compacted"),
            str(tmp_path / "again"),
            "vendorid",
        )
        assert summary.sparkSession is spark and spark.conf.get(conf_key) == "0"
    assert len(writer_limits) == 3 and min(writer_limits) > 1


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_load_report,
        ingest.resume_interrupted_ingest,
        layouts.partition_by_month,
        layouts.compact_vendor_partitions,
        reports.shared_base_reports,
        revisions.replace_resent_months,
        revisions.refresh_reports_after_resend,
        scale_up.end_to_end_run,
    ],
)
def test_rerun_into_same_output_dir_is_idempotent(spark, awkward_dir, tmp_path, job):
    def run():
        return rows(
            job(spark, awkward_dir, str(tmp_path)).drop("files", "largest_file_rows")
        )

    assert_same_rows(run(), run())


@pytest.mark.parametrize(
    "job",
    [
        ingest.resume_interrupted_ingest,
        revisions.replace_resent_months,
        revisions.refresh_reports_after_resend,
    ],
)
def test_incremental_job_without_new_data_leaves_files_unchanged(
    spark, awkward_dir, tmp_path, job
):
    job(spark, awkward_dir, str(tmp_path))
    before = snapshot_file_stats(tmp_path)
    job(spark, awkward_dir, str(tmp_path))
    assert snapshot_file_stats(tmp_path) == before


def test_incremental_refresh_applies_new_revisions_without_rereading_trips(
    spark, tmp_path
):
    def make_trip(month, fare, **extra_fields):
        return {
            "VendorID": 2,
            "payment_type": 1,
            "fare_amount": fare,
            "file_month": month,
            **extra_fields,
        }

    def refresh(**tables):
        data_dir = write_tables(tmp_path / "data", **tables)
        refreshed = revisions.refresh_reports_after_resend(
            spark, data_dir, str(tmp_path / "output")
        )
        return rows(
            refreshed.filter("report = 'fare_by_payment'").select(
                "old_value", "new_value"
            )
        )

    assert refresh(
        trips=[make_trip(6, 1.0), make_trip(7, 10.0)],
        trips_resent=[make_trip(7, 20.0, revision=1)],
    ) == [(11.0, 21.0)]
    assert refresh(
        trips=[],
        trips_resent=[make_trip(7, 30.0, revision=2), make_trip(12, 400.0, revision=1)],
    ) == [(11.0, 431.0)]


def test_replication_writes_fifty_copies_of_each_trip_with_same_schema(
    spark, awkward_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "farelake")
    scale_up.build_replicated_dataset(spark, awkward_dir, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "replicated_trips"))
    trips = ingest.ingest_monthly_files(spark, awkward_dir)
    assert stored.schema == trips.schema
    source_counts = rows(trips.groupBy(*trips.columns).count())
    assert_same_rows(
        stored.groupBy(*trips.columns).count(),
        [(*trip, 50 * count) for *trip, count in source_counts],
    )
    for message in (
        "copied 1459 trips into 72950 rows",
        "lacks fare_amount, total_amount",
        "skipped month 12",
    ):
        assert message in caplog.text


def test_shared_base_reports_are_written_to_separate_outputs(
    spark, awkward_dir, tmp_path
):
    reports.shared_base_reports(spark, awkward_dir, str(tmp_path))
    report_jobs = {
        "fare_by_payment": reports.fare_by_payment_type,
        "distance_by_rate": reports.distance_by_rate_code,
    }
    for name, job in report_jobs.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)), job(spark, awkward_dir)
        )


def test_corrupt_partition_is_detected_and_layout_queries_are_read_only(
    spark, awkward_dir, tmp_path
):
    layouts.partition_by_vendor(spark, awkward_dir, str(tmp_path))
    source_file = vendor_files(tmp_path / "trips_by_vendor")[1][0]
    shutil.copy(source_file, source_file.with_name("doubled.parquet"))
    before = snapshot_file_stats(tmp_path)
    verification = layouts.verify_vendor_layout(spark, awkward_dir, str(tmp_path))
    assert rows(verification.filter("NOT matches").select("vendorid")) == [(1,)]
    assert layouts.scan_vendor_group(spark, awkward_dir, str(tmp_path)).collect()
    assert layouts.query_stored_layout(spark, awkward_dir, str(tmp_path)).collect()
    assert snapshot_file_stats(tmp_path) == before


def test_layout_query_reads_stored_layout_and_requires_success_marker(
    spark, awkward_dir, tmp_path
):
    layout_dir = tmp_path / "trips_by_vendor"
    vendors_path = f"{awkward_dir}/taxi_vendors.parquet"
    with pytest.raises(MissingDatasetError, match="is absent"):
        tools.query_layout(spark, str(layout_dir), vendors_path)
    layouts.partition_by_vendor(spark, awkward_dir, str(tmp_path))
    result = tools.query_layout(spark, str(layout_dir), vendors_path)
    files = vendor_files(layout_dir)
    assert_matches_sql(result, awkward_dir, layouts_sql.QUERY_STORED_LAYOUT)
    lookup_file_count = 1
    assert (
        QueryProfiler().measure(result).files_read
        == len(files[1]) + len(files[2]) + lookup_file_count
    )
    (layout_dir / "_SUCCESS").unlink()
    with pytest.raises(MissingDatasetError, match="is unfinished"):
        layouts.query_stored_layout(spark, awkward_dir, str(tmp_path))


def test_clustering_preserves_trips_and_enables_file_skipping_by_zone_and_day(
    spark, data_dir, tmp_path
):
    report = layouts.cluster_trips_for_skipping(spark, data_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "clustered_trips")),
        read_trips(spark, data_dir),
    )
    tables = [
        table
        for file in tmp_path.glob("clustered_trips/*.parquet")
        if len(table := pq.read_table(file))
    ]
    num_files = len(tables)
    total_rows = sum(map(len, tables))
    max_rows = max(map(len, tables), default=0)
    assert max_rows <= math.ceil(total_rows / 64) and num_files <= 2 * 64
    expected = []
    for key, column, dtype in (
        ("zone", "pulocationid", "int64"),
        ("day", "tpep_pickup_datetime", "date32"),
    ):
        values_per_file = [table[column].cast(dtype).to_pylist() for table in tables]
        ranges = [
            (min(non_null), max(non_null))
            for values in values_per_file
            if (non_null := set(values) - {None})
        ]
        for value, count in Counter(
            value for values in values_per_file for value in values
        ).items():
            if value is None:
                files_read = sum(None in values for values in values_per_file)
            else:
                files_read = sum(
                    min_value <= value <= max_value for min_value, max_value in ranges
                )
            assert files_read <= 2 * num_files * count / total_rows + 4 * math.sqrt(
                num_files
            )
            expected.append(
                (
                    key,
                    None if value is None else str(value),
                    count,
                    num_files,
                    max_rows,
                    files_read,
                )
            )
    assert_same_rows(report, expected)


@pytest.mark.parametrize(
    "job",
    [
        ingest.resume_interrupted_ingest,
        streams.stream_vendor_reports,
        streams.stream_enrich_trips,
        streams.stream_hot_zone_alerts,
    ],
)
def test_rejects_output_dir_with_glob_characters(spark, awkward_dir, tmp_path, job):
    with pytest.raises(ValueError, match="for a pattern"):
        job(spark, awkward_dir, str(tmp_path / "lake[1]"))
    assert list(tmp_path.iterdir()) == []
