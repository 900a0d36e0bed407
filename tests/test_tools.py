from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from farelake import tools
from farelake.jobs import layouts, layouts_sql, scale_up
from farelake.trips.sql import ALL_TRIPS, TRIP_COLUMNS
from farelake.trips.tables import read_trips
from tests.support.compare import assert_matches_sql, assert_same_rows, rows
from tests.support.tables import make_edge_case_tables, write_table


@pytest.fixture
def coded(spark, tmp_path):
    """Return the path of an unpartitioned four-file dataset: 30 rows with code 007 and 10 with a null code."""
    path = str(tmp_path / "flat")
    spark.range(40, numPartitions=4).selectExpr(
        "id", "if(id % 4 > 0, '007', NULL) AS code"
    ).write.parquet(path)
    return path


def test_imported_monthly_files_are_valid_job_input(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"

    def write_and_import(table_names_by_month):
        for month, table_name in table_names_by_month.items():
            trips = [trip | {"file_month": month} for trip in tables[table_name]]
            write_table(tmp_path / f"trips_{month:02d}.parquet", table_name, trips)
        return rows(
            tools.import_monthly_files(
                spark, f"{tmp_path}/trips_{{month:02d}}.parquet", str(data_dir)
            )
        )

    assert write_and_import({1: "trips_legacy", 5: "trips_incomplete"}) == [(1, 224)]
    assert write_and_import({3: "trips_wide", 6: "trips"}) == [
        (1, 224),
        (3, 33),
        (6, 1202),
    ]
    assert_matches_sql(
        read_trips(spark, str(data_dir)),
        awkward_dir,
        f"SELECT {TRIP_COLUMNS} FROM {ALL_TRIPS}",
    )

    write_table(
        data_dir / "taxi_vendors.parquet", "taxi_vendors", tables["taxi_vendors"]
    )
    assert_same_rows(
        *(
            scale_up.end_to_end_run(spark, path, copies=2)
            for path in (str(data_dir), awkward_dir)
        )
    )


def test_import_rejects_pattern_without_month_placeholder(spark, tmp_path):
    with pytest.raises(ValueError, match="must hold"):
        tools.import_monthly_files(spark, f"{tmp_path}/trips.parquet", str(tmp_path))


def test_find_hot_keys_ranks_keys_by_row_count(spark, coded):
    assert rows(tools.find_hot_keys(spark, coded, "code")) == [
        (1, "007", 30, 0.75),
        (2, None, 10, 0.25),
    ]


def test_partitioning_and_compaction_preserve_partition_directory_names(
    spark, coded, tmp_path
):
    partitioned_path = str(tmp_path / "by_code")
    compacted_path = str(tmp_path / "compacted 100%")
    assert rows(tools.partition_dataset(spark, coded, partitioned_path, "code")) == [
        ("007", 30),
        (None, 10),
    ]
    assert tools.measure_dataset(spark, partitioned_path).first().total_files == 2
    spark.read.parquet(coded).write.mode("append").partitionBy("code").parquet(
        partitioned_path
    )
    assert tools.measure_dataset(spark, partitioned_path).first().total_files == 10
    sizes_df = tools.compact_dataset(
        spark, partitioned_path, compacted_path, "code"
    ).select("folder", "own_files", "total_files")
    assert rows(sizes_df) == [
        ("", 0, 2),
        ("code=007", 1, 1),
        ("code=__HIVE_DEFAULT_PARTITION__", 1, 1),
    ]


def test_verify_dataset_reports_mismatches_per_group(spark, coded, tmp_path):
    partitioned_path = tmp_path / "by_code"
    tools.partition_dataset(spark, coded, str(partitioned_path), "code")
    spark.range(1).write.mode("append").parquet(str(partitioned_path / "code=007"))
    expected = [("007", 30, 31, False), (None, 10, 10, True)]
    assert (
        rows(tools.verify_dataset(spark, coded, str(partitioned_path), "code"))
        == expected
    )


def test_extract_tools_read_partitioned_datasets_without_source_tables(
    spark, awkward_dir, tmp_path
):
    layouts.partition_by_vendor(spark, awkward_dir, str(tmp_path))
    layouts.partition_by_month(spark, awkward_dir, str(tmp_path))
    vendor_df = tools.extract_vendor(spark, f"{tmp_path}/trips_by_vendor", 1)
    period_df = tools.extract_period(
        spark,
        f"{tmp_path}/trips_by_month",
        datetime(2023, 8, 15),
        datetime(2023, 10, 1),
    )
    assert_matches_sql(vendor_df, awkward_dir, layouts_sql.SCAN_VENDOR_PARTITION)
    assert_matches_sql(period_df, awkward_dir, layouts_sql.SCAN_MONTH_PARTITIONS)


def test_tools_do_not_overwrite_existing_dataset(spark, coded, tmp_path):
    target = str(tmp_path / "copies")
    assert rows(tools.replicate_dataset(spark, coded, target, copies=3)) == [(120,)]
    writers = {
        tools.replicate_dataset: 2,
        tools.partition_dataset: "code",
        tools.compact_dataset: "code",
    }
    for tool, argument in writers.items():
        with pytest.raises(AnalysisException, match="already exists"):
            tool(spark, coded, target, argument)


def test_load_deliveries_skips_loaded_months_and_retries_failed_ones(spark, tmp_path):
    def write_delivery(month, table_name="trips"):
        trip = {"fare_amount": 5.0, "Airport_fee": 1.0, "file_month": month}
        write_table(
            tmp_path / "landing" / str(month) / "part.parquet", table_name, [trip]
        )

    def load():
        report_df = tools.load_deliveries(
            spark, str(tmp_path / "landing" / "{month}"), str(tmp_path / "stored")
        )
        return rows(report_df.filter("file_month <= 4"))

    write_delivery(1)
    write_delivery(2, "trips_incomplete")
    write_delivery(3)
    # Deliberately truncate the Parquet file so it is unreadable.
    (tmp_path / "landing" / "3" / "part.parquet").write_bytes(b"PAR1")
    loaded_stats = (1, 1, 5.0)
    empty_stats = (0, 0, None)
    failures = [
        (2, "incomplete", *empty_stats),
        (3, "unreadable", *empty_stats),
        (4, "absent", *empty_stats),
    ]
    assert load() == [(1, "loaded", *loaded_stats), *failures]
    write_delivery(2)
    assert load() == [
        (1, "kept", *loaded_stats),
        (2, "loaded", *loaded_stats),
        *failures[1:],
    ]
