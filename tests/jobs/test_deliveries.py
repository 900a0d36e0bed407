"""Check that jobs handle schema drift between files without data loss and skip unreadable tables."""

import pyarrow.parquet as pq
import pytest

from farelake import tools
from farelake.jobs import ingest, layouts, streams
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import write_table, write_tables


def corrupt_file(path):
    # Deliberately write invalid Parquet to simulate a corrupt file.
    path.write_text("this is not Parquet")


@pytest.mark.parametrize("without_fee", ["a", "c"])
def test_optional_column_is_preserved_when_missing_from_one_file(
    spark, tmp_path, without_fee
):
    data_dir = write_tables(tmp_path / "data")
    output_dir = tmp_path / "output"
    trips_path = tmp_path / "data" / "trips.parquet"
    trips_path.unlink()
    for name in "abc":
        write_table(
            trips_path / f"{name}.parquet",
            "trips",
            [{"VendorID": 1, "Airport_fee": 1.75, "file_month": 6}],
        )
    file_without_fee = trips_path / f"{without_fee}.parquet"
    pq.write_table(
        pq.read_table(file_without_fee).drop_columns("Airport_fee"), file_without_fee
    )

    layouts.partition_by_vendor(spark, data_dir, str(output_dir))
    streams.stream_monthly_ingest(spark, data_dir, str(output_dir))
    output_dfs = (
        spark.read.parquet(str(output_dir / name))
        for name in ("trips_by_vendor", "streamed_trips")
    )
    for trips in (ingest.ingest_monthly_files(spark, data_dir), *output_dfs):
        assert_same_rows(trips.select("airport_fee"), [(1.75,), (1.75,), (None,)])


def test_ingest_reports_corrupt_and_missing_tables_and_loads_the_rest(
    spark, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path,
        trips=[{"VendorID": 1, "file_month": 6}],
        trips_legacy=[{"file_month": 1}],
    )
    corrupt_file(tmp_path / "trips_wide.parquet")
    (tmp_path / "trips_incomplete.parquet").unlink()

    def run_and_check_logs(job):
        caplog.clear()
        result = job(spark, data_dir)
        assert "trips_wide.parquet: not readable as Parquet" in caplog.text
        assert "trips_incomplete.parquet: absent" in caplog.text
        return result

    assert_same_rows(
        run_and_check_logs(ingest.ingest_monthly_files).select("vendorid"),
        [(1,), (None,)],
    )
    expected = [
        (6, "trips", "loaded", None, 1, 1),
        (1, "trips_legacy", "loaded", None, 1, 1),
    ]
    expected += [
        (month, "none", "absent", None, 0, 0)
        for month in range(1, 13)
        if month not in (1, 6)
    ]
    assert_same_rows(
        run_and_check_logs(ingest.ingest_load_report),
        [*expected, (None, "trips_wide", "skipped", None, 0, 0)],
    )


def test_imported_table_streams_with_standard_schema(spark, tmp_path):
    trip = {"VendorID": "2", "fare_amount": 9.5, "file_month": 3}
    write_table(tmp_path / "raw" / "3.parquet", "trips_legacy", [trip])
    tools.import_monthly_files(
        spark, str(tmp_path / "raw" / "{month}.parquet"), str(tmp_path / "data")
    )
    reports = streams.stream_vendor_reports(spark, str(tmp_path / "data"))
    assert rows(reports) == [
        ("distance_by_rate", None, 1, None),
        ("fare_by_payment", None, 1, 9.5),
    ]
