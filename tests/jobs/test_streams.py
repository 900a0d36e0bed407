"""Tests that streaming job results are independent of file arrival order and restarts."""

import pytest

from farelake.jobs import streams, streams_sql
from farelake.trips.tables import USABLE_LAYOUTS
from tests.support.compare import assert_matches_sql, settings
from tests.support.tables import make_edge_case_tables, write_table


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_monthly_ingest, streams_sql.STREAM_MONTHLY_INGEST),
        (streams.stream_vendor_reports, streams_sql.STREAM_VENDOR_REPORTS),
        (streams.stream_enrich_trips, streams_sql.STREAM_ENRICH_TRIPS),
        (streams.stream_hot_zone_alerts, streams_sql.STREAM_HOT_ZONE_ALERTS),
    ],
    ids=["ingest", "reports", "enrich", "alerts"],
)
def test_restarts_do_not_lose_or_duplicate_rows(spark, tmp_path, job, sql):
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for name in ("taxi_vendors", "taxi_zones"):
        write_table(data_dir / f"{name}.parquet", name, tables[name])

    def write_input_batch(part):
        for layout in USABLE_LAYOUTS:
            write_table(
                data_dir / f"{layout}.parquet" / f"{part}.parquet",
                layout,
                tables[layout][part::3],
            )

    def run_and_verify():
        assert_matches_sql(
            job(spark, str(data_dir), str(output_dir)), str(data_dir), sql
        )

    for layout in USABLE_LAYOUTS:
        (data_dir / f"{layout}.parquet").mkdir()
    assert job(spark, str(data_dir), str(output_dir)).isEmpty()
    for part in (2, 0):
        write_input_batch(part)
        run_and_verify()
    # Delete the commit log entry to simulate a crash just after the batch wrote its output.
    (commits_dir,) = output_dir.glob("checkpoints/*/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink()
    write_input_batch(1)
    run_and_verify()
    run_and_verify()


def test_multi_file_batch_writes_one_file_for_rare_vendor_and_splits_hot_vendor(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    for part in range(24):
        trips = [
            {
                "VendorID": min(2 + n // 498, 3),
                "fare_amount": n / 7 + part,
                "file_month": 6,
            }
            for n in range(500)
        ]
        write_table(
            data_dir / f"{USABLE_LAYOUTS[part % 2]}.parquet" / f"{part}.parquet",
            USABLE_LAYOUTS[part % 2],
            trips,
        )
    (data_dir / "trips_legacy.parquet").mkdir()
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        streams.stream_monthly_ingest(spark, str(data_dir), str(tmp_path / "output"))
    hot, rare = (
        list(tmp_path.glob(f"output/streamed_trips/vendorid={vendor}/*.parquet"))
        for vendor in (2, 3)
    )
    assert len(hot) > len(rare) == 1
