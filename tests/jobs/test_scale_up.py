"""Tests for the Parquet row group sizes and encoding of the scale-up jobs' replicated data."""

import pyarrow.parquet as pq

from farelake.jobs import scale_up
from tests.support.tables import write_tables


def row_groups(dataset):
    footers = map(pq.read_metadata, dataset.rglob("*.parquet"))
    return [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]


def test_replicated_row_groups_are_capped_for_parallel_reads(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", trips=[{"VendorID": 2, "file_month": 7}] * 21_000
    )
    scale_up.end_to_end_run(spark, data_dir, str(tmp_path / "lake"))
    for name in ("replicated_trips", "trips_by_vendor"):
        sizes = [group.num_rows for group in row_groups(tmp_path / "lake" / name)]
        assert sum(sizes) == 50 * 21_000
        assert max(sizes) <= 1_000_000


def test_replicated_write_reduces_page_header_overhead_and_preserves_statistics(
    spark, tmp_path
):
    trips = [
        {"VendorID": 2, "fare_amount": fare, "file_month": 7}
        for fare in (None, 3.0, 9.5)
        for _ in range(1000)
    ]
    scale_up.build_replicated_dataset(
        spark, write_tables(tmp_path / "data", trips=trips), str(tmp_path / "lake")
    )
    dataset = tmp_path / "lake" / "replicated_trips"
    spark.read.parquet(str(dataset)).write.parquet(str(tmp_path / "plain"))
    (replicated,), (baseline,) = row_groups(dataset), row_groups(tmp_path / "plain")
    assert replicated.num_rows == baseline.num_rows == 50 * len(trips)
    assert replicated.total_byte_size < baseline.total_byte_size / 2
    for index in range(baseline.num_columns):
        assert (
            replicated.column(index).statistics.to_dict()
            == baseline.column(index).statistics.to_dict()
        )
