import math

import pyarrow.parquet as pq
import pytest

from farelake.sources import compaction
from farelake.sources.compaction import CompactionError, compact
from farelake.sources.datasets import write_dataset
from tests.support.compare import assert_same_rows


@pytest.fixture
def fragments(spark, tmp_path):
    """Write a dataset with six files per partition: 5,400 identical rows for key 2, 540 for null and 60 for key 1."""
    df = spark.range(6000, numPartitions=6).selectExpr(
        "if(id % 10 > 0, 2, if(id % 100 = 0, 1, NULL)) AS key", "id"
    )
    return write_dataset(
        df.selectExpr("key", "if(key = 2, 0, id) AS value"),
        str(tmp_path / "small"),
        ["key"],
    )


@pytest.mark.parametrize("limit", [540, 1000, 10_000])
def test_compact_minimizes_file_count_within_row_limit(fragments, tmp_path, limit):
    assert_same_rows(
        compact(fragments, str(tmp_path / "even"), ["key"], limit), fragments
    )
    for partition_dir in (tmp_path / "even").glob("key=*"):
        row_counts = [
            pq.read_metadata(file).num_rows for file in partition_dir.glob("*.parquet")
        ]
        assert max(row_counts) <= limit
        assert len(row_counts) == math.ceil(sum(row_counts) / limit)
        assert max(row_counts) - min(row_counts) <= 6


@pytest.mark.parametrize("limit", [100, 540])
def test_compact_writes_one_file_per_task(fragments, tmp_path, limit):
    compact(fragments, str(tmp_path / "even"), ["key"], limit)
    task_ids = sorted(
        int(file.name.split("-")[1]) for file in tmp_path.glob("even/key=*/*.parquet")
    )
    assert task_ids == list(
        range(sum(math.ceil(num_rows / limit) for num_rows in (5400, 540, 60)))
    )


def test_compact_raises_on_row_count_mismatch(fragments, tmp_path, monkeypatch):
    monkeypatch.setattr(
        compaction,
        "write_dataset",
        lambda df, *args: write_dataset(df.filter("value != 10"), *args),
    )
    with pytest.raises(CompactionError, match="row counts changed"):
        compact(fragments, str(tmp_path / "even"), ["key"], 1000)


def test_compact_rebalances_uneven_input_into_equal_files(spark, tmp_path):
    # Most input files have fewer rows than there are output files, and one exceeds the per-file row limit.
    for num_rows in (1, 2, 3, 5, 7, 82):
        spark.range(num_rows, numPartitions=1).write.mode("append").parquet(
            str(tmp_path / "uneven" / "key=1")
        )
    source_df = spark.read.parquet(str(tmp_path / "uneven"))
    assert_same_rows(compact(source_df, str(tmp_path / "even"), ["key"], 10), source_df)
    assert [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("even/key=1/*.parquet")
    ] == [10] * 10
