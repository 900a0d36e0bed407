import pytest
from pyspark.sql.functions import lit

from farelake.plans import sizing
from farelake.plans.costs import QueryProfiler
from farelake.plans.sizing import (
    broadcast_limit,
    decoded_bytes,
    fits_broadcast,
    fits_hash_tables,
    get_shuffle_partitions,
)
from tests.support.compare import settings


@pytest.mark.parametrize(
    ("setting", "expected"),
    [("-1", -1), ("512", 512), ("64k", 1 << 16), ("10MB", 10 << 20)],
)
def test_broadcast_limit_parses_size_units(spark, setting, expected):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_limit(spark) == expected


def test_initial_partition_num_overrides_shuffle_partitions(spark):
    assert get_shuffle_partitions(spark) == 8
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": 4000}
    ):
        assert get_shuffle_partitions(spark) == 4000


def test_string_size_is_measured_in_bytes(table):
    short_df, long_df = (
        table("id int, text string", [(1, text), (2, None)])
        for text in ("", "ü" * 1000)
    )
    assert decoded_bytes(long_df) - decoded_bytes(short_df) == 2000
    assert decoded_bytes(short_df.limit(0)) == 0
    assert fits_broadcast(short_df, 1000) and not fits_broadcast(long_df, 1000)


def test_fits_broadcast_rejects_large_files_without_scan_unless_filtered(
    spark, tmp_path, monkeypatch
):
    spark.range(10_000).selectExpr("id", "xxhash64(id) AS noise").write.parquet(
        str(tmp_path / "large")
    )
    large_df = spark.read.parquet(str(tmp_path / "large"))
    assert fits_broadcast(large_df.filter("id < 5"), 1000)
    monkeypatch.setattr(
        sizing, "decoded_bytes", lambda _: pytest.fail("the table was read")
    )
    assert not fits_broadcast(large_df.select("noise"), 1000)


def test_fits_broadcast_is_false_when_broadcast_is_disabled(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not fits_broadcast(spark.range(0))


def test_fits_hash_tables_is_false_for_skewed_partition(spark):
    df = spark.range(8000).withColumn("hot", lit(1))
    limit = decoded_bytes(df) // 2
    assert fits_hash_tables(df, ["id"], limit)
    assert not fits_hash_tables(df, ["hot"], limit)


def test_profiler_reports_scan_shuffle_and_task_metrics(spark, tmp_path):
    path = tmp_path / "numbers"
    spark.range(30_000, numPartitions=3).write.parquet(str(path))
    df = spark.read.parquet(str(path))
    profiler = QueryProfiler()
    scan = profiler.measure(df)
    shuffled = profiler.measure(df.repartition(2, lit(1)))
    assert (scan.files_read, scan.bytes_opened) == (
        3,
        sum(file.stat().st_size for file in path.glob("*.parquet")),
    )
    assert scan.shuffle_bytes < 1000 < 30_000 < shuffled.shuffle_bytes
    assert (shuffled.tasks, shuffled.largest_task_rows, shuffled.result_rows) == (
        1,
        30_000,
        30_000,
    )
    assert (
        scan.checksum
        == shuffled.checksum
        != profiler.measure(df.selectExpr("id + 1 AS id")).checksum
    )


def test_profiler_reports_spill_bytes(spark):
    df = spark.range(20_000, numPartitions=2).selectExpr("-id AS id")
    with settings(spark, {"spark.sql.windowExec.buffer.spill.threshold": 1000}):
        assert (
            QueryProfiler()
            .measure(df.selectExpr("max(id) OVER (PARTITION BY id % 2) AS top"))
            .spill_bytes
            > 0
        )
    assert QueryProfiler().measure(df).spill_bytes == 0
