import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from farelake.operators.listings import folder_sizes
from farelake.sources.datasets import (
    dataset_bytes,
    write_noop,
    list_data_files,
    write_dataset,
    write_partitioned_dataset,
)
from tests.support.compare import assert_same_rows, rows, settings


def count_files_per_partition(root):
    return {
        partition_dir.name: len(list(partition_dir.glob("*.parquet")))
        for partition_dir in root.glob("*=*")
    }


def test_round_trip_preserves_partition_column_order_and_types(table, tmp_path):
    records = [(1, "007", 1.5), (1, "007", 1.5), (2, "a/b=c", None), (None, None, 0.0)]
    df = table("id bigint, code string, amount double", records)
    written_df = write_dataset(df, str(tmp_path / "set"), ["id", "code"])
    assert written_df.schema == df.schema
    assert_same_rows(written_df, records)


def test_overwrite_is_opt_in_and_replaces_all_partitions(spark, table, tmp_path):
    path = str(tmp_path / "set")
    schema = "key int, value int"
    write_dataset(table(schema, [(1, 1), (2, 2)]), path, ["key"])
    with pytest.raises(AnalysisException, match="already exists"):
        write_dataset(table(schema, [(2, 9)]), path, ["key"])
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert rows(
            write_dataset(table(schema, [(2, 9)]), path, ["key"], "overwrite")
        ) == [(2, 9)]


@pytest.mark.parametrize("files", [2, 40])
def test_partitioned_write_scans_once_coalesces_rare_keys_and_splits_hot_key(
    spark, tmp_path, files
):
    key = "if(id % 200 < 3, nullif(id % 200, 2), 9) AS key"
    spark.range(40_000, numPartitions=files).selectExpr(
        "xxhash64(id) AS id", key
    ).write.parquet(str(tmp_path / "flat"))
    df = spark.read.parquet(str(tmp_path / "flat"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        written_df = write_partitioned_dataset(
            df.mapInArrow(count_rows, df.schema), str(tmp_path / "set"), ["key"]
        )
    assert rows_read.value == 40_000
    assert_same_rows(written_df, df)
    file_counts = count_files_per_partition(tmp_path / "set")
    assert file_counts.pop("key=9") > 1
    assert file_counts == {"key=0": 1, "key=1": 1, "key=__HIVE_DEFAULT_PARTITION__": 1}


def test_file_listing_matches_file_system(spark, tmp_path):
    root = tmp_path / "set"
    write_dataset(
        spark.range(100, numPartitions=2).withColumn("key", col("id") % 3),
        str(root),
        ["key"],
    )
    (root / "key=0" / "notes.txt").write_text("not a data file")
    sizes = {
        subdir.name: [file.stat().st_size for file in subdir.glob("*.parquet")]
        for subdir in root.glob("key=*")
    }
    sizes_df = folder_sizes(list_data_files(spark, str(root))).select(
        "folder", "files", "bytes"
    )
    assert_same_rows(
        sizes_df,
        [
            (name, len(file_sizes), sum(file_sizes))
            for name, file_sizes in sizes.items()
        ],
    )
    assert dataset_bytes(spark, str(root)) == sum(map(sum, sizes.values()))


def test_write_noop_evaluates_every_column(spark):
    assert write_noop(spark.range(10), top=F.max("id")) == {"row_count": 10, "top": 9}
    with pytest.raises(Exception, match="was computed"):
        write_noop(
            spark.range(10).withColumn(
                "unused", raise_error("was computed").cast("int")
            )
        )
