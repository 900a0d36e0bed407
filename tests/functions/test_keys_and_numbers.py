import math

from pyspark.sql.functions import col, lit
from farelake.functions.keys import content_hash, position_hash, recode, salted_key
from tests.support.compare import rows, settings


def evaluate_expression(table, dtype, values, expression):
    return [
        result
        for (result,) in table(f"x {dtype}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_recode_labels_mapped_values_and_casts_others_to_string(table):
    recoded = evaluate_expression(
        table, "bigint", [2, 3, 12, -2, None], recode(col("x"), {2: "hot", 3: "warm"})
    )
    assert recoded == ["hot", "warm", "12", "-2", None]


def test_salted_key_is_null_for_a_null_key(table):
    assert evaluate_expression(
        table, "bigint", [7, -1, None], salted_key(col("x"), lit(0))
    ) == ["7-0", "-1-0", None]


def test_content_hash_distinguishes_null_positions_and_supports_maps(table):
    df = table(
        "a int, b int, tags map<string, int>",
        [(1, None, None), (None, 1, None), (None, 1, {"x": 1})],
    )
    assert df.select(content_hash(df.schema)).distinct().count() == 3


def test_position_hash_distinguishes_duplicates_and_is_stable_across_file_splits(
    spark, tmp_path
):
    path = str(tmp_path / "same")
    spark.range(3000, numPartitions=3).select(lit(1).alias("x")).write.parquet(path)
    hashes = rows(spark.read.parquet(path).select(position_hash()))
    assert len(set(hashes)) == 3000
    with settings(spark, {"spark.sql.files.maxPartitionNum": 1}):
        assert rows(spark.read.parquet(path).select(position_hash())) == hashes
