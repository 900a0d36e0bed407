import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from farelake.operators.salting import (
    add_salt,
    apply_salt_plan,
    expand_salts,
    count_rows_per_partition,
    build_salt_plan,
)
from tests.support.compare import assert_same_rows, plan, rows


def test_add_salt_distributes_duplicate_rows_evenly(spark):
    duplicates_df = spark.range(40_000).select(lit("stuck").alias("key"))
    counts = dict(add_salt(duplicates_df, "salt").groupBy("salt").count().collect())
    assert sorted(counts) == list(range(20))
    assert all(abs(count - 2000) < 5 * math.sqrt(2000) for count in counts.values())


def test_add_salt_is_independent_of_row_order_within_partition(table):
    values = [(i % 50,) for i in range(200)]
    forward_df, reversed_df = (
        table("value int", records).coalesce(1) for records in (values, values[::-1])
    )
    assert rows(add_salt(forward_df, "salt")) == rows(add_salt(reversed_df, "salt"))


@pytest.mark.parametrize("operator", [add_salt, expand_salts])
def test_rejects_zero_salt_buckets(table, operator):
    with pytest.raises(ValueError):
        operator(table("key int", []), "salt", 0)


def test_salt_plan_includes_only_skewed_keys(table):
    keys = [(1,)] * 25 + [(2,)] * 11 + [(3,)] * 10 + [(4,)] * 3 + [(None,)] * 100
    assert rows(build_salt_plan(table("key int", keys), ["key"], tasks=5)) == [
        (1, 25, 3, 9),
        (2, 11, 2, 6),
    ]


def test_salt_plan_splits_one_join_side_and_replicates_the_other(table):
    salt_plan_df = table("key int, salts int", [(1, 3)])
    df = table("tag bigint, key int", [(-1, 1), (4, 2), (5, None)])
    salted_df = apply_salt_plan(df, salt_plan_df, ["key"], "salt", split_by=col("tag"))
    assert_same_rows(salted_df, [(-1, 1, 2), (4, 2, 0), (5, None, 0)])
    replicated_df = apply_salt_plan(df, salt_plan_df, ["key"], "salt")
    assert_same_rows(
        replicated_df, [(-1, 1, 0), (-1, 1, 1), (-1, 1, 2), (4, 2, 0), (5, None, 0)]
    )


def test_partition_row_counts_match_actual_shuffle(spark):
    df = spark.range(5000).selectExpr(
        "string(nullif(id % 5, 0)) AS key", "id % 7 AS salt"
    )
    partitionings = {"plain": ["key"], "salted": ["key", "salt"]}
    expected = [
        (name, partition, count)
        for name, keys in partitionings.items()
        for (partition,), count in Counter(
            df.repartition(11, *keys).select(spark_partition_id()).collect()
        ).items()
    ]
    assert_same_rows(count_rows_per_partition(df, partitionings, 11), expected)
