import math
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from farelake.operators import joins
from farelake.operators.joins import (
    balanced_join,
    broadcast_join,
    compute_join_cardinality,
    lookup_join,
    salted_join,
    shuffle_join,
)
from farelake.plans.costs import QueryProfiler
from tests.support.compare import (
    assert_same_rows,
    final_plan,
    plan,
    rows,
    settings,
    count_rows_per_task,
)

STRATEGIES = {
    "lookup": lookup_join,
    "balanced": balanced_join,
    "roughly_balanced": partial(balanced_join, weighed_one_in=8),
    "broadcast": broadcast_join,
    "salted": salted_join,
    "one_salt": partial(salted_join, salts=1),
    "shuffle": shuffle_join,
}
JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
KEYED_ROWS = st.lists(
    st.tuples(st.integers(0, 2), st.sampled_from([None, 1, 1, 1, 2, 3])), max_size=30
)


def nested_loop_join(fact, dimension, how):
    """Compute the reference join result for ``(value, key)`` rows using nested loops."""
    joined_rows = []
    for value, key in fact:
        matched_labels = [
            label
            for label, dimension_key in dimension
            if key is not None and key == dimension_key
        ]
        if how in ("left_semi", "left_anti"):
            joined_rows += (
                [(value, key)] if bool(matched_labels) == (how == "left_semi") else []
            )
        else:
            joined_rows += [
                (value, key, label)
                for label in matched_labels or ([None] if how == "left" else [])
            ]
    return joined_rows


def skewed(spark, hot_key, num_rows=48_000):
    """Build a skewed DataFrame: a third of the rows are identical with ``hot_key``; the rest span 997 keys."""
    is_hot = col("id") % 3 == 0
    key = when(is_hot, lit(hot_key)).otherwise(col("id") % 997)
    return spark.range(num_rows).select(
        key.alias("key"), when(~is_hot, col("id")).alias("value")
    )


def labels(spark):
    return spark.range(1000).select(
        col("id").alias("key"), col("id").cast("string").alias("label")
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("strategy", STRATEGIES)
def test_all_strategies_match_reference_join(table, strategy, how):
    fact = (
        [(0, 2)] * 60
        + [(value, 1) for value in range(6)]
        + [(7, 5), (7, 5), (8, 6)]
        + [(9, None)] * 30
    )
    dimension = (
        [(10, 1), (11, 1), (20, 2), (0, None)]
        + [(label % 7, 5) for label in range(40)]
        + [(90, 9)] * 40
    )
    input_dfs = table("value int, key int", fact), table(
        "label int, key bigint", dimension
    )
    joined_df = STRATEGIES[strategy](*input_dfs, ["key"], how)
    assert (
        joined_df.columns
        == ["value", "key", "label"][: 3 if how in ("inner", "left") else 2]
    )
    assert_same_rows(joined_df, nested_loop_join(fact, dimension, how))


@given(
    fact=KEYED_ROWS,
    dimension=KEYED_ROWS,
    how=st.sampled_from(JOIN_TYPES),
    salts=st.integers(1, 40),
)
def test_salting_does_not_drop_or_duplicate_rows(table, fact, dimension, how, salts):
    input_dfs = table("value int, key int", fact), table(
        "label int, key int", dimension
    )
    expected = nested_loop_join(fact, dimension, how)
    assert_same_rows(salted_join(*input_dfs, ["key"], how, salts=salts), expected)
    assert_same_rows(balanced_join(*input_dfs, ["key"], how), expected)
    assert_same_rows(
        balanced_join(*input_dfs, ["key"], how, weighed_one_in=salts), expected
    )


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_composite_keys_with_nan_and_negative_zero(table, strategy):
    fact_df = table(
        "a double, b string",
        [(math.nan, "x"), (-0.0, "x"), (1.0, None), (0.0, "y")] * 5,
    )
    dimension_df = table(
        "b string, a double, label int",
        [("x", math.nan, 1), ("x", 0.0, 2), (None, 1.0, 3)],
    )
    assert_same_rows(
        STRATEGIES[strategy](fact_df, dimension_df, ["a", "b"]),
        [(math.nan, "x", 1), (0.0, "x", 2)] * 5,
    )


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_rejects_invalid_join_arguments(table, strategy):
    join_fn = STRATEGIES[strategy]
    df = table("key int, value int", [])
    with pytest.raises(ValueError, match="how must be"):
        join_fn(df, df.select("key"), ["key"], "full")
    with pytest.raises(ValueError, match="at least one column"):
        join_fn(df, df.select("key"), [])
    with pytest.raises(ValueError, match="outside the key: value"):
        join_fn(df, df, ["key"])


def test_small_dimension_is_broadcast_without_shuffling_fact_table(spark):
    query_plan = plan(lookup_join(skewed(spark, 7), labels(spark), ["key"]))
    assert "BroadcastHashJoin" in query_plan
    assert "hashpartitioning" not in query_plan


def test_dimension_with_large_uncompressed_size_is_not_broadcast(spark, tmp_path):
    labels(spark).withColumn("label", lit("x" * 20_000)).write.parquet(
        str(tmp_path / "labels")
    )
    joined_df = lookup_join(
        skewed(spark, 7), spark.read.parquet(str(tmp_path / "labels")), ["key"]
    )
    assert "ShuffledHashJoin" in plan(joined_df)


def test_uses_sort_merge_join_when_dimension_exceeds_hash_table_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "HASH_TABLE_BYTES", 100)
    joined_df = balanced_join(skewed(spark, 7), labels(spark), ["key"])
    assert "SortMergeJoin" in plan(joined_df)
    assert joined_df.count() == 48_000


def test_rows_replicated_by_salting_count_toward_hash_table_limit(
    spark, table, monkeypatch
):
    monkeypatch.setattr(joins, "HASH_TABLE_BYTES", 1500)
    dimension_df = table("key bigint, label string", [(7, "x" * 1000)])
    assert "ShuffledHashJoin" in plan(
        balanced_join(skewed(spark, 8), dimension_df, ["key"])
    )
    assert "SortMergeJoin" in plan(
        balanced_join(skewed(spark, 7), dimension_df, ["key"])
    )


def test_key_weight_computation_scans_each_side_once(spark):
    weights_df = joins._compute_key_weights(
        skewed(spark, 7), labels(spark), ["key"], "inner", 8
    )
    assert "ReusedExchange" in final_plan(weights_df)


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.parametrize("hot_key", [7, None])
def test_salting_spreads_hot_key_across_tasks(spark, hot_key):
    join_args = skewed(spark, hot_key), labels(spark), ["key"], "left"
    mean_rows_per_task = 48_000 / 16
    assert count_rows_per_task(shuffle_join(*join_args))[0] >= 16_000
    assert count_rows_per_task(salted_join(*join_args))[0] < 2 * mean_rows_per_task
    assert count_rows_per_task(balanced_join(*join_args))[0] < 2 * mean_rows_per_task
    assert count_rows_per_task(lookup_join(*join_args))[0] < 2 * mean_rows_per_task


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_balanced_join_splits_hot_key_on_dimension_side(spark, how):
    rows_per_task = count_rows_per_task(
        balanced_join(labels(spark), skewed(spark, 7), ["key"], how)
    )
    assert rows_per_task[0] < 2 * 48_000 / 16
    assert sum(rows_per_task) == {"inner": 48_000, "left": 48_003}[how]


@pytest.mark.parametrize(
    ("how", "hot_key"), [("inner", -1), ("left_semi", -1), ("left_anti", 7)]
)
def test_hot_key_with_no_output_rows_is_not_shuffled(spark, how, hot_key):
    fact_df = spark.range(48_000).selectExpr(
        f"if(id % 10 > 0, {hot_key}, id % 1999) AS key", "xxhash64(id) AS value"
    )
    join_args = (fact_df, labels(spark), ["key"], how)
    profiler = QueryProfiler()
    baseline_metrics = profiler.measure(shuffle_join(*join_args))
    balanced_metrics = profiler.measure(balanced_join(*join_args))
    assert balanced_metrics.same_result(baseline_metrics)
    assert balanced_metrics.shuffle_bytes < baseline_metrics.shuffle_bytes / 2


def test_aqe_splits_skewed_partition_in_shuffle_join(spark):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    fact_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 50 > 0, 7, id) AS key"
    )
    with settings(spark, skew_conf):
        assert "SortMergeJoin(skew=true)" in final_plan(
            shuffle_join(fact_df, labels(spark), ["key"])
        )


def test_join_cardinality_counts_output_rows_per_key(table):
    fact_df = table("key int", [(1,)] * 3 + [(2,), (None,), (None,)])
    dimension_df = table("key int", [(1,), (1,), (3,), (None,)])
    assert rows(compute_join_cardinality(fact_df, dimension_df, ["key"])) == [
        (1, 3, 2, 6),
        (2, 1, 0, 0),
        (None, 2, 0, 0),
    ]
