import math

import pytest
from pyspark.sql.functions import col, when

from farelake.operators.sketches import (
    estimate_distinct_keys,
    find_heavy_hitters,
    estimate_key_counts,
)
from tests.support.compare import rows

NUM_ROWS = 300_000


@pytest.mark.parametrize("partitions", [1, 40])
@pytest.mark.parametrize(
    "place",
    ["id", f"{NUM_ROWS - 1} - id", f"id * 7919 % {NUM_ROWS}"],
    ids=["first", "last", "mixed"],
)
def test_heavy_hitters_meet_error_bounds_in_any_row_order(spark, partitions, place):
    # Each key k < 400 has 2k + 1 rows. All other rows have unique keys, which exceed the sketch's capacity.
    index_df = spark.range(NUM_ROWS, numPartitions=partitions).selectExpr(
        f"{place} AS n"
    )
    df = index_df.selectExpr("if(n < 160000, floor(sqrt(n)), n) AS a", "-7 AS b")
    counts = {key: 2 * key + 1 for key in range(400)}
    estimates = {
        a: estimate
        for a, b, estimate in find_heavy_hitters(df, ["a", "b"], 0.002).collect()
        if b == -7
    }
    assert estimates.keys() >= {
        key for key, count in counts.items() if count >= NUM_ROWS * 0.002
    }
    assert all(
        counts[key] >= NUM_ROWS * 0.001
        and abs(estimates[key] - counts[key]) <= NUM_ROWS * 0.0005
        for key in estimates
    )


def test_heavy_hitters_ignore_null_keys(table):
    df = table("a int, b bigint", [(1, 2**62)] + [(None, 1), (1, None)] * 50)
    assert rows(find_heavy_hitters(df, ["a", "b"], 0.5)) == [(1, 2**62, 1)]
    assert rows(find_heavy_hitters(df.filter("a IS NULL"), ["a", "b"], 0.5)) == []


def test_heavy_hitters_reject_invalid_arguments(table):
    with pytest.raises(TypeError, match="integer columns"):
        find_heavy_hitters(table("a string", []), ["a"], 0.1)
    with pytest.raises(ValueError, match="share"):
        find_heavy_hitters(table("a int", []), ["a"], 0)


def test_distinct_keys_shared_by_groups_count_once_overall(spark):
    df = spark.range(NUM_ROWS).selectExpr(
        "id % 2 AS part", "id div 2 AS a", "if(id < 100000, 0, NULL) AS b"
    )
    estimates = rows(
        estimate_distinct_keys(df, "part", {"singles": ["a"], "pairs": ["a", "b"]})
    )
    expected = pytest.approx(150_000, rel=0.025), pytest.approx(50_000, rel=0.025)
    assert estimates == [
        (0, NUM_ROWS // 2, *expected),
        (1, NUM_ROWS // 2, *expected),
        (None, NUM_ROWS, *expected),
    ]


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(NUM_ROWS).select(when(col("id") % 3 > 0, 1).alias("key"))
    estimates = {
        key: estimate
        for key, _, estimate in estimate_key_counts(df, ["key"], one_in=100).collect()
    }
    assert estimates == pytest.approx(
        {1: 200_000, None: 100_000}, abs=40 * math.sqrt(100_000)
    )
