"""Test that searching only the largest hash buckets finds the same top keys as a full aggregation."""

from collections import Counter

import pytest

from farelake.operators import frequencies
from farelake.operators.frequencies import find_top_keys_high_cardinality
from tests.support.compare import assert_same_rows, plan, rows

KEY_DISTRIBUTIONS = {
    "skewed": "if(id % 3 = 0, NULL, if(id < 6000, floor(sqrt(id)), id))",
    "all different": "id",
    "more ties than buckets searched": "id % 500",
    "fewer hot keys than asked for": "if(id % 2 = 0, -1, id)",
    "fewer keys than asked for": "id % 3",
}


def make_keyed_df(spark, distribution):
    return spark.range(30_000).selectExpr(f"{KEY_DISTRIBUTIONS[distribution]} AS key")


@pytest.mark.parametrize("buckets", [100, frequencies.HASH_BUCKETS])
@pytest.mark.parametrize("shape", KEY_DISTRIBUTIONS)
def test_top_keys_are_exact_for_all_distributions(spark, monkeypatch, shape, buckets):
    monkeypatch.setattr(frequencies, "HASH_BUCKETS", buckets)
    df = make_keyed_df(spark, shape)
    counts = Counter(key for (key,) in rows(df))
    top_keys = sorted(counts, key=lambda key: (-counts[key], key is None, key))[:10]
    expected = [
        (rank, key, counts[key], counts[key] / 30_000)
        for rank, key in enumerate(top_keys, 1)
    ]
    assert_same_rows(find_top_keys_high_cardinality(df, ["key"]), expected)


def test_falls_back_to_full_aggregation_only_without_hot_keys(spark):
    assert "hashpartitioning(key" not in plan(
        find_top_keys_high_cardinality(make_keyed_df(spark, "skewed"), ["key"])
    )
    assert "hashpartitioning(key" in plan(
        find_top_keys_high_cardinality(
            make_keyed_df(spark, "more ties than buckets searched"), ["key"]
        )
    )
