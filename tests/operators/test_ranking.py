import math
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from farelake.operators.ranking import BLOCK_BITS, exact_percentiles, rank_descending
from tests.support.compare import assert_same_rows, plan, count_rows_per_task

AMOUNTS = st.one_of(
    st.sampled_from([None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.0]), st.floats()
)
BLOCK_SIZE = 1 << BLOCK_BITS
SECONDS = st.one_of(
    st.sampled_from([None, -1, 0, BLOCK_SIZE - 1, BLOCK_SIZE]),
    st.integers(-(2**63), 2**63 - 1),
)


def amount_sort_key(amount):
    if amount is None:
        return 0, 0
    return (2, 0) if math.isnan(amount) else (1, amount)


@given(amounts=st.lists(AMOUNTS, max_size=40))
def test_rank_is_one_plus_count_of_greater_values(table, amounts):
    ranked = rank_descending(
        table("id int, amount double", enumerate(amounts)), "amount"
    ).collect()
    expected = [
        1 + sum(amount_sort_key(other) > amount_sort_key(amount) for other in amounts)
        for amount in amounts
    ]
    assert [row.rank for row in ranked] == sorted(expected)
    assert sorted((row.id, row.rank) for row in ranked) == list(enumerate(expected))


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.parametrize("tie", [500.5, None])
def test_global_rank_spreads_large_tie_across_partitions(spark, tie):
    amount = (
        when(col("id") % 3 == 0, lit(tie)).otherwise(col("id") % 1000).cast("double")
    )
    df = spark.range(48_000).select(amount.alias("amount"))
    ranked_df = rank_descending(df, "amount")
    assert_same_rows(
        ranked_df, df.selectExpr("rank() OVER (ORDER BY amount DESC)", "amount")
    )
    ranks = ranked_df.toArrow()["rank"].to_pylist()
    assert ranks == sorted(ranks)
    assert count_rows_per_task(ranked_df)[0] < 1.1 * 48_000 / 16
    assert "SinglePartition" not in plan(ranked_df)


@given(records=st.lists(st.tuples(st.sampled_from([None, 1, 2]), SECONDS), max_size=60))
def test_exact_percentiles_match_nearest_rank(table, records):
    percents = [1, 50, 95, 100]
    groups = defaultdict(list)
    for key, value in records:
        if value is not None:
            groups[key].append(value)
    expected = [
        (
            key,
            percent,
            len(values),
            sorted(values)[-(-len(values) * percent // 100) - 1],
        )
        for key, values in groups.items()
        for percent in percents
    ]
    assert_same_rows(
        exact_percentiles(
            table("key int, value bigint", records), ["key"], "value", percents
        ),
        expected,
    )


@pytest.mark.parametrize("percents", [[], [0], [101]])
def test_rejects_empty_or_out_of_range_percents(spark, percents):
    with pytest.raises(ValueError, match="between 1 and 100"):
        exact_percentiles(spark.range(1), [], "id", percents)
