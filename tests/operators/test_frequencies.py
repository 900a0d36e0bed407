import math

from farelake.operators.frequencies import (
    diff_rows,
    duplicate_count_histogram,
    find_top_keys,
    find_top_keys_by_period,
    key_shares,
)
from tests.support.compare import assert_same_rows, final_plan, plan, rows


def test_top_keys_break_ties_by_key_with_nulls_last(table):
    df = table("key int", [(5,)] * 3 + [(None,)] * 2 + [(9,)] * 2 + [(8,)] * 2 + [(1,)])
    assert rows(find_top_keys(df, ["key"], top=4)) == [
        (1, 5, 3, 0.3),
        (2, 8, 2, 0.2),
        (3, 9, 2, 0.2),
        (4, None, 2, 0.2),
    ]


def test_top_keys_avoid_global_sort(spark):
    query_plan = plan(find_top_keys(spark.range(100), ["id"]))
    assert "TakeOrderedAndProject" in query_plan
    assert "rangepartitioning" not in query_plan


def test_key_shares_reuse_count_shuffle_for_total(spark):
    assert "ReusedExchange" in final_plan(
        key_shares(spark.range(100).selectExpr("id % 3 AS key"), ["key"])
    )


def test_top_key_is_new_unless_ranked_in_previous_period(table):
    top_key_by_period = {1: None, 2: None, 3: 7, 4: None, 6: None}
    records = [
        (period, key)
        for period, top_key in top_key_by_period.items()
        for key in (top_key, top_key, 7, 8)
    ]
    result_df = find_top_keys_by_period(
        table("period int, key int", records), "period", ["key"], top=1
    )
    assert rows(result_df.select("period", "key", "share", "is_new")) == [
        (1, None, 0.5, True),
        (2, None, 0.5, False),
        (3, 7, 0.75, True),
        (4, None, 0.5, True),
        (6, None, 0.5, True),
    ]
    assert "WindowGroupLimit" in plan(result_df)


def test_diff_rows_counts_duplicates_and_matches_nulls_nans_and_signed_zeros(table):
    old_df = table(
        "amount double, flag string",
        [(math.nan, None), (0.0, "N"), (1.0, "N"), (1.0, "N"), (2.0, "n")],
    )
    new_df = table(
        "flag string, amount double",
        [(None, math.nan), ("N", -0.0), ("N", 1.0), ("N", 2.0)],
    )
    assert_same_rows(
        diff_rows(old_df, new_df),
        [(1.0, "N", 2, 1), (2.0, "n", 1, 0), (2.0, "N", 0, 1)],
    )


def test_duplicate_count_histogram(table):
    df = table(
        "key int, amount double",
        [(1, 0.0), (1, -0.0), (1, None), (1, None), (1, 5.0), (None, math.nan)],
    )
    assert_same_rows(
        duplicate_count_histogram(df, ["key"]), [(1, 2, 2), (1, 1, 1), (None, 1, 1)]
    )
