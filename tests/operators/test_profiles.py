import math

from farelake.operators.profiles import profile_key_skew, profile_measures
from tests.support.compare import assert_same_rows


def test_statistics_use_only_finite_values(table):
    records = [
        (1, value) for value in (-4.0, -0.0, 10.0, None, math.nan, -math.inf)
    ] + [(None, math.nan)]
    profile_df = profile_measures(
        table("part int, amount double", records), ["amount"], by=["part"]
    )
    expected = [
        (1, "amount", 6, 1, 2, 1, -4.0, 10.0, 2.0),
        (None, "amount", 1, 0, 1, 0, None, None, None),
    ]
    assert_same_rows(profile_df, expected)


def test_key_skew_uses_lower_median_across_column_types(table):
    numbers = [1] * 5 + [2] * 3 + [None] * 2 + [3]
    texts = ["1"] * 9 + ["", "null"]
    skew_df = profile_key_skew(
        table("number int, text string", zip(numbers, texts)), ["number", "text"]
    )
    assert_same_rows(skew_df, [("number", 4, 2, 5, 2, 2.5), ("text", 3, 0, 9, 1, 9.0)])
