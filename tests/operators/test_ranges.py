import math

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from farelake.operators import ranges
from farelake.operators.ranges import bisect_skewed_ranges
from tests.support.compare import assert_same_rows


def bisect_recursively(values, num_partitions):
    non_null_values = [value for value in values if value is not None]
    max_rows = math.ceil(len(non_null_values) / num_partitions)

    def split_range(lower, upper, depth):
        count = sum(lower <= value <= upper for value in non_null_values)
        if count > max_rows and lower < upper:
            midpoint = (lower + upper) // 2
            return split_range(lower, midpoint, depth + 1) + split_range(
                midpoint + 1, upper, depth + 1
            )
        return [(lower, upper, depth, count)] if count else []

    return (
        split_range(min(non_null_values), max(non_null_values), 0)
        if non_null_values
        else []
    )


@given(
    values=st.lists(
        st.one_of(st.none(), st.integers(-9, 9), st.integers(-(10**12), 10**12)),
        max_size=60,
    ),
    parts=st.integers(1, 20),
)
@example(values=[5] * 10, parts=4)
@example(values=[-3, -2], parts=2)
@example(values=[-(10**11), 10**11] + [12_345] * 30 + list(range(30)), parts=8)
def test_ranges_match_recursive_reference(table, values, parts):
    df = table("value bigint", [(value,) for value in values])
    assert_same_rows(
        bisect_skewed_ranges(df, "value", parts), bisect_recursively(values, parts)
    )


def test_result_is_independent_of_pass_count(table, monkeypatch):
    monkeypatch.setattr(ranges, "CELLS_PER_PASS", 4)
    values = [number**2 % 211 - 100 for number in range(150)]
    df = table("value int", [(value,) for value in values])
    assert_same_rows(
        bisect_skewed_ranges(df, "value", 70), bisect_recursively(values, 70)
    )


def test_rejects_zero_partitions(spark):
    with pytest.raises(ValueError, match="at least 1"):
        bisect_skewed_ranges(spark.range(1), "id", 0)
