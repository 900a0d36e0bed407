import math
import random
from collections import defaultdict

from farelake.operators.groups import describe_groups
from tests.support.compare import assert_same_rows

PERCENTS = {"least": 1, "median": 50, "high": 95, "greatest": 100}


def test_counts_and_percentiles_match_reference_across_group_sizes(table):
    rng = random.Random(5)
    keys = [None] * 700 + [key for key in range(1, 42) for _ in range(key)]
    records = [
        (key, rng.choice((None, *range(9))), rng.randrange(-(10**6), 10**6))
        for key in keys
    ]
    records += [(20, 1, None), (50, None, None), (51, 3, 0), (51, 3, 0)]
    records_by_key = defaultdict(list)
    for key, *rest in records:
        records_by_key[key].append(rest)
    expected = []
    for key, group in records_by_key.items():
        values = sorted(value for _, value in group if value is not None)
        percentiles = (
            values[math.ceil(len(values) * pct / 100) - 1] if values else None
            for pct in PERCENTS.values()
        )
        expected.append(
            (
                key,
                len(group),
                len({target for target, _ in group} - {None}),
                *percentiles,
            )
        )

    df = table("key int, target int, value bigint", records)
    assert_same_rows(describe_groups(df, "key", "target", "value", PERCENTS), expected)
