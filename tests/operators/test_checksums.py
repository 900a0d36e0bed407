import math

from farelake.operators.checksums import reconcile
from tests.support.compare import assert_same_rows

SCHEMA = "key int, a double, b double"


def test_reconcile_ignores_row_order_column_order_and_partitioning(table):
    source_df = table(
        SCHEMA, [(1, math.nan, None), (1, 2.0, 3.0), (1, 2.0, 3.0), (None, None, None)]
    )
    target_df = source_df.select("b", "key", "a").repartition(3)
    assert_same_rows(
        reconcile(source_df, target_df, ["key"]), [(1, 3, 3, True), (None, 1, 1, True)]
    )


def test_reconcile_detects_each_mismatch_type_by_group(table):
    mismatch_cases = {
        "changed value": ([(1.0, 2.0)], [(1.0, 2.01)]),
        "null moved": ([(None, 2.0)], [(2.0, None)]),
        "values swapped between rows": (
            [(1.0, 2.0), (3.0, 4.0)],
            [(1.0, 4.0), (3.0, 2.0)],
        ),
        "repeated pair replaced": ([(1.0, 1.0)] * 2, [(2.0, 2.0)] * 2),
        "row doubled": ([(1.0, 1.0)], [(1.0, 1.0)] * 2),
        "group lost": ([(1.0, 1.0)], []),
        "group added": ([], [(1.0, 1.0)]),
    }
    source_df, target_df = (
        table(
            "key string, a double, b double",
            [
                (key, *row)
                for key, sides in mismatch_cases.items()
                for row in sides[side]
            ],
        )
        for side in (0, 1)
    )
    expected = [
        (key, len(source_rows), len(target_rows), False)
        for key, (source_rows, target_rows) in mismatch_cases.items()
    ]
    assert_same_rows(reconcile(source_df, target_df, ["key"]), expected)
