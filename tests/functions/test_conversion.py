import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from farelake.functions.conversion import is_safe_cast, convert
from tests.support.compare import settings

# The malformed strings below are synthetic test data.
TEXT_TO_BIGINT = {
    "2": 2,
    "  007 ": 7,
    "+1": 1,
    "-0": 0,
    "9" * 18: 10**18 - 1,
    **dict.fromkeys(
        (None, "", " ", "+", "1 2", "2.0", "1e3", "2\n", "\t2", "٢", "0x1F", "1" * 19)
    ),
}
TEXT_TO_TIME = {
    "2023-01-31 23:59:00": datetime(2023, 1, 31, 23, 59),
    " 2023-01-31T23:59:00.25  ": datetime(2023, 1, 31, 23, 59, 0, 250_000),
    "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    "2024-02-29 00:00:00.000001": datetime(2024, 2, 29, 0, 0, 0, 1),
    **dict.fromkeys(
        (
            None,
            "",
            "now",
            "2023",
            "2023-01-31",
            "2023-1-31 23:59:00",
            "2023-02-29 00:00:00",
        )
    ),
    **dict.fromkeys(
        ("2023-01-31 24:00:00", "2023-01-31 23:59:00Z", "2023-01-31 23:59:00.1234567")
    ),
}
DOUBLE_TO_BIGINT = {
    2.7: 2,
    -2.7: -2,
    -0.5: 0,
    -(2.0**63): -(2**63),
    2.0**63 - 1024: 2**63 - 1024,
    **dict.fromkeys((None, math.nan, math.inf, -math.inf, 2.0**63, -(2.0**63) - 2048)),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("source", "target", "expected"),
    [
        (StringType(), LongType(), TEXT_TO_BIGINT),
        (StringType(), TimestampNTZType(), TEXT_TO_TIME),
        (DoubleType(), LongType(), DOUBLE_TO_BIGINT),
        (LongType(), IntegerType(), {2**31 - 1: 2**31 - 1, 2**31: None}),
        (StringType(), DoubleType(), {"1.5": 1.5, "free": None}),
    ],
)
def test_convert_casts_valid_values_and_nulls_invalid_values(
    spark, table, ansi, source, target, expected
):
    raw_df = table(f"raw {source.simpleString()}", [(value,) for value in expected])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        converted = (
            raw_df.select(convert(col("raw"), source, target))
            .toArrow()
            .column(0)
            .to_pylist()
        )
    assert converted == list(expected.values())


@pytest.mark.parametrize(
    ("source", "target", "expected"),
    [
        (IntegerType(), LongType(), True),
        (LongType(), DoubleType(), True),
        (NullType(), StringType(), True),
        (TimestampNTZType(), TimestampType(), True),
        (LongType(), IntegerType(), False),
        (DoubleType(), LongType(), False),
        (StringType(), TimestampNTZType(), False),
    ],
)
def test_only_widening_casts_are_safe(source, target, expected):
    assert is_safe_cast(source, target) is expected
