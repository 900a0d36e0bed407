import math

import pytest
from pyspark import StorageLevel

from farelake.operators.caching import shared

AMOUNTS = [
    (1, 10.0),
    (1, None),
    (2, None),
    (None, 5.0),
    (1, 20.0),
    (3, math.nan),
    (3, 1.0),
]
EXPECTED_REPORT_ROWS = [
    *(
        ("total", *row)
        for row in [(1, 3, 30.0), (2, 1, None), (None, 1, 5.0), (3, 2, math.nan)]
    ),
    *(
        ("mean", *row)
        for row in [(1, 3, 15.0), (2, 1, None), (None, 1, 5.0), (3, 2, math.nan)]
    ),
]


def test_shared_unpersists_on_error(spark):
    df = spark.range(17)
    with pytest.raises(ZeroDivisionError), shared(df):
        assert df.storageLevel.useMemory and df.storageLevel.useDisk
        raise ZeroDivisionError
    assert df.storageLevel == StorageLevel.NONE


def test_shared_preserves_existing_cache(spark):
    df = spark.range(18)
    with shared(df, StorageLevel.DISK_ONLY):
        with shared(df):
            pass
        assert df.storageLevel == StorageLevel.DISK_ONLY
