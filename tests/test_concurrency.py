import pytest

from farelake.concurrency import map_concurrently


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly load")
    try:
        results = map_concurrently(
            spark, lambda item: (item, sc.getLocalProperty("owner")), range(20)
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(item, "nightly load") for item in range(20)]


def test_map_concurrently_raises_after_other_actions_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda item: finished.append(1 / item), range(20))
    assert len(finished) == 19
