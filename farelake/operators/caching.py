"""Cache a DataFrame across several actions so Spark does not recompute it from the source each time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame

Output = TypeVar("Output")


@contextmanager
def shared(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block and unpersist it on exit, even on failure.

    Column pruning is not pushed below a cache, so select the required columns first. Cached blocks
    are recomputed after executor loss. A DataFrame that is already cached is left unchanged.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def run_reports_with_cache(
    base_df: DataFrame,
    reports: Mapping[str, Callable[[DataFrame], DataFrame]],
    sink: Callable[[str, DataFrame], Output],
) -> dict[str, Output]:
    """Cache ``base_df``, build each named report from it and pass the report to ``sink``.

    ``sink`` must trigger an action, such as a write, because the cache is released on return.
    """
    with shared(base_df) as cached_df:
        return {
            name: sink(name, build_report(cached_df))
            for name, build_report in reports.items()
        }
