"""Spark session setup and tuning. Jobs never modify the configuration of the session passed to them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# A task that writes to fewer partition directories than this uses concurrent writers instead of sorting its rows.
OPEN_FILES_PER_TASK = 64
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK)}

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Use a shuffled hash join, which avoids the sort, when every partition of one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **UNSORTED_WRITES,
    # Trip data is a third smaller than with Snappy and just as fast to write.
    "spark.sql.parquet.compression.codec": "zstd",
}

_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which ``settings`` or ``spark-submit`` can override.

    If ``master`` is omitted, the master passed to ``spark-submit`` is used.
    """
    settings = {**_STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("farelake").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


@contextmanager
def side_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[SparkSession]:
    """Yield a temporary session on the same cluster, with the configuration of ``spark`` overridden by ``settings``."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level settings cannot be modified and already apply to every session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    try:
        yield session
    finally:
        # Reactivate the original session: PySpark treats the last session to create a DataFrame as active.
        spark.createDataFrame([], "nothing int")
