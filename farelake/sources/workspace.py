"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from farelake.sources import storage
from farelake.sources.ledger import CommitLog

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder below the one that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a folder that lasts as long as the program.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or _local_temp_dir())
    return sc.getCheckpointDir()


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for dataset ``name`` under ``output_dir``, or under a new scratch subdirectory if unset.

    A rerun overwrites the job's own dataset and must not overwrite anything else. A commit log in ``output_dir``
    therefore tracks the names claimed by jobs, and an existing untracked path raises ``FileExistsError``.
    """
    if not output_dir:
        return f"{get_scratch_dir(spark)}/output-{uuid.uuid4().hex}/{name}"
    base_dir = output_dir.rstrip("/")
    path = f"{base_dir}/{name}"

    def check_path_available() -> None:
        if storage.exists(spark, path):
            raise FileExistsError(
                f"{path} exists and was not made by a job; choose another output folder"
            )

    CommitLog(spark, f"{base_dir}/_datasets").once(name, check_path_available)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory, truncating its lineage."""
    get_scratch_dir(df.sparkSession)
    # Without new expression IDs, Spark can fail to join the result back to its source DataFrame.
    return df.toDF(*df.columns).checkpoint()


def materialize_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the value of ``aggregate``, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


def _local_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="farelake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
