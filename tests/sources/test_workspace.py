from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farelake.sources.workspace import (
    materialize,
    materialize_with_aggregate,
    resolve_output_path,
    get_scratch_dir,
)
from tests.support.compare import plan, rows


def session(master, checkpoint_dir):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_scratch_dir_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared")
    get_scratch_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(session(master, None))


def test_local_session_uses_default_checkpoint_dir():
    spark = session("local[2]", None)
    get_scratch_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_output_path_is_unique_per_run_unless_specified(spark, tmp_path):
    first = resolve_output_path(spark, None, "trips")
    second = resolve_output_path(spark, None, "trips")
    assert first != second
    assert urlparse(first).path.startswith(urlparse(get_scratch_dir(spark)).path)
    assert resolve_output_path(spark, f"{tmp_path}/", "trips") == f"{tmp_path}/trips"


def test_existing_output_path_is_reused_only_if_created_by_job(spark, tmp_path):
    Path(resolve_output_path(spark, str(tmp_path), "ours")).mkdir()
    (tmp_path / "theirs").mkdir()
    assert resolve_output_path(spark, str(tmp_path), "ours") == f"{tmp_path}/ours"
    for _ in range(2):
        with pytest.raises(FileExistsError, match="not made by a job"):
            resolve_output_path(spark, str(tmp_path), "theirs")


def test_materialize_truncates_lineage(spark):
    materialized_df = materialize(spark.range(3))
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert "Scan ExistingRDD" in plan(materialized_df)


@pytest.mark.parametrize(("size", "total"), [(4, 6), (0, None)])
def test_aggregate_is_computed_during_materialization(spark, size, total):
    df, actual_total = materialize_with_aggregate(
        spark.range(10).filter(col("id") < size).distinct(), F.sum("id")
    )
    assert (df.count(), actual_total) == (size, total)
