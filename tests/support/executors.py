"""Simulate executor loss by running a job in an isolated session and deleting its shuffle files mid-run."""

import os
from itertools import islice
from pathlib import Path

from pyspark.sql import SparkSession

from farelake.session import build_session


def start_session(scratch):
    # An inherited SPARK_LOCAL_DIRS would override spark.local.dir.
    os.environ["SPARK_LOCAL_DIRS"] = scratch
    conf = {
        "spark.local.dir": scratch,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.ui.showConsoleProgress": "false",
    }
    build_session("local[2]", conf).sparkContext.setLogLevel("OFF")


def run_with_and_without_loss(job, data_dir):
    """Return the rows from a run that loses its shuffle files midway, the baseline rows and the deleted file count."""
    spark = SparkSession.active()
    result_df = job(spark, data_dir)
    baseline_rows = result_df.collect()
    row_iterator = result_df.toLocalIterator()
    first_half = list(islice(row_iterator, len(baseline_rows) // 2))
    shuffle_files = list(Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*"))
    for file in shuffle_files:
        file.unlink(missing_ok=True)
    return [*first_half, *row_iterator], baseline_rows, len(shuffle_files)
