"""Compact a partitioned dataset into a small number of evenly sized files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from farelake.functions.arithmetic import ceil_div, int_div
from farelake.functions.keys import position_hash
from farelake.operators.frequencies import merge_counts, diff_rows, count_by_key
from farelake.operators.joins import lookup_join
from farelake.plans.sizing import PLAN_BYTES
from farelake.sources.datasets import get_file_stats, write_dataset
from farelake.sources.workspace import materialize_with_aggregate

DEFAULT_FILE_ROWS = 5_000_000


class CompactionError(RuntimeError):
    """Raised when the row count of a compacted dataset does not match its source."""


def compact(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    max_file_rows: int,
    mode: str = "error",
) -> DataFrame:
    """Compact ``df``, a scan of whole Parquet files, into another ``path`` and return the result. The source is kept.

    The files of each partition are concatenated and divided into the fewest equal splits of at most
    ``max_file_rows`` rows. Each split gets its own task, so a large partition is written in parallel and a
    small one as a single file. A source file feeds only the few splits it overlaps, which keeps
    shuffle blocks large. Raises ``CompactionError`` if any partition's row count has changed.

    Each task sorts its split before writing, unless the session is configured with ``session.UNSORTED_WRITES``.
    """
    if max_file_rows < 1:
        raise ValueError(f"max_file_rows must be at least 1, got {max_file_rows}")
    total_splits = F.sum(when(col("_rows_before") == 0, col("_pieces")))
    plan, num_tasks = materialize_with_aggregate(
        _build_compaction_plan(df, partition_by, max_file_rows),
        coalesce(total_splits, lit(1)),
    )

    indexed_df = df.withColumns(
        {
            "_file": xxhash64("_metadata.file_path", *partition_by),
            "_row": col("_metadata.row_index"),
            "_tag": position_hash(),
        }
    )
    file_offsets = plan.join(_partition_task_offsets(plan), "_folder").select(
        "_file", "_rows_before", "_piece_rows", "_first_task"
    )
    joined_df = lookup_join(
        indexed_df, file_offsets, ["_file"], tag=col("_tag"), broadcast_bytes=PLAN_BYTES
    )
    split_index = int_div(col("_rows_before") + col("_row"), col("_piece_rows"))
    task_id = (col("_first_task") + split_index).cast("int")
    repartitioned_df = (
        joined_df.select(*df.columns, task_id.alias("_task"))
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )
    compacted_df = write_dataset(
        repartitioned_df, path, partition_by, mode, max_file_rows
    )

    if mismatches := diff_rows(
        merge_counts(plan, partition_by), count_by_key(compacted_df, partition_by)
    ).take(5):
        raise CompactionError(
            f"row counts changed while compacting into {path}, among them {mismatches}"
        )
    return compacted_df


def _build_compaction_plan(
    df: DataFrame, partition_by: Sequence[str], max_file_rows: int
) -> DataFrame:
    """Return each source file's row offset within its partition, and that partition's split count and split size."""
    # The windows run over per-file statistics, not over the partition's data rows.
    partition_window = Window.partitionBy(*partition_by)
    row_count = col("row_count")
    num_splits = ceil_div(F.sum(row_count).over(partition_window), max_file_rows)
    return get_file_stats(df, partition_by).withColumns(
        {
            "_file": xxhash64("path", *partition_by),
            "_folder": xxhash64(F.min("path").over(partition_window), *partition_by),
            "_rows_before": F.sum(row_count).over(partition_window.orderBy("path"))
            - row_count,
            "_pieces": num_splits,
            "_piece_rows": ceil_div(
                F.sum(row_count).over(partition_window), num_splits
            ),
        }
    )


def _partition_task_offsets(plan: DataFrame) -> DataFrame:
    """Return the task ID of each partition's first split, numbering splits consecutively across partitions."""
    num_splits = col("_pieces")
    # The unpartitioned window processes only two numbers per partition directory.
    task_offset = F.sum(num_splits).over(Window.orderBy("_folder")) - num_splits
    return plan.filter(col("_rows_before") == 0).select(
        "_folder", task_offset.alias("_first_task")
    )
