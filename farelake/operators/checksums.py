"""Reconcile two tables by checksum, without shuffling the rows of either."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, spark_partition_id, when

from farelake.functions.keys import content_hash

# Small enough that summing a task's row checksums does not overflow.
_MODULUS = 2**29 - 3


def compute_task_checksums(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``row_count`` and ``checksum`` per group and ``task`` in the final stage of ``df``."""
    row_checksum = pmod(content_hash(df.schema), lit(_MODULUS))
    hashed_df = df.select(
        *by, spark_partition_id().alias("task"), row_checksum.alias("checksum")
    )
    return hashed_df.groupBy(*by, "task").agg(
        count("*").alias("row_count"), merge_checksums(col("checksum"))
    )


def merge_checksums(checksums: Column) -> Column:
    """Aggregate checksums into one ``checksum`` that is independent of their order and grouping."""
    return pmod(F.sum(checksums), lit(_MODULUS)).alias("checksum")


def reconcile(source_df: DataFrame, copy_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``source_rows``, ``copy_rows`` and whether the copy ``matches`` the source, for each group.

    Columns are matched by name and must have the same types. A checksum collision hides a mismatch in about
    one in 500 million groups. Use ``frequencies.diff_rows`` to find the differing rows in a mismatched group.
    """
    source_checksums = compute_task_checksums(source_df, by).withColumn("_sign", lit(1))
    copy_checksums = compute_task_checksums(
        copy_df.select(*source_df.columns), by
    ).withColumn("_sign", lit(-1))
    combined = source_checksums.union(copy_checksums)
    sign = col("_sign")
    totals = combined.groupBy(*by).agg(
        F.sum(when(sign > 0, col("row_count")).otherwise(0)).alias("source_rows"),
        F.sum(when(sign < 0, col("row_count")).otherwise(0)).alias("copy_rows"),
        merge_checksums(sign * col("checksum")),
    )
    matches = (col("source_rows") == col("copy_rows")) & (col("checksum") == 0)
    return totals.withColumn("matches", matches).drop("checksum")
