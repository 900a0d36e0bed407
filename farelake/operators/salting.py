"""Salt keys to spread the rows of a hot key across multiple tasks.

Salts are deterministic. A task retried after executor loss must send every row to the same
partition as its first attempt, or rows would be lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    stack,
    when,
)

from farelake.functions.arithmetic import ceil_div
from farelake.functions.keys import all_of, content_hash, order_hash
from farelake.operators.frequencies import merge_counts, grand_total, count_by_key
from farelake.operators.replication import repeat_for_each

DEFAULT_SALTS = 20


def with_row_tag(df: DataFrame, name: str, tag: Column | None = None) -> DataFrame:
    """Add a deterministic, uniformly distributed integer that differs between rows, even duplicates.

    Pass ``tag`` if such an integer is already available, for example ``position_hash()`` or a hashed
    ID. Otherwise each partition is sorted by content and its rows are numbered, which costs a local
    sort but does not depend on row order after a shuffle.
    """
    if tag is None:
        df = df.sortWithinPartitions(content_hash(df.schema))
        tag = order_hash()
    return df.withColumn(name, tag)


def add_salt(
    df: DataFrame, name: str, salts: int = DEFAULT_SALTS, tag: Column | None = None
) -> DataFrame:
    """Add a salt column ``name`` with values from 0 to ``salts - 1``. See ``with_row_tag`` for ``tag``."""
    if salts < 1:
        raise ValueError(f"salts must be at least 1, got {salts}")
    return with_row_tag(df, name, tag).withColumn(
        name, pmod(col(name).cast("long"), lit(salts))
    )


def expand_salts(df: DataFrame, name: str, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Replicate each row once per salt, so it can match any salt on the other side of a join."""
    return repeat_for_each(df, name, range(salts))


def build_salt_plan(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Return the hot keys with their ``row_count``, ``salts`` and ``rows_per_salt``.

    A key is hot if its row count exceeds the number of rows with non-null keys divided by ``tasks``,
    rounded up. Fewer than ``tasks`` keys can be hot, which bounds the plan regardless of the size of ``df``.
    """
    if tasks < 1:
        raise ValueError(f"tasks must be at least 1, got {tasks}")
    counts = count_by_key(drop_null_keys(df, keys), keys)
    row_count = col("row_count")
    rows_per_task = ceil_div(grand_total(counts, row_count), tasks)
    return (
        counts.withColumn("salts", ceil_div(row_count, rows_per_task).cast("int"))
        .filter(col("salts") > 1)
        .withColumn("rows_per_salt", ceil_div(row_count, col("salts")))
    )


def apply_salt_plan(
    df: DataFrame,
    salt_plan: DataFrame,
    keys: Sequence[str],
    name: str,
    split_by: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Salt only the keys in ``salt_plan``, each with its own number of ``salts``; other rows get salt 0.

    A row's salt is the integer ``split_by`` modulo its key's salt count. If ``split_by`` is null or
    omitted, the row is replicated for every salt of its key. ``split_by`` may reference plan columns,
    and those listed in ``keep`` are also returned. Keys with zero salts are dropped. The plan is
    broadcast, so its size must be bounded, as in ``build_salt_plan``.
    """
    joined = df.join(
        broadcast(salt_plan.withColumnRenamed("salts", name)), list(keys), "left"
    )
    salts = coalesce(col(name), lit(1)).cast("long")
    salt = pmod(lit(split_by).cast("long"), salts)
    salt_values = when(salt.isNotNull(), array(salt)).otherwise(
        sequence(lit(0).cast("long"), salts - 1)
    )
    return joined.filter(salts > 0).select(
        *df.columns, *keep, explode(salt_values).alias(name)
    )


def count_rows_per_partition(
    df: DataFrame, key_sets: Mapping[str, Sequence[str]], num_partitions: int
) -> DataFrame:
    """Return the exact ``row_count`` each shuffle ``partition`` would receive for each set of keys.

    ``key_sets`` maps a name, returned as ``form``, to key columns. Empty partitions are omitted. Only
    per-key counts are shuffled, and they are assigned to partitions with Spark's own shuffle hash.
    """
    key_cols = list(dict.fromkeys(key for keys in key_sets.values() for key in keys))
    partition_ids = [
        (lit(name), pmod(F.hash(*keys), lit(num_partitions)))
        for name, keys in key_sets.items()
    ]
    assignments = stack(lit(len(partition_ids)), *chain(*partition_ids)).alias(
        "form", "partition"
    )
    return merge_counts(
        count_by_key(df, key_cols).select(assignments, "row_count"),
        ["form", "partition"],
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any join key. Unlike ``dropna``, this keeps NaN and supports predicate pushdown."""
    return df.filter(all_of(col(key).isNotNull() for key in keys))
