"""Salted joins that attach group-level data to rows with skewed keys.

Groups are aggregated map-side, with a bitmask recording which salts their rows use. Each group's result is then
replicated only to those salts: a single-row group costs one row, and a hot key is spread over ``NUM_SALTS`` salts.
Both sides of the join are plain shuffles, which adaptive query execution can split further.

The input is scanned twice, so it should be materialized or cheap to recompute. Join keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, getbit, lit, pmod, sequence, xxhash64

# One salt per bit of the bigint bitmask.
NUM_SALTS = 64


def join_group_aggregates(
    df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    aggs: Sequence[Column],
    having: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Compute ``aggs`` per ``key``, filter the groups by ``having``, and join the result back to ``df``.

    The salt is a hash of ``salt_cols``, so their values should vary within a group.
    """
    salted = _add_salt(df, salt_cols)
    groups = salted.groupBy(key).agg(_salt_bitmask(), *aggs)
    return _join_by_salt(
        salted, groups if having is None else groups.filter(having), key, how
    )


def salted_lookup_join(
    df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    lookup: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup`` on a salted key. The lookup can be any size but should have few rows per key."""
    salted = _add_salt(df, salt_cols)
    return _join_by_salt(
        salted, salted.groupBy(key).agg(_salt_bitmask()).join(lookup, key), key, how
    )


def _add_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), lit(NUM_SALTS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return expr("bit_or(shiftleft(1L, _salt))").alias("_salts")


def _join_by_salt(
    salted: DataFrame, groups: DataFrame, key: str, how: str
) -> DataFrame:
    salts = F.filter(
        sequence(lit(0), lit(NUM_SALTS - 1)), lambda salt: getbit("_salts", salt) == 1
    )
    return salted.join(
        groups.withColumn("_salt", explode(salts)).drop("_salts"), [key, "_salt"], how
    ).drop("_salt")
