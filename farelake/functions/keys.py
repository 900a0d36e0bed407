"""Column expressions for building, comparing and salting keys."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def recode(key: Column, labels: Mapping[object, str]) -> Column:
    """Map key values to their ``labels``, casting unmapped values to string. Nulls are preserved."""
    return coalesce(
        *(when(key == value, label) for value, label in labels.items()),
        key.cast("string"),
    )


def salted_key(key: Column, salt: Column) -> Column:
    """Concatenate the key and salt into a string such as ``7-0``; null if the key is null."""
    return concat(key.cast("string"), lit("-"), salt.cast("string"))


def position_hash() -> Column:
    """Hash each row's file path and row index. The DataFrame must come directly from a single Parquet scan.

    Unlike ``rand``, it is deterministic across task retries, and unlike a content hash, it
    distinguishes duplicate rows.
    """
    return xxhash64("_metadata.file_path", "_metadata.row_index")


def order_hash() -> Column:
    """Like ``position_hash``, for rows in stable file order but without file metadata, as in a micro-batch."""
    return xxhash64(monotonically_increasing_id())


def content_hash(schema: StructType) -> Column:
    """Hash all columns in ``schema``, including a null indicator for each."""
    hash_inputs = []
    for field in schema:
        column = col(field.name)
        # Spark cannot hash maps at any nesting depth.
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        hash_inputs += [column.cast("string") if is_nested else column, column.isNull()]
    return xxhash64(*hash_inputs)
