"""Type conversions that behave the same regardless of the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnan, trim, when
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Accepted string formats after trimming spaces. Spark's built-in casts are much more lenient
# (e.g. "2023" parses as a timestamp) and would turn malformed input into plausible values.
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)

_INTEGER_TYPES_BY_WIDTH = (ByteType(), ShortType(), IntegerType(), LongType())
_FLOAT_TYPES = (FloatType(), DoubleType())
_TIMESTAMP_TYPES = (TimestampNTZType(), TimestampType())
_BIGINT_UPPER_BOUND = 2.0**63


def is_safe_cast(source_type: DataType, target_type: DataType) -> bool:
    """Return whether every value of ``source_type`` can be cast to ``target_type``."""
    if source_type in (target_type, NullType()):
        return True
    if (
        source_type in _INTEGER_TYPES_BY_WIDTH
        and target_type in _INTEGER_TYPES_BY_WIDTH
    ):
        return _INTEGER_TYPES_BY_WIDTH.index(
            source_type
        ) < _INTEGER_TYPES_BY_WIDTH.index(target_type)
    if isinstance(source_type, NumericType):
        return target_type in (DoubleType(), StringType())
    return source_type in _TIMESTAMP_TYPES and target_type in _TIMESTAMP_TYPES


def convert(column: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``column`` from ``source_type`` to ``target_type``, returning null where the cast fails.

    Strings must match ``INTEGER_PATTERN`` to be cast to an integer, or ``TIMESTAMP_PATTERN`` to be
    cast to a timestamp. Floats cast to integers are truncated toward zero.
    """
    if isinstance(source_type, StringType) and target_type in _INTEGER_TYPES_BY_WIDTH:
        return _try_parse(column, INTEGER_PATTERN, target_type)
    if isinstance(source_type, StringType) and target_type in _TIMESTAMP_TYPES:
        return _try_parse(column, TIMESTAMP_PATTERN, target_type)
    if source_type in _FLOAT_TYPES and target_type in _INTEGER_TYPES_BY_WIDTH:
        # try_cast alone clamps 2**63 to the maximum bigint instead of returning null.
        return when(column < _BIGINT_UPPER_BOUND, column.try_cast(target_type))
    return column.try_cast(target_type)


def is_unconvertible(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Return true where ``convert`` turns a non-null value into null. The result is never null."""
    return column.isNotNull() & convert(column, source_type, target_type).isNull()


def describe_unconvertible(column: Column, source_type: DataType) -> Column:
    """Label an unconvertible value: ``NaN`` or ``out_of_range`` for floats, otherwise the value as a string."""
    if source_type in _FLOAT_TYPES:
        return when(isnan(column), "NaN").otherwise("out_of_range")
    return column.cast("string")


def _try_parse(column: Column, pattern: str, target_type: DataType) -> Column:
    trimmed = trim(column)
    return when(trimmed.rlike(pattern), trimmed.try_cast(target_type))
