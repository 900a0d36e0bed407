"""Split an integer column into ranges with bounded row counts by repeated bisection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    shiftright,
    stack,
    struct,
    when,
)

from farelake.functions.arithmetic import int_div
from farelake.operators.frequencies import count_by_key
from farelake.operators.replication import repeat_for_each
from farelake.sources.literals import create_literal_df
from farelake.sources.workspace import materialize_with_aggregate

# Bounds the broadcast size and per-task shuffle output of each pass, regardless of table size.
CELLS_PER_PASS = 1 << 14

_RANGES = "first bigint, last bigint, depth int, row_count bigint"


def bisect_skewed_ranges(df: DataFrame, value: str, parts: int) -> DataFrame:
    """Bisect the range of ``value`` until no range contains more than ``1 / parts`` of the rows, rounded up.

    Returns the non-empty ranges: ``first`` and ``last`` (inclusive), ``depth`` and ``row_count``.
    A single value is never split, regardless of its row count. Nulls are ignored.

    Split points do not depend on the data, so one pass can count rows in the subranges (cells)
    many levels below the oversized ranges and resolve all the intermediate levels.
    """
    if parts < 1:
        raise ValueError(f"parts must be at least 1, got {parts}")
    points = df.select(col(value).cast("long").alias("point"))
    min_value, max_value, total_rows = points.agg(
        F.min("point"), F.max("point"), count("point")
    ).first()
    max_rows = -(-total_rows // parts)
    needs_split = (col("row_count") > max_rows) & (col("first") < col("last"))
    ranges = create_literal_df(
        df.sparkSession,
        [(min_value, max_value, 0, total_rows)] if total_rows else [],
        _RANGES,
    )
    width = max_value - min_value + 1 if total_rows else 0
    # Fewer than ``parts`` ranges can be oversized, and they all have the same depth.
    num_oversized = 1 if total_rows > max_rows and width > 1 else 0
    while num_oversized:
        levels = max(1, (CELLS_PER_PASS // num_oversized).bit_length() - 1)
        width = -(-width >> levels)
        cell_counts = _count_cells(points, ranges.filter(needs_split), levels, width)
        children = _bisect_ranges(
            _roll_up_cells(cell_counts, levels).filter(needs_split)
        )
        leaves = children.filter(
            (col("row_count") > 0) & (~needs_split | (col("levels_below") == 0))
        )
        refined = ranges.filter(~needs_split).union(leaves.select(*ranges.columns))
        ranges, num_oversized = materialize_with_aggregate(
            refined, count_if(needs_split)
        )
    return ranges


def _count_cells(
    points: DataFrame, ranges: DataFrame, levels: int, width: int
) -> DataFrame:
    """Count points per cell after ``levels`` bisections, keyed by parent range (``whole``) and index (``place``).

    Cells are ``width`` or ``width - 1`` wide, so few of them overlap any bucket of size ``width``.
    This allows the range join to run as an equi-join on the bucket followed by a filter.
    """

    def bucket_id(col_name: str) -> Column:
        return int_div(col(col_name), width)

    parent_ranges = ranges.select(struct("first", "last", "depth").alias("whole"))
    cells = (
        repeat_for_each(parent_ranges, "place", range(1 << levels))
        .select("*", _range_bounds(lit(levels)))
        .filter(col("first") <= col("last"))
        .withColumn("bucket", explode(sequence(bucket_id("first"), bucket_id("last"))))
    )
    joined = points.withColumn("bucket", bucket_id("point")).join(
        broadcast(cells), "bucket"
    )
    return count_by_key(
        joined.filter(col("point").between(col("first"), col("last"))),
        ["whole", "place"],
    )


def _roll_up_cells(cell_counts: DataFrame, levels: int) -> DataFrame:
    """Roll up cell counts to every ancestor range, with ``upper_rows`` counting the rows in its upper half."""
    height = col("levels_below")
    row_count = col("row_count")
    totals = (
        cell_counts.withColumn("levels_below", explode(sequence(lit(1), lit(levels))))
        .groupBy(
            "whole",
            "levels_below",
            call_function("shiftright", col("place"), height).alias("place"),
        )
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(row_count * bit_get("place", height - 1)).alias("upper_rows"),
        )
    )
    return totals.select(
        "*",
        _range_bounds(levels - height),
        (col("whole.depth") + levels - height).alias("depth"),
    )


def _bisect_ranges(ranges: DataFrame) -> DataFrame:
    """Split each range into its lower and upper halves."""
    first = col("first")
    last = col("last")
    upper_rows = col("upper_rows")
    lower = first, _midpoint(first, last), col("row_count") - upper_rows
    upper = _midpoint(first, last) + 1, last, upper_rows
    return ranges.select(
        stack(lit(2), *lower, *upper).alias("first", "last", "row_count"),
        (col("depth") + 1).alias("depth"),
        (col("levels_below") - 1).alias("levels_below"),
    )


def _range_bounds(levels: Column) -> Column:
    """Return ``first`` and ``last`` for subrange ``place`` of ``whole``. Each bit of ``place`` selects a half."""

    def select_half(bounds: Column, bit: Column) -> Column:
        midpoint = _midpoint(bounds["first"], bounds["last"])
        is_upper = bit_get("place", bit) == 1
        first = when(is_upper, midpoint + 1).otherwise(bounds["first"])
        last = when(is_upper, bounds["last"]).otherwise(midpoint)
        return struct(first.alias("first"), last.alias("last"))

    bit_positions_desc = F.slice(sequence(levels, lit(0)), 2, levels)
    return inline(
        array(
            aggregate(
                bit_positions_desc, struct("whole.first", "whole.last"), select_half
            )
        )
    )


def _midpoint(first: Column, last: Column) -> Column:
    """Return the midpoint rounded down, which is the last value of the lower half."""
    return first + shiftright(last - first, 1)
