"""Array expressions for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``body`` to the result.

    Spark re-evaluates expressions inside a lambda for every element, and may inline an alias into the lambda.
    For an array of a document's words, that would be quadratic in the document length.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of ``numbers``, starting at zero. Works in blocks to avoid appending to long arrays."""

    def accumulate(values: Column, initial: Column) -> Column:
        start = array(initial).cast("array<bigint>")
        return aggregate(
            values, start, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
        )

    def split_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    def sum_block(block: Column) -> Column:
        return aggregate(block, lit(0).cast("long"), lambda acc, x: acc + x)

    def combine_blocks(blocks: Column, offsets: Column) -> Column:
        return flatten(
            transform(
                blocks,
                lambda block, i: F.slice(accumulate(block, offsets[i]), 2, _BLOCK_SIZE),
            )
        )

    def scan_blocks(blocks: Column) -> Column:
        return let(
            accumulate(transform(blocks, sum_block), lit(0)),
            lambda offsets: combine_blocks(blocks, offsets),
        )

    return array_prepend(
        let(let(numbers, split_blocks), scan_blocks), lit(0).cast("long")
    )
