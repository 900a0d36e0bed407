"""Run vectorized text operations on size-bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 1 << 20

Source = TypeVar("Source")
Tool = TypeVar("Tool")


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch slice. It must return one array or list per column of the DDL ``schema``."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, sized_by, slice_bytes):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` bytes or elements in ``column``."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_func(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        for start, end in find_equal_runs((sizes.cumsum() - sizes) // slice_bytes):
            yield batch.slice(start, end - start)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def cache_per_worker(
    spark: SparkSession, source: Source, factory: Callable[[Source], Tool]
) -> Callable[[], Tool]:
    """Broadcast a size-bounded ``source`` and return a getter that lazily builds ``factory(source)`` in a task.

    The result is cached in the broadcast value, which a Python worker retains while its tasks use it.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = factory(broadcast.value["source"])
        return broadcast.value["tool"]

    return get_or_create


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``values``, split at the element indices in ``bounds``."""
    offsets = bounds.astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (offsets, values))],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at zero."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_equal_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return list(zip(bounds, bounds[1:])) if len(values) else []


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
