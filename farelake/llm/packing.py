"""Pack documents into training sequences with Sum-of-Squares online bin packing (Csirik et al., 2006).

The algorithm keeps the number of partially filled windows at each fill level small and balanced, so an incoming
document is likely to fill an open window exactly.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from farelake.llm.batches import ddl_to_arrow_schema, slice_batches
from farelake.llm.documents import doc_id, text_hash, whole_text
from farelake.llm.tokenizing import ENCODED_BYTES, TextEncoder, make_encoder_factory
from farelake.plans.sizing import get_shuffle_partitions

SEQUENCE_TOKENS = 4096
DOCUMENTS_PER_SHARD = 8192
MAX_PADDING = 0.01

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, padding bigint"
)
_PIECES_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> Piece:
        """Return a slice, copying the ids so that a buffered piece does not keep its whole batch in memory."""
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


Window = list[Piece]


class OpenWindows:
    """Tracks the partially filled windows and their count at each fill level."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding ``size`` tokens minimizes the sum of squared counts.

        Ties go to the highest level. Level 0 opens a new window. Empty and full windows are excluded from the sum.
        """
        source_counts = self._counts[: self._capacity - size + 1]
        cost_delta = 2 * (self._counts[size:] - source_counts) + 2
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = cost_delta[0] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to the best window. Return that window if it is now full, otherwise ``None``."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._windows[level].pop()
            self._counts[level] -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == self._capacity:
            return window
        self._windows[level].append(window)
        self._counts[level] += 1
        return None

    def close(self, max_gap: int) -> Iterator[Window]:
        """Flush the remaining windows, filling gaps over ``max_gap`` with tokens from the least full ones."""
        pending = deque(
            window for level in sorted(self._windows) for window in self._windows[level]
        )
        while pending:
            window = pending.pop()
            gap = self._capacity - sum(len(piece.ids) for piece in window)
            while gap > max_gap and pending:
                piece = pending[0].pop()
                if len(piece.ids) > gap:
                    pending[0].append(piece.part(gap))
                    piece = piece.part(0, gap)
                if not pending[0]:
                    pending.popleft()
                window.append(piece)
                gap -= len(piece.ids)
            yield window


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING,
    shard_documents: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``length`` tokens from position ``start`` of a document with ``doc_tokens`` tokens,
    stored in ``ids`` as little-endian 32-bit integers. The piece begins at ``offset`` in sequence ``sequence_id``.
    ``padding`` is the number of tokens that sequence needs to reach ``capacity``, or 0 if its length is a power
    of two. Sequence ids are unique but not consecutive.

    A document is split only if it exceeds ``capacity`` or, in the final flush, to fill a window whose padding
    ratio would exceed ``max_padding``. Null or empty text encodes to just ``end_id``. Duplicate rows are packed
    once per occurrence, and rows with a null id are packed normally.
    Text is never truncated, extra columns are ignored, and empty input returns no rows.

    Rows are hash-partitioned into shards of about ``shard_documents``, each packed independently in ``doc_id``
    order. This bounds task memory and makes the result independent of file layout, partitioning and retries.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, got {capacity}")
    encoder_factory = make_encoder_factory(docs.sparkSession, tokenizer_path)
    schema = ddl_to_arrow_schema(_PIECE_SCHEMA)
    num_shards = docs.count() // shard_documents + 1

    def generate_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for shard, shard_rows in groupby(
            _tokenize_batches(batches, encoder_factory(), end_id), itemgetter(0)
        ):
            windows = fill_windows(
                map(itemgetter(1), shard_rows), capacity, int(max_padding * capacity)
            )
            for window_index, window in enumerate(windows):
                yield from _piece_rows(
                    window, window_index * num_shards + shard, capacity
                )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = generate_rows(batches)
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=schema)

    shard = (
        pmod(xxhash64(doc_id(), text_hash()), lit(num_shards))
        .cast("int")
        .alias("shard")
    )
    return (
        docs.select(shard, doc_id(), whole_text())
        .repartitionById(
            min(num_shards, get_shuffle_partitions(docs.sparkSession)), "shard"
        )
        .sortWithinPartitions("shard", "doc_id", "text")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def fill_windows(
    documents: Iterable[Piece], capacity: int, max_gap: int
) -> Iterator[Window]:
    """Pack documents in input order, yielding each window as soon as it is complete."""
    windows = OpenWindows(capacity)
    for document in documents:
        for start in range(0, len(document.ids), capacity):
            if full_window := windows.place(document.part(start, start + capacity)):
                yield full_window
    yield from windows.close(max_gap)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[int, Piece]]:
    for batch in slice_batches(batches, "text", ENCODED_BYTES):
        ids, offsets = encoder.encode(batch["text"], end_id)
        for shard, document_id, token_ids in zip(
            batch["shard"].to_pylist(),
            batch["doc_id"].to_pylist(),
            np.split(ids, offsets[1:-1]),
        ):
            yield shard, Piece(document_id, len(token_ids), 0, token_ids)


def _piece_rows(window: Window, sequence_id: int, capacity: int) -> Iterator[tuple]:
    num_tokens = sum(len(piece.ids) for piece in window)
    padding = 0 if num_tokens.bit_count() == 1 else capacity - num_tokens
    offset = 0
    for document_id, doc_tokens, start, ids in window:
        yield document_id, start, len(
            ids
        ), ids.tobytes(), doc_tokens, sequence_id, offset, padding
        offset += len(ids)
