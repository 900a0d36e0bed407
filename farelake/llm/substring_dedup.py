"""Remove repeated passages by content-defined chunking with a gear rolling hash.

A chunk starts at a word when the gear hash of the preceding bytes is the minimum in a window of ``chunk_words``
words. Boundaries depend only on nearby text, so copies of a passage are chunked alike regardless of position.
Unlike a fixed bit mask, the window minimum bounds the chunk length, so long passages are always split.

Chunks are deduplicated by digest, keeping the first occurrence in the corpus. Nearly every short phrase occurs
somewhere in a large corpus, so each chunk's digest is chained with the following ones until they cover
``min_run_words`` words. This avoids false matches on texts that merely combine common phrases.

Words are delimited by ASCII whitespace; in East Asian scripts written without spaces, each character counts as
a word. Whitespace runs are collapsed to a single space for hashing, so rewrapped or reindented passages still
match. The retained text keeps its original whitespace.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from farelake.llm.batches import (
    to_binary_array,
    map_slices,
    splitmix64,
    flatten_text_bytes,
)
from farelake.llm.documents import doc_id, document_key, whole_text
from farelake.llm.hot_groups import join_group_aggregates

CHUNK_WORDS = 10
MIN_RUN_WORDS = 25

# Rolling window size: the 16-bit hash shifts one bit per byte, so older bytes no longer affect it.
GEAR_BYTES = 16
_GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_chunks bigint, n_shared_words bigint, n_removed_words bigint,"
    " n_removed_chars bigint, removed_spans array<struct<start: bigint, length: bigint>>"
)


class Chunks(NamedTuple):
    """The chunks of a batch of texts, stored as flat arrays."""

    data: np.ndarray
    byte_bounds: np.ndarray
    word_bounds: np.ndarray
    digests: np.ndarray
    text_bounds: np.ndarray


class ChunkRuns(NamedTuple):
    """Overlapping runs of chunks in text order, from ``starts`` (inclusive) to ``ends`` (exclusive)."""

    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray
    text_bounds: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, chunk_words: int = CHUNK_WORDS, min_run_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Return one row per row of ``docs``, with its deduplicated ``text`` and removal statistics.

    A run of chunks is removed if the same sequence occurs under a smaller ``doc_id`` or earlier in the same text.
    Runs must have at least ``min_run_words`` words, so common phrases are kept. With the defaults, every later copy
    of a passage over 50 words loses at least its middle. ``removed_spans`` gives the ``start`` and ``length`` of each
    run in code points of the original text. ``n_shared_words`` counts the words in runs that occur in any other
    document, so it also identifies the documents that retain a passage.

    Null texts become empty strings. Rows with the same id are not deduplicated against each other, and rows with
    a null id rank last, by ``document_key``. Digests are 64-bit, so in 100 TB of text about one run in ten
    million has a hash collision.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if min(chunk_words, min_run_words) < 1:
        raise ValueError(
            f"chunk_words and min_run_words must be positive, got {chunk_words} and {min_run_words}"
        )

    def compute_run_digests(batch: pa.RecordBatch) -> list[np.ndarray]:
        runs = build_chunk_runs(chunk_texts(batch["text"], chunk_words), min_run_words)
        return [
            np.repeat(batch["key"].to_numpy(), np.diff(runs.text_bounds)),
            runs.digests,
        ]

    def deduplicate_batch(batch: pa.RecordBatch) -> list:
        chunks = chunk_texts(batch["text"], chunk_words)
        runs = build_chunk_runs(chunks, min_run_words)
        results = [
            _remove_duplicate_spans(
                chunks, runs, text_idx, _digest_set(shared), _digest_set(seen)
            )
            for text_idx, (shared, seen) in enumerate(
                zip(batch["shared"], batch["taken"])
            )
        ]
        return [batch["doc_id"], *zip(*results)]

    # Recompute chunks in each pass, which is cheaper than storing a row for every few words.
    texts = docs.select(doc_id(), document_key(), whole_text())
    run_digests = map_slices(texts, compute_run_digests, "key bigint, digest bigint")
    aggregates = [
        F.min("key").alias("owner"),
        (F.min("key") < F.max("key")).alias("is_shared"),
    ]
    shared_runs = join_group_aggregates(
        run_digests, "digest", ["key"], aggregates, col("is_shared")
    )
    seen_digest = when(col("key") != col("owner"), col("digest"))
    digests = shared_runs.groupBy("key").agg(
        collect_set("digest").alias("shared"), collect_set(seen_digest).alias("taken")
    )
    return map_slices(
        texts.join(digests, "key", "left"), deduplicate_batch, _RESULT_SCHEMA
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, doubling the span to avoid a per-byte loop."""
    hashes, span = _GEAR_TABLE.take(data), 1
    while span < GEAR_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


def chunk_texts(texts: pa.Array, chunk_words: int = CHUNK_WORDS) -> Chunks:
    """Split each text into chunks at word boundaries, independently of the other texts in the batch."""
    data, bounds = flatten_text_bytes(texts)
    starts = _word_starts(data, bounds)
    first_words = np.searchsorted(starts, bounds)
    normalized, normalized_starts = _normalize_whitespace(data, starts)
    offsets = normalized_starts[:-1] - np.repeat(
        normalized_starts[first_words[:-1]], np.diff(first_words)
    )
    hashes = gear_hashes(normalized)[normalized_starts[:-1] - 1].astype(np.int32)
    # Mask hashes that overlap the previous text with a high sentinel, and force a boundary at each text start.
    hashes[offsets < GEAR_BYTES] = 1 << 16
    hashes[offsets == 0] = -1
    cut_points = np.append(
        np.flatnonzero(_window_minima_mask(hashes, chunk_words)), len(hashes)
    )
    chunk_bytes = to_binary_array(normalized, normalized_starts[cut_points]).to_numpy(
        zero_copy_only=False
    )
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, chunk_bytes), np.uint64)
    return Chunks(
        data,
        starts[cut_points],
        cut_points,
        digests,
        np.searchsorted(cut_points, first_words),
    )


def build_chunk_runs(chunks: Chunks, min_run_words: int = MIN_RUN_WORDS) -> ChunkRuns:
    """Build the shortest run of at least ``min_run_words`` words from each chunk, and the shortest that ends each text."""
    text_ends = np.repeat(chunks.text_bounds[1:], np.diff(chunks.text_bounds))
    ends = np.searchsorted(chunks.word_bounds, chunks.word_bounds[:-1] + min_run_words)
    starts = np.flatnonzero(ends <= text_ends)
    ends, text_ends = ends[starts], text_ends[starts]
    last_runs = np.flatnonzero(
        (np.diff(text_ends, append=-1) != 0) & (ends < text_ends)
    )
    starts = np.insert(starts, last_runs + 1, starts[last_runs])
    ends = np.insert(ends, last_runs + 1, text_ends[last_runs])
    digests = np.zeros(len(starts), np.uint64)
    active_runs = np.arange(len(starts))
    step = 0
    while len(active_runs):
        digests[active_runs] = splitmix64(
            digests[active_runs] ^ chunks.digests[starts[active_runs] + step]
        )
        step += 1
        active_runs = active_runs[starts[active_runs] + step < ends[active_runs]]
    return ChunkRuns(
        starts,
        ends,
        digests.view(np.int64),
        np.searchsorted(starts, chunks.text_bounds),
    )


def _word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return text and word start offsets, plus the end offset. 0xE3 to 0xE9 are the UTF-8 lead bytes of U+3000 to U+9FFF."""
    is_space = _is_space(data)
    is_start = np.append((data >= 0xE3) & (data <= 0xE9), True)
    is_start[1:-1] |= is_space[:-1] & ~is_space[1:]
    is_start[bounds] = True
    return np.flatnonzero(is_start)


def _normalize_whitespace(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each whitespace run within a text to one space, and return the data with the adjusted ``starts``."""
    is_space = _is_space(data)
    is_extra = np.zeros(len(data) + 1, bool)
    is_extra[1:-1] = is_space[:-1] & is_space[1:]
    is_extra[starts] = False
    extra_idx = np.flatnonzero(is_extra)
    return np.delete(
        np.where(is_space, np.uint8(0x20), data), extra_idx
    ), starts - np.searchsorted(extra_idx, starts)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _window_minima_mask(values: np.ndarray, width: int) -> np.ndarray:
    """Flag the values that are the minimum of any sliding window of size ``width``. Both ends are padded with -1."""
    padded = np.pad(values, width - 1, constant_values=-1)
    minima = np.minimum.reduce(
        [padded[shift : shift + len(values) + width - 1] for shift in range(width)]
    )
    return values == np.maximum.reduce(
        [minima[shift : shift + len(values)] for shift in range(width)]
    )


def _digest_set(digests: pa.ListScalar) -> set[int]:
    return set(digests.values.to_numpy().tolist()) if digests.is_valid else set()


def _remove_duplicate_spans(
    chunks: Chunks, runs: ChunkRuns, text_idx: int, shared: set[int], seen: set[int]
) -> tuple:
    """Return a text's result columns after ``doc_id``, given digests ``shared`` with other documents or ``seen`` in earlier ones."""
    first, end = chunks.text_bounds[text_idx : text_idx + 2]
    run_slice = slice(*runs.text_bounds[text_idx : text_idx + 2])
    text_runs = list(
        zip(
            *(
                column[run_slice].tolist()
                for column in (runs.starts, runs.ends, runs.digests)
            )
        )
    )

    def decode_chunks(start: int, stop: int) -> str:
        return (
            chunks.data[chunks.byte_bounds[start] : chunks.byte_bounds[stop]]
            .tobytes()
            .decode()
        )

    def count_words(intervals: list[list[int]]) -> int:
        return sum(
            int(chunks.word_bounds[stop] - chunks.word_bounds[start])
            for start, stop in intervals
        )

    first_ends = dict.fromkeys(seen, 0)
    removed = _merge_intervals(
        (start, stop)
        for start, stop, digest in text_runs
        if first_ends.setdefault(digest, stop) <= start
    )
    segments = []
    spans = []
    char_offset = 0
    next_chunk = first
    for start, stop in removed:
        segments.append(decode_chunks(next_chunk, start))
        spans.append((char_offset + len(segments[-1]), len(decode_chunks(start, stop))))
        char_offset, next_chunk = sum(spans[-1]), stop
    deduped_text = "".join([*segments, decode_chunks(next_chunk, end)])
    shared_words = count_words(
        _merge_intervals(
            (start, stop) for start, stop, digest in text_runs if digest in shared
        )
    )
    return (
        deduped_text,
        end - first,
        shared_words,
        count_words(removed),
        sum(length for _, length in spans),
        spans,
    )


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent intervals. Both starts and ends must be in ascending order."""
    merged = []
    for start, stop in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = stop
        else:
            merged.append([start, stop])
    return merged
