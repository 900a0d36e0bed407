"""Byte-level BPE encoding and decoding on padded numpy matrices.

The distinct pre-tokenized pieces in a batch are bucketed by length, one row per piece. Each iteration merges the
leftmost lowest-rank pair in every row, compacts the rows, and removes those with no merges remaining.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from farelake.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    map_slices,
    cache_per_worker,
    flatten_text_bytes,
)
from farelake.llm.documents import doc_id, whole_text

# Standard byte-level BPE pre-tokenization: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matrix merging is quadratic in the width, so longer pieces use an equivalent heap-based algorithm.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)

# Sentinel used both as row padding and as the rank of an unmergeable pair.
_NO_MERGE = np.iinfo(np.int32).max
_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """A linear-probing hash table that maps a pair of token ids to the merged token's id, which is also its rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = len(merges).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_MERGE, np.int32)
        for key, slot, rank in zip(*self._keys_and_slots(left, right), merged):
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._merged[slot] = key, rank

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. The result has the same shape as the inputs."""
        keys, slots = self._keys_and_slots(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys >= 0) & (slot_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)

    def _keys_and_slots(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * _FIBONACCI_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)


class ByteCodec:
    """A byte-level BPE encoder and decoder that uses vocabulary ranks as token ids."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)

    def encode(self, texts: list[str], pattern: str = SPLIT_PATTERN) -> pa.Array:
        """Encode each text as a list of token ids. Each match of ``pattern`` is encoded independently."""
        matches = _split_texts(texts, pattern)
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.large_binary()
        ).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[lengths_to_offsets(list(map(len, matches)))],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if any id is null or out of vocabulary."""
        flat_ids = ids.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        data, token_offsets = flatten_text_bytes(tokens)
        unknown_counts = np.diff(
            np.searchsorted(np.flatnonzero(np.asarray(tokens.is_null())), offsets)
        )
        return pc.if_else(
            unknown_counts == 0, to_binary_array(data, token_offsets[offsets]), None
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Write each piece's token ids at its byte offset, then compact. A piece never has more ids than bytes."""
        data, offsets = flatten_text_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), _NO_MERGE, np.int32)
        vocab_ids = (
            pc.index_in(pieces, value_set=self._tokens).fill_null(_NO_MERGE).to_numpy()
        )
        ids[starts] = vocab_ids
        buckets = np.where(
            vocab_ids == _NO_MERGE, np.searchsorted(BUCKET_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            columns = np.arange(width)
            padded = self._byte_ids[
                data.take(starts[piece_indices, None] + columns, mode="clip")
            ]
            padded[columns >= lengths[piece_indices, None]] = _NO_MERGE
            for rows, tokens in self._merge_matrix(padded):
                is_token = tokens != _NO_MERGE
                ids[
                    (starts[piece_indices[rows], None] + columns[: tokens.shape[1]])[
                        is_token
                    ]
                ] = tokens[is_token]
        for piece_index in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = self._merge_long(pieces[piece_index].as_py())
            ids[starts[piece_index] : starts[piece_index] + len(merged)] = merged
        token_positions = np.flatnonzero(ids != _NO_MERGE)
        return to_list_array(
            ids[token_positions], np.searchsorted(token_positions, offsets)
        )

    def _merge_matrix(
        self, tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges until none remain, yielding the original indices and tokens of rows as they finish."""
        row_ids = np.arange(len(tokens))
        # The last column is always padding, so lookups before the first token and after the last both hit padding.
        tokens = np.pad(tokens, ((0, 0), (0, 1)), constant_values=_NO_MERGE)
        ranks = self._pairs.merged(tokens, np.roll(tokens, -1, axis=1))
        while len(row_ids):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(pos)), pos]
            active = merged != _NO_MERGE
            yield row_ids[~active], tokens[~active, :-1]
            row_ids, tokens, ranks, pos, merged = (
                array[active] for array in (row_ids, tokens, ranks, pos, merged)
            )
            in_prefix = np.arange(tokens.shape[1] - 1) <= pos[:, None]
            tokens, ranks = (
                np.where(in_prefix, matrix[:, :-1], matrix[:, 1:])
                for matrix in (tokens, ranks)
            )
            rows = np.arange(len(row_ids))
            tokens[rows, pos] = merged
            ranks[rows, pos - 1] = self._pairs.merged(tokens[rows, pos - 1], merged)
            ranks[rows, pos] = self._pairs.merged(merged, tokens[rows, pos + 1])

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode a long piece using a min-heap of candidate merges.

        Tokens are indexed by start offset. A token's ``ends`` entry is zero once it is merged into its predecessor.
        """
        size = len(piece)
        ends = list(range(1, size + 1))
        previous = list(range(-1, size))
        heap = []

        def get_pair_rank(start: int) -> int | None:
            has_pair = start >= 0 and 0 < ends[start] < size
            return (
                self._ranks.get(piece[start : ends[ends[start]]]) if has_pair else None
            )

        def push_pair(start: int) -> None:
            if (rank := get_pair_rank(start)) is not None:
                heapq.heappush(heap, rank * size + start)

        for start in range(size):
            push_pair(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if get_pair_rank(start) == rank:
                right_start = ends[start]
                ends[start], ends[right_start] = ends[right_start], 0
                previous[ends[start]] = start
                push_pair(previous[start])
                push_pair(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and an ``ids`` array that matches ``tiktoken`` without special tokens.

    Null or empty text yields an empty array. Rows are independent, so duplicates and null ``doc_id`` values pass
    through. Text is never truncated, other columns are ignored, and empty input produces no rows.
    ``pattern`` must not contain capturing groups or produce empty matches. No shuffle is required.
    """
    get_codec = _broadcast_codec(docs.sparkSession, ranks_path)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [batch["doc_id"], get_codec().encode(batch["text"].to_pylist(), pattern)]

    return map_slices(
        docs.select(doc_id(), whole_text()),
        encode_batch,
        "doc_id bigint, ids array<int>",
    )


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    A null array decodes to empty bytes. ``decoded`` is null if any id is null or out of vocabulary.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, ranks_path)

    def decode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [batch["doc_id"], batch["ids"], get_codec().decode(batch["ids"])]

    token_ids = encoded.select(doc_id(), col("ids").try_cast("array<int>").alias("ids"))
    return map_slices(
        token_ids,
        decode_batch,
        "doc_id bigint, ids array<int>, decoded binary",
        sized_by="ids",
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _split_texts(texts: list[str], pattern: str) -> list[list[str]]:
    """Pre-tokenize each text according to the Unicode version that the tokenizer libraries support.

    The ``regex`` module is three times as fast as their engine, but recognizes newer letters and numbers that they
    treat as other symbols. Texts with code points unassigned in their Unicode version fall back to their engine.
    """
    fast = regex.compile(pattern).findall
    exact = _build_pre_tokenizer(pattern)
    unassigned = _build_pre_tokenizer(r"\p{Cn}")
    return [
        (
            fast(text)
            if text.isascii() or not unassigned("".join(set(text)))
            else exact(text)
        )
        for text in texts
    ]


def _build_pre_tokenizer(pattern: str) -> Callable[[str], list[str]]:
    splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
    return lambda text: [piece for piece, _ in splitter.pre_tokenize_str(text)]


def _broadcast_codec(spark: SparkSession, ranks_path: str) -> Callable[[], ByteCodec]:
    return cache_per_worker(spark, read_ranks(ranks_path), ByteCodec)
