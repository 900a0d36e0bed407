"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from farelake.llm.batches import (
    to_binary_array,
    to_list_array,
    cache_per_worker,
    flatten_text_bytes,
)

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
# Every slice scans the word cache, so slices are larger here than elsewhere.
ENCODED_BYTES = 4 << 20
# Per-worker word cache limit. Frequent words appear early, so a full cache stops growing instead of evicting.
MEMORY_BYTES = 40 << 20

_WORDS_PER_CALL = 512
# A rare word that encodes to a single token in common vocabularies.
_SEPARATOR = " ^"
# Bytes that cannot start a whitespace character: all but control codes and the UTF-8 lead bytes of spaces.
_STARTS_WORD = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_PROBE = "It's  12 o'clock in the night,\n\n isn't it?   Él dijo: «sí» \t x=1.\nNext line\n\nThe end "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_FOLDER_VARIABLE}"
        )
    return os.path.join(folder, name)


class TextEncoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` but is several times faster.

    The tokenizer must encode space-delimited words independently, as those with a word-level pre-tokenizer do;
    one that fails this check on a probe text is rejected. Special token strings are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        (separator_ids,) = self._encode_each([_SEPARATOR])
        self._separator_id = separator_ids[0] if len(separator_ids) == 1 else -1
        if not self._starts_afresh_at(" "):
            raise ValueError(
                "the tokenizer does not encode words independently of each other"
            )
        delimiters = b" \n" if self._starts_afresh_at(" \n") else b" "
        self._is_gap = np.array([byte in delimiters for byte in range(256)])

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        data, offsets = flatten_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_idx = np.flatnonzero(data[:-1] <= 0x20)
        is_boundary[whitespace_idx] = (
            self._is_gap[data[whitespace_idx]] & _STARTS_WORD[data[whitespace_idx + 1]]
        )
        # Don't split at a text's trailing whitespace, since the following word belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        ends = ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        return np.insert(ids.values.to_numpy(), ends[1:], end_id).astype(
            "<u4"
        ), ends + np.arange(len(ends))

    def _starts_afresh_at(self, delimiters: str) -> bool:
        expected_ids, *ids_per_word = self._encode_each(
            [_PROBE, *re.split(rf"(?=[{delimiters}]\S)", _PROBE)]
        )
        return list(chain.from_iterable(ids_per_word)) == expected_ids

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``words``, encoding any cache misses."""
        input_idx = pc.index_in(self._words, value_set=words)
        hits = input_idx.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        data, offsets = flatten_text_bytes(words)
        has_delimiter = self._is_gap[data[offsets[misses]]]
        delimited = misses[has_delimiter]
        undelimited = misses[~has_delimiter]
        misses = np.concatenate((delimited, undelimited))
        new_words = words.take(misses)
        decoded_words = (
            new_words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        batch_offsets = [*range(0, len(delimited), _WORDS_PER_CALL), len(delimited)]
        new_ids = [
            self._encode_together(decoded_words[start:end])
            for start, end in zip(batch_offsets, batch_offsets[1:])
        ]
        new_ids.append(
            pa.array(self._encode_each(decoded_words[len(delimited) :]), self._ids.type)
        )
        all_ids = pa.concat_arrays(
            [self._ids.take(pc.indices_nonzero(input_idx.is_valid())), *new_ids]
        )
        if self._words.nbytes + self._ids.nbytes < MEMORY_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return all_ids.take(np.argsort(np.concatenate((hits, misses))))

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode delimiter-prefixed words as one string, which is much faster, then split on the separator token."""
        ids = np.array(
            self._encode_each([_SEPARATOR.join(words) + _SEPARATOR])[0], np.int64
        )
        ends = np.flatnonzero(ids == self._separator_id)
        if len(ends) != len(words):
            return pa.array(self._encode_each(words), self._ids.type)
        return to_list_array(
            np.delete(ids, ends).astype(np.uint32),
            np.append(0, ends - np.arange(len(ends))),
        )

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def make_encoder_factory(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TextEncoder]:
    """Read a ``tokenizers`` file on the submitting machine and return a function that gets the worker's cached encoder."""
    return cache_per_worker(
        spark, Path(tokenizer_path).read_text(encoding="utf-8"), TextEncoder
    )
