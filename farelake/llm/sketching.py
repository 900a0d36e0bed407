"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from farelake.llm.batches import lengths_to_offsets, splitmix64

_EMPTY_BIN = np.iinfo(np.uint64).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VALUE_BITS = 48


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased shingles of ``width`` words. A shorter text is a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's ``shingle_set``, sorted within each text, and the per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).to_numpy()
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
        words.indices.to_numpy()
    ]
    # Zero-pad each text so that shingles never cross a text boundary.
    padded = np.insert(word_hashes, np.repeat(counts.cumsum(), width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = hashes * _HASH_MULTIPLIER + padded[offset : offset + len(hashes)]
    sizes = np.maximum(counts - width + 1, 1) * (
        pc.binary_length(trimmed).to_numpy() > 0
    )
    sets = [
        _sorted_unique(hashes[start : start + size])
        for start, size in zip(lengths_to_offsets(counts + width - 1), sizes)
    ]
    return np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))


def similarity_sketches(
    hashes: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute a sketch of ``num_bins`` values per set. Sets match in a bin with probability equal to their Jaccard similarity.

    Each round hashes every element to a bin and a value, and each bin keeps the minimum value from the earliest
    round that hit it. After ``num_bins`` rounds, one extra round per bin assigns all elements to that bin, so a
    non-empty set has no empty bins. A set exits early once its sketch is full, which takes a large set a round or two.
    """
    sketches = np.full((len(offsets) - 1, num_bins), _EMPTY_BIN, np.uint64)
    active_rows = np.arange(len(sketches))
    sizes = np.diff(offsets)
    seeds = splitmix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    for round_idx, seed in enumerate(seeds):
        round_hashes = splitmix64(hashes ^ seed)
        bin_idx = (
            (round_hashes % np.uint64(num_bins)).view(np.int64)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        values = round_hashes >> np.uint64(64 - _VALUE_BITS) | np.uint64(
            round_idx << _VALUE_BITS
        )
        np.minimum.at(
            sketches.reshape(-1),
            np.repeat(active_rows * num_bins, sizes) + bin_idx,
            values,
        )
        is_active = (sketches[active_rows] == _EMPTY_BIN).any(axis=1) & (sizes > 0)
        hashes = hashes[np.repeat(is_active, sizes)]
        active_rows = active_rows[is_active]
        sizes = sizes[is_active]
        if not len(active_rows):
            break
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each sketch's ``num_bands`` equal-sized LSH bands to signed 64-bit keys, seeded with the band index."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for bin_values in np.hsplit(sketches, sketches.shape[1] // num_bands):
        keys = splitmix64(keys * _HASH_MULTIPLIER + bin_values)
    return keys.view(np.int64)


def parity_bitmaps(
    hashes: np.ndarray, offsets: np.ndarray, num_words: int
) -> np.ndarray:
    """Build a bitmap of ``num_words`` 64-bit words per set, flipping one bit per element (Sandes et al., 2020).

    Shared elements cancel, so the Hamming distance of two bitmaps is at most the size of the sets' symmetric difference.
    """
    bitmaps = np.zeros((len(offsets) - 1, num_words), np.uint64)
    word, bit = np.divmod(splitmix64(hashes) % np.uint64(64 * num_words), np.uint64(64))
    np.bitwise_xor.at(
        bitmaps,
        (np.repeat(np.arange(len(bitmaps)), np.diff(offsets)), word),
        np.uint64(1) << bit,
    )
    return bitmaps.view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))
