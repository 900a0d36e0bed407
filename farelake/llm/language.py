"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1/-1 bits. For each bit, a binary naive Bayes classifier over hashed character
n-grams separates the +1 languages from the -1 languages. A text is assigned the language with the nearest codeword
under loss-weighted decoding (Escalera, Pujol and Radeva, 2010), which weights each bit by its per-language accuracy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    pmod,
)

from farelake.llm.batches import (
    SLICE_BYTES,
    map_slices,
    cache_per_worker,
    slice_batches,
)
from farelake.llm.documents import doc_id, text_hash, whole_text
from farelake.sources.workspace import materialize

UNDETERMINED = "und"
MAX_TRAINING_TEXTS = 5000
MIN_MARGIN = 0.25
# Together with the bucket count, this bounds the size of the model, which is collected and broadcast.
MAX_LANGUAGES = 256
BUCKET_BITS = 17
LONGEST_NGRAM = 4

# Use an exhaustive code (one bit per binary split) up to this many languages, and a random code above it.
_MAX_EXHAUSTIVE_LANGUAGES = 6
_DRAWN_BITS, _DRAWN_CODES = 48, 50
# Weight of the uniform distribution mixed into each language's n-gram distribution.
_SMOOTHING = 0.01
# Pseudo-count of uninformative n-grams added to every text when scoring.
_NEUTRAL_NGRAMS = 20
_CHUNK_CHARS = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """An ECOC language classifier.

    ``codewords`` and ``bit_weights`` have shape (languages, bits); ``log_ratios`` has shape (buckets, bits).
    """

    languages: Sequence[str]
    codewords: np.ndarray
    log_ratios: np.ndarray
    bit_weights: np.ndarray

    def margins(self, texts: Iterable[str]) -> np.ndarray:
        """Return each classifier's margin for each text, in [-1, 1]. Short and mixed-language texts score near 0."""
        margins = []
        for text in texts:
            total = np.zeros(self.codewords.shape[1])
            num_ngrams = 0
            for buckets in ngram_buckets(text):
                total += np.einsum("ij->j", self.log_ratios.take(buckets, axis=0))
                num_ngrams += len(buckets)
            margins.append(np.clip(total / (num_ngrams + _NEUTRAL_NGRAMS), -1, 1))
        return np.array(margins)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language probabilities that decrease with each codeword's weighted exponential loss."""
        pos_weights, neg_weights = (
            self.bit_weights * (self.codewords == sign) for sign in (1, -1)
        )
        losses = np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T
        scores = losses**-4
        return scores / scores.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled: DataFrame, training_texts: int = MAX_TRAINING_TEXTS
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null ``lang`` or no letters.

    Texts are sampled by hash and deduplicated, up to roughly ``training_texts`` per language.
    Only aggregates are collected to the driver.
    """
    valid = labelled.select(col("lang").cast("string").alias("lang"), whole_text())
    valid = valid.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    text_counts = dict(
        valid.groupBy("lang").agg(approx_count_distinct("text")).take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(text_counts)
    codewords = language_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codewords,
            np.zeros((1 << BUCKET_BITS, 1), np.float32),
            abs(codewords),
        )

    language_idx = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_fraction = lit(
        [training_texts / max(text_counts[language], 1) for language in languages]
    )[language_idx]
    is_sampled = pmod(text_hash(), lit(1 << 40)) / (1 << 40) < sample_fraction
    sample = materialize(
        valid.filter(is_sampled)
        .select(language_idx.alias("language"), "text")
        .distinct()
    )
    model = LanguageModel(
        languages,
        codewords,
        _compute_log_ratios(_count_ngrams(sample, len(languages)), codewords),
        None,
    )
    return model._replace(bit_weights=_compute_bit_weights(sample, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous``.

    Predictions depend only on the text. ``score`` is in [0, 1], and a prediction is ambiguous if it exceeds the
    runner-up's score by less than ``min_margin``. Ties go to the first language by name. Texts that are null or have
    no letters get ``und`` with score 0 and are flagged ambiguous, as are all texts if the model has no languages.
    Rows are scored independently, without a shuffle, so duplicate rows and null ids pass through.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    get_model = cache_per_worker(docs.sparkSession, tuple(model), LanguageModel._make)
    labels = pa.array([*model.languages, None], pa.string())

    def predict_batch(batch: pa.RecordBatch) -> list:
        # Pad with two zero columns so the top two exist even with fewer than two languages.
        probs = np.zeros((len(batch), len(labels) + 1))
        probs[:, :-2] = get_model().probabilities(
            get_model().margins(batch["text"].to_pylist())
        )
        probs[~np.asarray(pc.match_substring_regex(batch["text"], r"\pL"))] = 0
        top_indices = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        scores = np.take_along_axis(probs, top_indices, axis=1)
        best, runner_up = (
            labels.take(indices)
            for indices in np.where(scores > 0, top_indices, len(labels) - 1).T
        )
        ambiguous = (scores[:, 0] - scores[:, 1] < min_margin) | (scores[:, 0] == 0)
        return [
            batch["doc_id"],
            best.fill_null(UNDETERMINED),
            scores[:, 0],
            runner_up,
            ambiguous,
        ]

    schema = "doc_id bigint, lang_pred string, score double, runner_up string, ambiguous boolean"
    return map_slices(docs.select(doc_id(), whole_text()), predict_batch, schema)


def language_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language and a large Hamming distance between any two rows."""
    if num_languages < 2:
        return np.ones((num_languages, 1), np.int64)
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        return (
            np.arange(1, 1 << (num_languages - 1)) >> np.arange(num_languages)[:, None]
            & 1
        ) * 2 - 1
    balanced_splits = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1, _DRAWN_BITS
    )
    rng = np.random.default_rng(0)
    codes = (rng.permuted(balanced_splits, axis=0) for _ in range(_DRAWN_CODES))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all character n-grams in the lowercased text, in chunks of bounded size.

    The text is padded with a space at each end, and each run of non-letter ASCII characters collapses to one space.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = ((code_points >= ord("a")) & (code_points <= ord("z"))) | (
        code_points > 0x7F
    )
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = True
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
    for start in range(0, len(code_points), _CHUNK_CHARS):
        hashes, buckets = np.ones(1, np.uint32), []
        for offset in range(start, start + LONGEST_NGRAM):
            next_chars = code_points[offset : offset + _CHUNK_CHARS]
            hashes = (hashes[: len(next_chars)] + next_chars) * _HASH_MULTIPLIER
            buckets.append(hashes >> np.uint32(32 - BUCKET_BITS))
        yield np.concatenate(buckets).astype(np.intp)


def _count_ngrams(sample: DataFrame, num_languages: int) -> np.ndarray:
    """Count n-grams per language and hash bucket, pre-aggregating within each partition before the shuffle."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_languages, 1 << BUCKET_BITS), np.int64)
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            for language, text in zip(
                batch["language"].to_pylist(), batch["text"].to_pylist()
            ):
                for buckets in ngram_buckets(text):
                    np.add.at(counts[language], buckets, 1)
        for language, bucket_counts in enumerate(counts):
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": (language << BUCKET_BITS) + nonzero,
                    "ngrams": bucket_counts[nonzero],
                }
            )

    cells = (
        sample.mapInArrow(count_partition, "cell bigint, ngrams bigint")
        .groupBy("cell")
        .sum("ngrams")
        .toArrow()
    )
    counts = np.zeros(num_languages << BUCKET_BITS, np.float32)
    counts[cells[0].to_numpy()] = cells[1].to_numpy()
    return counts.reshape(num_languages, -1)


def _compute_log_ratios(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute each classifier's weights, scaled to average 1 on its positive class and -1 on its negative class.

    Languages within a class are weighted equally, regardless of how much training text they have.
    """
    frequencies = (
        (1 - _SMOOTHING) * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )
    frequencies += _SMOOTHING / counts.shape[1]
    class_masks = (codewords > 0, codewords < 0)
    pos_probs, neg_probs = (
        frequencies.T @ (mask / mask.sum(axis=0)).astype(np.float32)
        for mask in class_masks
    )
    log_ratios = np.log(pos_probs / neg_probs)
    pos_mean, neg_mean = (
        (probs * log_ratios).sum(axis=0) for probs in (pos_probs, neg_probs)
    )
    return (2 * log_ratios - pos_mean - neg_mean) / np.maximum(
        pos_mean - neg_mean, 1e-6
    )


def _compute_bit_weights(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute each classifier's accuracy on each language, normalized to sum to 1 per language."""
    get_model = cache_per_worker(sample.sparkSession, tuple(model), LanguageModel._make)

    def evaluate_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        languages = batch["language"].to_numpy()
        is_correct = (
            get_model().margins(batch["text"].to_pylist())
            * get_model().codewords[languages]
            > 0
        )
        row_indices, bit_indices = np.indices(is_correct.shape).reshape(2, -1)
        return [languages[row_indices], bit_indices, is_correct.ravel()]

    results = map_slices(
        sample, evaluate_batch, "language int, bit bigint, is_right boolean"
    )
    accuracy = (count_if("is_right") + 1) / (count("*") + 2)
    weights = np.full(model.codewords.shape, 0.5)
    for language, bit, value in (
        results.groupBy("language", "bit").agg(accuracy).collect()
    ):
        weights[language, bit] = value
    return weights / weights.sum(axis=1, keepdims=True)
