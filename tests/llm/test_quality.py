import random
from collections import Counter

import pytest

from farelake.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from farelake.llm.quality import RULES, Rule, score_quality, text_statistics
from farelake.llm.queries import quality_verdicts, read_documents
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, prose, split_words
from tests.support.compare import assert_same_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_counts_match_reference_on_edge_cases(documents):
    rng = random.Random(0)
    repeated_passage = prose(1, 25)
    random_texts = [
        "".join(rng.choices("ab \n\t#", k=size)) for size in range(0, 300, 7)
    ]
    borderline_texts = [
        prose(2, 49),
        prose(2, 50),
        f"{repeated_passage} {prose(3, 50)} {repeated_passage}",
        f"{repeated_passage} {prose(3, 49)} {repeated_passage}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *borderline_texts,
        "x\nx\r\nx\n \n \nx \nx",
        prose(4, 300_000),
        "again " * 100_000,
    ]
    expected = [expected_base_counts(*row) for row in enumerate(texts)]
    assert_same_rows(score_quality(documents(texts)).select(BASE_COLUMNS), expected)


def test_plain_words_allow_only_letters_and_standard_punctuation(documents):
    texts = [
        "word Él, (it's) well-known. «so»?",
        "| x1 wow!! a_b 12 --",
        "",
        "mixed 42\nend",
    ]
    assert_same_rows(
        text_statistics(documents(texts)).select("doc_id", "n_plain_words"),
        enumerate([5, 0, 0, 2]),
    )


def test_drops_low_quality_texts_but_tolerates_one_failed_rule(documents):
    # Synthetic texts, deliberately corrupted for this test.
    low_quality_texts = [
        *(" | ".join(split_words(prose(seed))) for seed in range(4)),
        *(
            " ".join(f"{word}###" for word in split_words(prose(seed)))
            for seed in range(4)
        ),
        *(
            " ".join(f"{word.upper()}!!" for word in split_words(prose(seed)))
            for seed in range(4)
        ),
    ]
    rows_by_id = collect_by_id(
        score_quality(
            documents(
                [prose(99).replace(".", ""), *low_quality_texts, *map(prose, range(80))]
            )
        )
    )
    assert (rows_by_id[0].objections, rows_by_id[0].kept) == ("sentence_ends", True)
    assert [
        doc_id for doc_id, row in sorted(rows_by_id.items()) if not row.kept
    ] == list(range(1, len(low_quality_texts) + 1))
    assert not any(row.base_failed for row in rows_by_id.values())


def test_keeps_all_documents_in_clean_corpus(documents):
    assert all(
        row.kept
        for row in score_quality(
            documents([prose(seed, 60 + seed) for seed in range(200)])
        ).collect()
    )


def test_predictions_match_held_out_labels(spark, sample_dir):
    predictions_df = quality_verdicts(spark, sample_dir)
    expected = [
        expected_base_counts(row.doc_id, row.text)
        for row in read_documents(spark, sample_dir).collect()
    ]
    assert_same_rows(predictions_df.select(BASE_COLUMNS), expected)
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    eval_rows = (
        predictions_df.filter("NOT base_failed").join(labels_df, "doc_id").collect()
    )
    assert sum(row.kept == row.good for row in eval_rows) >= 0.99 * len(eval_rows) > 0


def test_expectation_maximisation_recovers_simulated_rule_accuracies():
    rng = random.Random(0)
    accuracy_on_good = [0.97, 0.9, 0.8, 0.95, 0.7]
    accuracy_on_bad = [0.6, 0.9, 0.7, 0.4, 0.85]

    def sample_votes():
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)

    model = fit_label_model(
        Counter(sample_votes() for _ in range(50_000)), len(accuracy_on_good)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_scores_duplicate_rows_and_null_ids(unruly):
    expected = [(doc_id, True) for doc_id in (7, 7, 8, 8, None, None)]
    assert_same_rows(score_quality(unruly).select("doc_id", "kept"), expected)


def test_empty_input_returns_no_rows(documents):
    assert score_quality(documents([])).collect() == []


def test_rejects_too_many_rules(documents):
    with pytest.raises(ValueError, match="rules"):
        score_quality(documents([]), [*RULES, *[Rule("never", "false", "false")] * 3])
