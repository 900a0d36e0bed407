import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from farelake.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    language_codewords,
)
from farelake.llm.queries import document_languages, read_documents
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id
from tests.support.compare import assert_same_rows

LANGUAGES = [f"lang{number:02d}" for number in range(12)]


def make_language_text(language, seed, num_words=40):
    """Generate text in a synthetic language. All languages share an alphabet, but each has its own syllables."""
    syllable_rng = random.Random(language)
    text_rng = random.Random(f"{language} {seed}")
    syllables = [
        "".join(syllable_rng.choices("abcdefghiklmnoprstuéж", k=3)) for _ in range(40)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(documents):
    rows = [
        (make_language_text(language, seed), language)
        for language in LANGUAGES
        for seed in range(30)
    ]
    rows += [
        (None, "null text"),
        ("123", "no letter"),
        (make_language_text("other", 0), None),
        *[rows[0]] * 200,
    ]
    texts, langs = zip(*rows)
    return fit_language_model(documents(texts, langs=langs), training_texts=20)


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 30, 256])
def test_codewords_have_no_constant_bits_and_meet_min_hamming_distance(languages):
    codewords = language_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert (abs(codewords.sum(axis=0)) < languages).all()
    assert distances.min() >= 0.22 * codewords.shape[1]


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = language_codewords(20)
    uniform = LanguageModel(
        [], codewords, None, np.full(codewords.shape, 1 / codewords.shape[1])
    )
    margins = codewords * np.where(np.arange(codewords.shape[1]) < 6, -1.0, 1.0)
    assert uniform.probabilities(margins).argmax(axis=1).tolist() == list(range(20))
    margins[:, 6:26] *= -1
    weighted = uniform._replace(
        bit_weights=uniform.bit_weights * (np.arange(codewords.shape[1]) >= 26)
    )
    assert uniform.probabilities(margins).argmax(axis=1).tolist() != list(range(20))
    assert weighted.probabilities(margins).argmax(axis=1).tolist() == list(range(20))


def test_identifies_language_of_unseen_texts(documents, model):
    langs = LANGUAGES * 10
    predictions = collect_by_id(
        identify_languages(
            documents(
                [make_language_text(lang, 100 + n, 15) for n, lang in enumerate(langs)]
            ),
            model,
        )
    )
    assert model.languages == LANGUAGES
    assert [predictions[doc_id].lang_pred for doc_id in range(len(langs))] == langs
    assert all(
        0.5 < row.score <= 1 and not row.ambiguous for row in predictions.values()
    )


def test_scores_full_text_and_flags_even_language_mix_as_ambiguous(documents, model):
    texts = [
        f"{make_language_text('lang00', 50, 20_000)} {make_language_text('lang01', 50, 100_000)}"
    ]
    texts += [
        f"{make_language_text('lang02', 50, num_words)} {make_language_text('lang03', 50, num_words)}"
        for num_words in (30, 3000)
    ]
    predictions = collect_by_id(identify_languages(documents(texts), model))
    assert predictions[0].lang_pred == "lang01"
    for mixed in (predictions[1], predictions[2]):
        assert {mixed.lang_pred, mixed.runner_up} == {
            "lang02",
            "lang03",
        } and mixed.ambiguous


def test_only_texts_without_letters_are_undetermined(documents, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 €", "x"]
    for doc_id, row in collect_by_id(
        identify_languages(documents(texts), model)
    ).items():
        has_letter = any(map(str.isalpha, texts[doc_id] or ""))
        assert (
            row.lang_pred in LANGUAGES
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )


def test_empty_and_single_language_models_handle_duplicate_and_null_ids(
    documents, unruly
):
    empty, monolingual = (
        fit_language_model(documents(texts, langs=["xx"] * len(texts)))
        for texts in ([], ["some words"])
    )
    for fitted, expected in (
        (empty, ("und", 0.0, None, True)),
        (monolingual, ("xx", 1.0, None, False)),
    ):
        assert_same_rows(
            identify_languages(unruly, fitted),
            [(doc_id, *expected) for doc_id in (7, 7, 8, 8, None, None)],
        )
    assert identify_languages(documents([]), monolingual).collect() == []


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_documents(spark, sample_dir)
    predictions = collect_by_id(document_languages(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    holdout = [row for row in docs.collect() if predictions[row.doc_id].held_out]
    assert (
        sum(predictions[row.doc_id].lang_pred == row.lang for row in holdout)
        >= 0.97 * len(holdout)
        > 0
    )
    masked_lang = when(
        col("doc_id").isin([row.doc_id for row in holdout]), "leaked"
    ).otherwise(col("lang"))
    docs.withColumn("lang", masked_lang).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(document_languages(spark, str(tmp_path)), predictions.values())
