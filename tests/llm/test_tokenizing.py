from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from farelake.llm import tokenizing
from farelake.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER
from farelake.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids, prose

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("  \n\t'slta1.^é́ \u0085  　\x1cΣİ«日")
    | st.characters(codec="utf-8")
)


def load_encoder(name):
    return TextEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))


def encode(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array([text or "" for text in texts]), 7)
    return [
        doc_token_ids.tolist() for doc_token_ids in np.split(token_ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = load_encoder(name)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
    @settings(max_examples=400)
    def assert_encodings_match(texts):
        assert encode(encoder, texts) == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]

    assert_encodings_match()


def test_trailing_whitespace_is_encoded_independently_of_next_text():
    texts = ["one\n\n", "two\n", "", "\n", "three ^ four"]
    assert encode(load_encoder(STORAGE_TOKENIZER), texts) == reference_token_ids(
        STORAGE_TOKENIZER, texts, 7
    )


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 2000)
    encoder = load_encoder(STORAGE_TOKENIZER)
    for texts in ([prose(0, 3000)], [*EDGE_CASE_TEXTS, prose(1, 3000)]):
        assert encode(encoder, texts) == reference_token_ids(
            STORAGE_TOKENIZER, texts, 7
        )


def test_rejects_tokenizer_that_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"t": 0, " ": 1, "t ": 2}, [("t", " ")]))
    with pytest.raises(ValueError, match="independently"):
        TextEncoder(tokenizer.to_str())


def test_splits_only_on_spaces_when_tokenizer_merges_across_newlines():
    tokenizer = Tokenizer(
        models.BPE({".": 0, "\n": 1, "a": 2, ".\n": 3}, [(".", "\n")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(" "), "removed")
    assert encode(TextEncoder(tokenizer.to_str()), ["a a.\na"]) == [[2, 2, 3, 2, 7]]


def test_requires_tokenizer_dir_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        get_tokenizer_path("any.json")
