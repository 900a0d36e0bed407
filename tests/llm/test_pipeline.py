import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from farelake.llm.queries import PACKING_TOKENIZER
from farelake.llm.secret_scan import MASK
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
    unpack_token_ids,
    replace_random_words,
    split_words,
)
from tests.support.compare import assert_same_rows

# Fake credential used only for testing.
TOKEN = "9f2c41d07be6a3588c1d4e90f7ab263c5d18e4b7"


def test_pipeline_filters_deduplicates_masks_and_packs_documents(
    spark, documents, tmp_path
):
    text_with_secret = f'{prose(30)} token = "{TOKEN}" {prose(31)}'
    clean_texts = [*map(prose, range(30)), prose(40, 60_000)]
    dropped_texts = [
        " | ".join(split_words(prose(32))),
        prose(0).replace(" ", "  "),
        replace_random_words(prose(1), 1, 0),
        *EDGE_CASE_TEXTS,
    ]
    documents([*clean_texts, text_with_secret, *dropped_texts]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            unpack_token_ids(piece.ids)
        )
    assert token_ids_by_doc == dict(
        enumerate(
            reference_token_ids(
                PACKING_TOKENIZER,
                [*clean_texts, text_with_secret.replace(TOKEN, MASK)],
                2,
            )
        )
    )


@pytest.mark.parametrize(
    "stage, ids",
    [
        (corpus_pipeline.drop_low_quality, [7, 7, 8, 8, None, None]),
        (corpus_pipeline.drop_exact_copies, [0, 7, 8, 8, None]),
        (corpus_pipeline.drop_near_copies, [0, 1, 7, 8, 8, None]),
        (corpus_pipeline.mask_secrets, [0, 1, 7, 7, 8, 8, None, None]),
    ],
)
def test_stage_preserves_schema_and_handles_nulls_and_duplicates(
    spark, documents, unruly, stage, ids
):
    docs_df = unruly.union(documents([None, ""]))
    result_df = stage(spark, docs_df, "unused")
    result_rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert set(result_rows) <= set(docs_df.collect())
    assert_same_rows(
        [(row.doc_id,) for row in result_rows], [(doc_id,) for doc_id in ids]
    )


def test_masking_updates_character_count(spark, documents):
    docs_df = documents([f'token = "{TOKEN}"', "plain"]).withColumn(
        "n_chars", length("text").cast("long")
    )
    masked_df = corpus_pipeline.mask_secrets(spark, docs_df, "unused").select(
        "text", "n_chars"
    )
    assert_same_rows(
        masked_df, [(text, len(text)) for text in (f'token = "{MASK}"', "plain")]
    )


def test_empty_input_returns_no_rows(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
