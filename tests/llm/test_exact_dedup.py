import hashlib
import re

from pyspark.sql.functions import col

from farelake.llm.exact_dedup import content_defined_chunks, find_exact_duplicates
from farelake.llm.queries import exact_copies
from farelake.llm.queries_sql import EXACT_COPIES
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    count_rows_per_task,
)


def expected_rows(texts):
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in normalized]
    return [
        (
            doc_id,
            normalized.index(text),
            normalized.count(text),
            doc_id == normalized.index(text),
            digests[doc_id],
        )
        for doc_id, text in enumerate(normalized)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(exact_copies(spark, sample_dir), sample_dir, EXACT_COPIES)


def test_normalization_only_collapses_whitespace(documents):
    base = prose(0, 200_000)
    variants = [
        "a b",
        "a\t\n b",
        "a b ",
        " a b",
        "A b",
        "a b",
        "ab",
        base,
        base.replace(" ", "\r\n"),
        base + "x",
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *variants]
    assert_same_rows(
        find_exact_duplicates(documents(texts)).drop("text_hash"), expected_rows(texts)
    )


def test_chunk_id_collisions_do_not_cause_false_duplicates(documents):
    texts = [f"word{number % 400}" for number in range(500)] + [
        prose(seed % 30, 12) for seed in range(40)
    ]
    result = find_exact_duplicates(documents(texts), chunk_words=4, identifier_bytes=1)
    assert_same_rows(result.drop("text_hash"), expected_rows(texts))


def test_chunk_order_and_count_distinguish_documents(documents):
    texts = ["a b c", "c b a", "a b c c", "a b c"]
    assert_same_rows(
        find_exact_duplicates(documents(texts), chunk_words=1).drop("text_hash"),
        expected_rows(texts),
    )


def test_chunks_reconstruct_text_and_are_stable_after_insertion(documents):
    text = prose(0, 3000).replace("\n", " ")
    chunked = (
        documents([text, f"a new start {text}"])
        .orderBy("doc_id")
        .select(content_defined_chunks(col("text"), 32))
    )
    (original,), (shifted,) = chunked.collect()
    assert " ".join(original) == text
    assert len(original) > 50 and original[1:] == shifted[-len(original) + 1 :]


def test_duplicate_rows_share_kept_flag_and_null_ids_rank_last(unruly):
    expected = (
        [(7, 7, 3, True)] * 2
        + [(8, 8, 1, True)] * 2
        + [(None, 7, 3, False), (None, None, 1, True)]
    )
    assert_same_rows(
        find_exact_duplicates(unruly).select("doc_id", "keep_id", "group_size", "kept"),
        expected,
    )


def test_empty_input_returns_no_rows(documents):
    assert find_exact_duplicates(documents([])).collect() == []


def test_skewed_duplicate_group_is_spread_across_tasks(spark, fixed_partitions):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'the same', string(id)) AS text"
    )
    result = find_exact_duplicates(docs)
    assert result.filter("group_size = 10000 AND keep_id = 0").count() == 10_000
    assert count_rows_per_task(result)[0] < 0.15 * 20_000


def test_preserves_row_count_for_many_all_null_rows(spark):
    docs = spark.range(150_000).selectExpr(
        "bigint(NULL) AS doc_id", "string(NULL) AS text"
    )
    assert_same_rows(
        find_exact_duplicates(docs).groupBy("group_size", "kept").count(),
        [(150_000, True, 150_000)],
    )
