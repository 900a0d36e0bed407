import random

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import near_dedup
from farelake.llm.components import connected_components
from farelake.llm.near_dedup import SimilarityConfig, find_near_duplicates
from farelake.llm.queries import near_copies
from farelake.llm.queries_sql import NEAR_COPIES
from farelake.llm.sketching import shingle_hashes, shingle_set, similarity_sketches
from farelake.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    expected_near_dedup_rows,
    prose,
    build_shingles,
    replace_random_words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, plan, rows


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each verification call."""
    pair_counts = []
    original_verify = near_dedup._verified

    def count_and_verify(pairs, texts, similarity):
        pair_counts.append(pairs.count())
        return original_verify(pairs, texts, similarity)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    return pair_counts


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(near_copies(spark, sample_dir), sample_dir, NEAR_COPIES)


def test_edge_cases_match_brute_force_comparison(documents):
    long_text = prose(0, 100_000)
    at_threshold = [make_numbered_words("a", 0, 104), make_numbered_words("a", 0, 79)]
    below_threshold = [
        make_numbered_words("b", 0, 104),
        make_numbered_words("b", 0, 78),
    ]
    chain = [
        make_numbered_words("c", start, start + 100) for start in range(200, -1, -10)
    ]
    short_texts = ["Two Words", "two\nwords", "two words more", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *at_threshold,
        *below_threshold,
        *chain,
        *short_texts,
        long_text,
        replace_random_words(long_text, 500, 1),
    ]
    assert_same_rows(
        find_near_duplicates(documents(texts)).drop("text_hash"),
        expected_near_dedup_rows(texts),
    )


def test_finds_all_duplicates_when_texts_share_one_bucket(
    documents, monkeypatch, compared
):
    monkeypatch.setattr(
        near_dedup,
        "band_keys",
        lambda sketches, bands: np.zeros((len(sketches), bands), np.int64),
    )
    rng = random.Random(0)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuv", rng.randint(3, 16)))
        for _ in range(400)
    ]
    expected = expected_near_dedup_rows(texts, width=1)
    result_df = find_near_duplicates(
        documents(texts), SimilarityConfig(shingle_words=1, bands=1)
    )
    assert_same_rows(result_df.drop("text_hash"), expected)
    assert (
        len(compared) >= 3 and 10 < sum(not is_kept for *_, is_kept in expected) < 300
    )


def test_large_clusters_and_shared_passages_avoid_all_pairs_comparison(
    documents, compared
):
    cluster_texts = [
        replace_random_words(prose(0, 150), seed % 7, seed) for seed in range(1, 400)
    ]
    shared_passage_texts = [
        f"{prose(1, 100)} {prose(seed, 30)}" for seed in range(2, 400)
    ]
    texts = cluster_texts + shared_passage_texts
    assert_same_rows(
        find_near_duplicates(documents(texts)).drop("text_hash"),
        expected_near_dedup_rows(texts),
    )
    assert sum(compared) < 15 * len(texts)


def test_sparse_cluster_is_connected_with_few_comparisons(documents, compared):
    base_text, cluster_size = prose(0, 150), 2000
    result_df = find_near_duplicates(
        documents(
            [replace_random_words(base_text, 3, seed) for seed in range(cluster_size)]
        )
    )
    assert rows(result_df.groupBy("component_id").count()) == [(0, cluster_size)]
    assert sum(compared) < 0.05 * cluster_size * (cluster_size - 1) / 2


def test_verification_reuses_text_shuffle_for_both_sides_of_pairs(
    table, fixed_partitions
):
    texts_df = materialize(
        table(
            "node bigint, text string",
            enumerate([prose(0), prose(0, 119), prose(1), None]),
        )
    )
    pairs_df = materialize(table("node bigint, pivot bigint", [(1, 0), (2, 0)]))
    edges_df = near_dedup._verified(pairs_df, texts_df, SimilarityConfig())
    assert edges_df.collect() == [(1, 0)]
    assert "ReusedExchange" in plan(edges_df)


def test_duplicate_rows_share_result_and_null_ids_rank_last(unruly):
    actual = rows(
        find_near_duplicates(unruly).selectExpr(
            "doc_id", "least(component_id, 99)", "kept"
        )
    )
    assert actual == rows(
        [(7, 7, True)] * 2 + [(8, 8, True)] * 2 + [(None, 7, False), (None, 99, True)]
    )


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicates(documents([])).collect() == []


def test_hashed_and_raw_shingle_counts_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        prose(seed, seed) for seed in range(1, 12)
    ]
    _, offsets = shingle_hashes(pa.array(texts), 5)
    assert np.diff(offsets).tolist() == [len(build_shingles(text)) for text in texts]
    assert [len(shingle_set(text.encode(), 5)) for text in texts] == np.diff(
        offsets
    ).tolist()


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    hash_sets = np.random.default_rng(0).integers(0, 2**63, (200, size), np.uint64)
    full_sketches, subset_sketches = (
        similarity_sketches(
            hash_sets[:, :set_size].ravel(), np.arange(201) * set_size, 128
        )
        for set_size in (size, size * 3 // 4)
    )
    jaccard_estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert (subset_sketches != np.iinfo(np.uint64).max).all()
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * (0.75 * 0.25 / 128) ** 0.5


def test_connected_components_merge_across_blocks(table):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    rng.shuffle(edges)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(table("a bigint, b bigint", edges), block_links=20)
    assert_same_rows(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)
