import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from farelake.llm.packing import OpenWindows, Piece, pack_documents
from farelake.llm.queries import PACKING_TOKENIZER, packed_sequences, read_documents
from farelake.llm.tokenizing import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
    unpack_token_ids,
)
from tests.support.compare import assert_same_rows


def pack(docs_df, **options):
    return pack_documents(docs_df, get_tokenizer_path(PACKING_TOKENIZER), 2, **options)


def assert_contiguous_groups(pieces, key_column, offset_column):
    """Return sorted pieces by document or sequence, asserting they are non-empty and contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        groups[piece[key_column]].append(piece)
    for group in groups.values():
        assert [piece[offset_column] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group),
        ][:-1]
        assert all(piece.length > 0 for piece in group)
    return groups


def test_placement_minimises_sum_of_squared_counts():
    rng, capacity = random.Random(0), 30
    windows, level_counts = OpenWindows(capacity), Counter()

    def simulate_placement(level, size):
        counts = level_counts - Counter([level]) + Counter([level + size])
        del counts[capacity]
        return counts

    for size in rng.choices(range(1, capacity + 1), k=2000):
        candidate_levels = [
            level for level in (0, *level_counts) if level + size <= capacity
        ]
        best_level = min(
            candidate_levels,
            key=lambda level: (
                sum(count**2 for count in simulate_placement(level, size).values()),
                -level,
            ),
        )
        assert windows.best_level(size) == best_level
        assert bool(windows.place(Piece(0, size, 0, np.zeros(size)))) == (
            best_level + size == capacity
        )
        level_counts = simulate_placement(best_level, size)


@pytest.mark.parametrize("capacity", [64, 500])
def test_every_token_is_packed_exactly_once(documents, capacity):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 1 + seed % 90) for seed in range(300)),
        prose(0, 50_000),
    ]
    pieces = pack(documents(texts), capacity=capacity, shard_documents=100).collect()
    pieces_by_doc = assert_contiguous_groups(pieces, "doc_id", "start")
    for doc_id, token_ids in enumerate(
        reference_token_ids(PACKING_TOKENIZER, texts, 2)
    ):
        assert (
            unpack_token_ids(b"".join(piece.ids for piece in pieces_by_doc[doc_id]))
            == token_ids
        )
        assert {piece.doc_tokens for piece in pieces_by_doc[doc_id]} == {len(token_ids)}
    for sequence in assert_contiguous_groups(pieces, "sequence_id", "offset").values():
        token_count = sum(piece.length for piece in sequence)
        assert token_count <= capacity
        assert {piece.padding for piece in sequence} == {
            0 if token_count & (token_count - 1) == 0 else capacity - token_count
        }


def test_short_documents_are_not_split_when_padding_is_unlimited(documents):
    pieces = pack(
        documents([prose(seed, 1 + seed % 90) for seed in range(200)]),
        capacity=512,
        max_padding=1,
    ).collect()
    assert len(pieces) == 200 and all(
        piece.length == piece.doc_tokens for piece in pieces
    )


def test_result_is_independent_of_partitioning_and_row_order(documents):
    docs_df = documents([prose(seed % 50, 40) for seed in range(120)])
    options = {"capacity": 256, "shard_documents": 50}
    assert_same_rows(
        pack(docs_df, **options),
        pack(docs_df.orderBy("text").repartition(5), **options),
    )


def test_packs_duplicate_rows_and_null_ids(unruly):
    assert Counter(
        piece.doc_id for piece in pack(unruly).filter("start = 0").collect()
    ) == {7: 2, 8: 2, None: 2}


def test_empty_input_returns_no_rows(documents):
    assert pack(documents([])).collect() == []


def test_query_has_correct_checksums_low_padding_and_few_splits(spark, sample_dir):
    pieces = packed_sequences(spark, sample_dir).collect()
    doc_ids, texts = zip(
        *read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    token_ids_by_doc = dict(
        zip(doc_ids, reference_token_ids(PACKING_TOKENIZER, texts, 2))
    )
    for piece in pieces:
        expected_ids = np.array(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
            "<u4",
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens > 0.99 * 4096 * len(
        assert_contiguous_groups(pieces, "sequence_id", "offset")
    )
    assert len(pieces) < 1.2 * len(assert_contiguous_groups(pieces, "doc_id", "start"))
