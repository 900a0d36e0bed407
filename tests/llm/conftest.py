from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import prose

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators also use, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "kept key id row has_id text_hash _salt size node root ids start length words lines chunk chunks recipe shard"
    " first count quality secrets taken held_out features"
).split()


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory for document DataFrames with extra conflicting columns. IDs count from 0 unless given."""

    def make_documents(texts, ids=None, langs=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [
            (*row, None, None)
            for row in zip(ids, texts, langs or [None] * len(texts), strict=True)
        ]
        return (
            table(DOCUMENT_SCHEMA, rows)
            .coalesce(3)
            .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        )

    return make_documents


@pytest.fixture(scope="session")
def unruly(documents):
    """Return documents with a duplicate row, an ID with two texts, and null IDs (one sharing the text of ID 7)."""
    return documents(
        [prose(1), prose(1), prose(2), prose(3), prose(1), prose(4)],
        ids=[7, 7, 8, 8, None, None],
    )
