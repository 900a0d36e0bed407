"""Shared helpers for reading and identifying documents and filtering them by operator results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_KEY = 2**63 - 1


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("long").alias("doc_id")


def whole_text(column: str = "text") -> Column:
    """Return the text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(whole_text()).alias("text_hash")


def document_key() -> Column:
    """Return ``doc_id`` or, if it is null, a surrogate key of at least ``2 ** 62`` derived from the text hash."""
    return coalesce(doc_id(), _MAX_KEY - shiftrightunsigned(text_hash(), 2)).alias(
        "key"
    )


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows of ``docs`` that ``decisions`` marks as ``kept``, preserving all columns.

    Rows are joined on ``doc_id`` and ``text_hash``. If ``once`` is true, they are also deduplicated on those keys.
    """
    join_keys = ["has_id", "id", "text_hash"]
    id_cols = [
        doc_id().isNotNull().alias("has_id"),
        coalesce(doc_id(), lit(0)).alias("id"),
    ]
    keyed = docs.select(struct("*").alias("row"), *id_cols, text_hash())
    if once:
        keyed = keyed.dropDuplicates(join_keys)
    return keyed.join(
        decisions.filter("kept").select(*id_cols, "text_hash"), join_keys, "left_semi"
    ).select("row.*")
