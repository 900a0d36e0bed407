"""Queries that run each operator on a full table in a data directory, using production settings.

Queries report checksums of the token ids; the underlying operators return the ids themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from farelake.llm.byte_bpe import decode_ids, encode_texts
from farelake.llm.exact_dedup import find_exact_duplicates
from farelake.llm.html_extraction import extract_main_text
from farelake.llm.language import fit_language_model, identify_languages
from farelake.llm.near_dedup import find_near_duplicates
from farelake.llm.packing import pack_documents
from farelake.llm.quality import score_quality
from farelake.llm.secret_examples import fit_synthetic_model
from farelake.llm.secret_scan import scan_secrets
from farelake.llm.substring_dedup import remove_repeated_passages
from farelake.llm.token_files import read_token_files, write_token_files
from farelake.llm.tokenizing import get_tokenizer_path
from farelake.sources.workspace import resolve_output_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
STORAGE_TOKENIZER = "byte_bpe_50k.json"
STORAGE_END_ID = 0
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
FOLDS, HELD_OUT_FOLD = 4, 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read_table(spark, data_dir, "documents")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word, symbol and repetition counts per document, and flag those that pass the quality filter."""
    return score_quality(read_documents(spark, data_dir)).drop("text_hash")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the position of each piece."""
    return packed_pieces(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_documents`` and add a CRC-32 checksum of each piece's token ids."""
    pieces_df = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "padding",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` flags a 25% test split, by id hash, excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), *predictions_df.columns[1:]
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(_read_table(spark, data_dir, "pages"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in each document and return the redacted text."""
    docs = read_documents(spark, data_dir)
    return scan_secrets(docs, fit_synthetic_model(docs))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return a summary per document.

    Files are written to ``tokens`` under ``output_dir``. Existing output is never overwritten; it raises an error.
    """
    path = resolve_output_path(spark, output_dir, "tokens")
    tokenizer_path = get_tokenizer_path(STORAGE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), path, tokenizer_path, STORAGE_END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each document's text and the removed spans."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, returning the SHA-256 of the token ids and of the decoded bytes."""
    ranks_path = get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    return decode_ids(
        encode_texts(read_documents(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.option("mergeSchema", True).parquet(f"{data_dir}/{table}.parquet")
