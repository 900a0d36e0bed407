"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last preserve
the input columns, regardless of their names. Texts are never truncated, rows are not dropped for nulls in other
columns (including the id), and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from farelake.llm.documents import filter_kept_documents
from farelake.llm.exact_dedup import find_exact_duplicates
from farelake.llm.near_dedup import find_near_duplicates
from farelake.llm.quality import score_quality
from farelake.llm.queries import packed_pieces, read_documents
from farelake.llm.secret_examples import fit_synthetic_model
from farelake.llm.secret_scan import MASK, redact_secrets
from farelake.sources.workspace import resolve_output_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and short texts. Does not deduplicate."""
    return filter_kept_documents(docs, score_quality(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null text is treated as empty; identical rows are kept once."""
    return filter_kept_documents(docs, find_exact_duplicates(docs), once=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster and all texts without words. Identical rows are kept once."""
    return filter_kept_documents(docs, find_near_duplicates(docs), once=True)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for texts containing a mask. Preserves all rows and null texts."""
    has_mask = col("text").contains(MASK)
    n_chars = when(has_mask, length("text")).otherwise(col("n_chars"))
    return redact_secrets(docs, fit_synthetic_model(docs)).withColumn(
        "n_chars", n_chars
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences, with one row per document chunk. Null or empty text yields only the end token."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result as Parquet to the cluster's shared directory."""
    output_path = resolve_output_path(spark, None, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs
