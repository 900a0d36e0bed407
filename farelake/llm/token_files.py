"""Store token ids in compressed files that support random access by document.

A dataset is a directory of ``.zst`` files in the ``seekable`` format, plus a Parquet ``manifest`` that lists them
in order. Each file has one frame per document, holding little-endian 16-bit token ids (32-bit if the vocabulary
requires it), and stores the document ids as a JSON list in its ``note`` metadata.

Tasks write to unique file names and Spark commits the manifest, so orphan files from failed or speculative
attempts are never read. No files are renamed or deleted. Executors access the directory through ``pyarrow.fs``.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, spark_partition_id
from pyspark.sql.types import StructType

from farelake.llm.batches import (
    ddl_to_arrow_schema,
    lengths_to_offsets,
    find_equal_runs,
    slice_batches,
)
from farelake.llm.documents import doc_id, text_hash, whole_text
from farelake.llm.seekable import FrameReader, FrameWriter
from farelake.llm.tokenizing import ENCODED_BYTES, make_encoder_factory
from farelake.plans.sizing import get_shuffle_partitions
from farelake.sources import storage
from farelake.sources.datasets import (
    write_success_marker,
    read_committed_dataset,
    write_dataset,
)

# Roll over to a new file after the document that reaches either limit.
MAX_TOKENS_PER_FILE = 1 << 27
MAX_DOCUMENTS_PER_FILE = 1 << 19
COMPRESSION_LEVEL = 1

_MANIFEST_SCHEMA = "number int, file string, id_bytes int, documents bigint, tokens bigint, min_id bigint, max_id bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_REQUEST_BYTES = 2 << 20

Document = tuple[int | None, np.ndarray]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_file_tokens: int = MAX_TOKENS_PER_FILE,
) -> None:
    """Write each row's token ids, followed by ``end_id``, to a new dataset at ``path`` in ascending ``doc_id`` order.

    A null or empty text is written as just ``end_id``. Null ids sort last, ties are broken by text hash,
    and duplicate rows are preserved. Empty input produces a dataset with no token files.
    Texts are never truncated, and other columns are ignored.
    Raises ``FileExistsError`` if ``path`` already has a manifest.
    """
    spark = docs.sparkSession
    base_uri = storage.qualify_path(spark, path)
    manifest_path = f"{path}/manifest"
    if storage.exists(spark, manifest_path):
        raise FileExistsError(f"{path} already holds token files")
    get_encoder = make_encoder_factory(spark, tokenizer_path)
    arrow_schema = ddl_to_arrow_schema(_MANIFEST_SCHEMA)
    id_bytes = 2 if max(get_encoder().largest_id(), end_id) < 1 << 16 else 4

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Document]:
        for batch in slice_batches(batches, "text", ENCODED_BYTES):
            token_ids, offsets = get_encoder().encode(batch["text"], end_id)
            yield from zip(
                batch["doc_id"].to_pylist(),
                np.split(token_ids.astype(f"<u{id_bytes}"), offsets[1:-1]),
            )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = tokenize_batches(batches)
        for file_idx, first_doc in enumerate(documents):
            file_name = f"tokens-{uuid.uuid4().hex}.zst"
            file_stats = _write_file(
                f"{base_uri}/{file_name}",
                chain([first_doc], documents),
                max_file_tokens,
            )
            yield pa.record_batch(
                [[value] for value in (file_idx, file_name, id_bytes, *file_stats)],
                schema=arrow_schema,
            )

    sort_keys = [col("doc_id").asc_nulls_last(), text_hash()]
    sorted_docs = (
        docs.select(doc_id(), whole_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_dataset(
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
            "part", spark_partition_id()
        ),
        manifest_path,
    )
    write_success_marker(spark, manifest_path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents in a dataset, or only the frames for ``doc_ids``. Unknown ids are ignored.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` as little-endian
    32-bit integers. A frame checksum mismatch fails the job with ``CorruptFileError``.
    """
    base_uri = storage.qualify_path(spark, path)
    arrow_schema = ddl_to_arrow_schema(_DOCUMENT_SCHEMA)
    files = list_token_files(spark, path)
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        id_array = lit(sorted(requested_ids)).cast("array<bigint>")
        files = files.filter(
            exists(
                id_array,
                lambda document_id: document_id.between(col("min_id"), col("max_id")),
            )
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for columns in _read_file(
                f"{base_uri}/{entry['file']}",
                entry["id_bytes"],
                entry["start"],
                requested_ids,
            ):
                yield pa.record_batch(columns, schema=arrow_schema)

    partitioned_files = files.repartitionById(
        get_shuffle_partitions(spark), col("part") + col("number")
    )
    return partitioned_files.mapInArrow(read_partition, _DOCUMENT_SCHEMA)


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the manifest with each file's global token offset as ``start``. Raises ``MissingDatasetError`` if uncommitted."""
    files = read_committed_dataset(
        spark, f"{path}/manifest", StructType.fromDDL(f"{_MANIFEST_SCHEMA}, part int")
    )
    tokens = col("tokens")
    # The unpartitioned window only processes one row per writer task.
    partitions = files.groupBy("part").agg(F.sum(tokens).alias("tokens"))
    partitions = partitions.select(
        "part", (F.sum(tokens).over(Window.orderBy("part")) - tokens).alias("start")
    )
    offset_in_partition = (
        F.sum(tokens).over(Window.partitionBy("part").orderBy("number")) - tokens
    )
    return files.join(partitions, "part").withColumn(
        "start", col("start") + offset_in_partition
    )


def _write_file(uri: str, documents: Iterator[Document], max_file_tokens: int) -> tuple:
    """Write documents until the file is full; return the document count, token count, and min and max document id."""
    filesystem, file_path = _resolve_filesystem(uri)
    filesystem.create_dir(file_path.rpartition("/")[0])
    doc_ids, token_count = [], 0
    with filesystem.open_output_stream(
        file_path, compression=None, buffer_size=_REQUEST_BYTES
    ) as stream:
        writer = FrameWriter(stream, COMPRESSION_LEVEL)
        for document_id, token_ids in documents:
            writer.add(token_ids.tobytes())
            doc_ids.append(document_id)
            token_count += len(token_ids)
            if token_count >= max_file_tokens or len(doc_ids) >= MAX_DOCUMENTS_PER_FILE:
                break
        writer.finish(json.dumps(doc_ids, separators=(",", ":")).encode())
    non_null_ids = [document_id for document_id in doc_ids if document_id is not None]
    return (
        len(doc_ids),
        token_count,
        min(non_null_ids, default=None),
        max(non_null_ids, default=None),
    )


def _read_file(
    uri: str, id_bytes: int, base_offset: int, requested_ids: Collection[int] | None
) -> Iterator[list]:
    filesystem, file_path = _resolve_filesystem(uri)
    with filesystem.open_input_file(file_path) as stream:
        reader = FrameReader(stream)
        doc_ids = json.loads(reader.note)
        lengths = reader.content_sizes // id_bytes
        offsets = lengths_to_offsets(lengths)[:-1]
        # Coalesce adjacent requested frames into one read, up to the request size.
        is_requested = np.array(
            [
                requested_ids is None or document_id in requested_ids
                for document_id in doc_ids
            ]
        )
        for start, end in find_equal_runs(
            np.where(is_requested, offsets * id_bytes // _REQUEST_BYTES, -1)
        ):
            if is_requested[start]:
                token_ids = [
                    np.frombuffer(frame, f"<u{id_bytes}").astype("<u4").tobytes()
                    for frame in reader.read(start, end)
                ]
                yield [
                    doc_ids[start:end],
                    base_offset + offsets[start:end],
                    lengths[start:end],
                    token_ids,
                ]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
