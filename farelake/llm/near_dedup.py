"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Buckets are neither capped nor expanded into all pairs:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each member of an LSH bucket is compared with the bucket's first member, the pivot. This resolves buckets of size
   two and buckets whose members end up in one connected component, as a cluster of near-duplicates does.
3. Members of the remaining buckets are matched on their rarest shingles, which has no false negatives (the prefix
   and positional filters of Xiao et al., 2008). Documents that only share a passage are pruned without a comparison,
   and a bitmap filter rejects most other pairs before any text is fetched.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    min_by,
    row_number,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from farelake.llm.batches import to_list_array, map_slices
from farelake.llm.components import connected_components
from farelake.llm.documents import doc_id, document_key, text_hash, whole_text
from farelake.llm.hot_groups import salted_lookup_join, join_group_aggregates
from farelake.llm.sketching import (
    band_keys,
    parity_bitmaps,
    shingle_hashes,
    shingle_set,
    similarity_sketches,
)
from farelake.sources.workspace import materialize

_FIRST_PIVOTS, _PIVOT_GROWTH = 32, 32
_BITMAP_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. A pair with similarity s shares no bucket with probability of about
    ``(1 - s ** band_rows) ** bands``: with the defaults, 5e-6 at 0.75 and 5e-8 at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"counts must be positive and percent at most 100, got {self}"
            )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    A text shorter than one shingle counts as a single shingle. A text that is null or has no words has no shingles
    and matches nothing. The similarity threshold is inclusive. Duplicate rows get the same result, and if different
    texts share an id, all their matches apply to that id. A row without an id is identified by its ``document_key``.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    sketches = materialize(_compute_sketches(docs, similarity))
    aggs = [F.min("key").alias("first"), F.max("key").alias("last")]
    has_duplicates = col("first") < col("last")
    grouped = join_group_aggregates(
        sketches.drop("buckets"), "fingerprint", ["key"], aggs, has_duplicates, "left"
    )
    rows = materialize(
        grouped.select(
            "doc_id", "text_hash", "key", "size", coalesce("first", "key").alias("node")
        )
    )

    nodes = sketches.groupBy("fingerprint", "size", "buckets").agg(
        F.min("key").alias("node")
    )
    members = materialize(_find_shared_buckets(nodes))
    all_texts = docs.select(document_key().alias("node"), whole_text())
    texts = materialize(
        all_texts.join(members.select("node"), "node", "left_semi").distinct()
    )
    roots = connected_components(
        _verified(
            materialize(_build_pivot_pairs(members, similarity)), texts, similarity
        )
    )
    unresolved_texts = materialize(
        texts.join(_find_unresolved_nodes(members, roots), "node", "left_semi")
    )
    roots = _link_by_rare_shingles(unresolved_texts, roots, similarity)

    component_id = coalesce("root", "node")
    return salted_lookup_join(rows, "node", ["key"], roots, "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("key")).alias("kept"),
        "text_hash",
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the ``size``, ``fingerprint`` and LSH ``buckets`` of each row's shingle set.

    Empty sets get a per-key fingerprint and no buckets, so they never match another id.
    """

    def sketch_batch(batch: pa.RecordBatch) -> list:
        hashes, bounds = shingle_hashes(batch["text"], similarity.shingle_words)
        keys = band_keys(
            similarity_sketches(
                hashes, bounds, similarity.bands * similarity.band_rows
            ),
            similarity.bands,
        )
        digests = [
            xxhash.xxh3_128_digest(doc_hashes.tobytes())
            for doc_hashes in np.split(hashes, bounds[1:-1])
        ]
        return [
            batch["doc_id"],
            batch["text_hash"],
            batch["key"],
            np.diff(bounds),
            digests,
            _matrix_to_list_array(keys),
        ]

    schema = "doc_id bigint, text_hash bigint, key bigint, size bigint, fingerprint binary, buckets array<bigint>"
    has_words = col("size") > 0
    return map_slices(
        docs.select(doc_id(), text_hash(), document_key(), whole_text()),
        sketch_batch,
        schema,
    ).withColumns(
        {
            "fingerprint": when(has_words, col("fingerprint")).otherwise(
                unhex(F.hex("key"))
            ),
            "buckets": when(has_words, col("buckets")),
        }
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, each with the bucket's smallest node id as ``pivot``."""
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    aggs = [
        F.min("node").alias("pivot"),
        min_by("size", "node").alias("pivot_size"),
        count("*").alias("members"),
    ]
    return join_group_aggregates(members, "bucket", ["node"], aggs, col("members") > 1)


def _build_pivot_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each bucket member with its pivots, dropping pairs whose set sizes rule out a match."""
    is_similar_size = 100 * least(
        "size", "pivot_size"
    ) >= similarity.percent * greatest("size", "pivot_size")
    return (
        members.filter((col("node") != col("pivot")) & is_similar_size)
        .select("node", "pivot")
        .distinct()
    )


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return nodes that share a bucket with a node they have been neither compared with nor connected to."""
    non_pivots = _with_roots(
        members.filter("members > 2 AND node != pivot").select("node", "bucket"), roots
    )
    return _filter_multi_component_groups(non_pivots, "bucket").select("node")


def _link_by_rare_shingles(
    texts: DataFrame, roots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find all matches among the materialized ``texts`` and merge them into the components in ``roots``.

    Each iteration compares the nodes in a shingle's posting list with a few pivots, then removes those pivots from
    the list. Pivots are sampled from outside the list's largest component, so an already merged cluster adds no
    further cost. The pivot count grows geometrically until no nodes remain outside that component.
    """
    postings = _select_prefix_shingles(texts, similarity)
    bitmaps = _compute_bitmaps(texts, similarity)
    num_pivots = _FIRST_PIVOTS
    while True:
        active_postings, num_active = _materialize_and_count(
            _prune_postings(postings, roots)
        )
        if not num_active:
            return roots
        marked = materialize(
            _mark_pivots(active_postings, num_pivots).join(bitmaps, ["node", "size"])
        )
        pairs, num_pairs = _materialize_and_count(
            _find_candidate_pairs(marked, similarity)
        )
        if num_pairs:
            edges, num_edges = _materialize_and_count(
                _verified(pairs, texts, similarity)
            )
            roots = connected_components(roots.union(edges)) if num_edges else roots
        if not marked.filter("is_outsider AND NOT is_pivot").count():
            return roots
        postings = marked.filter("NOT is_pivot").select(*postings.columns)
        num_pivots = num_pivots * _PIVOT_GROWTH


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply the prefix filter: keep the shingles that could be the rarest one a node shares with a near-duplicate.

    If a shingle is the rarest shared one, the overlap is at most the number of the node's shingles that are at least
    as frequent. ``reach`` is the largest candidate set size for which that overlap still meets the threshold.
    """

    def explode_shingles(batch: pa.RecordBatch) -> list[np.ndarray]:
        hashes, bounds = shingle_hashes(batch["text"], similarity.shingle_words)
        sizes = np.diff(bounds)
        return [
            np.repeat(batch["node"].to_numpy(), sizes),
            np.repeat(sizes, sizes),
            hashes.view(np.int64),
        ]

    shingles = map_slices(
        texts, explode_shingles, "node bigint, size bigint, shingle bigint"
    )
    shared = join_group_aggregates(
        shingles, "shingle", ["node"], [count("*").alias("holders")], col("holders") > 1
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    max_match_size = floor(
        max_overlap * (100 + similarity.percent) / similarity.percent
    ) - col("size")
    postings = shared.select("shingle", "node", "size", max_match_size.alias("reach"))
    return materialize(
        postings.filter(100 * col("reach") >= similarity.percent * col("size"))
    )


def _prune_postings(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep postings for shingles that span multiple components, dropping those whose size bounds allow no match."""
    size_bounds = [
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    ]
    multi_component = _filter_multi_component_groups(
        _with_roots(postings, roots), "shingle", *size_bounds
    )
    return multi_component.filter("least_size <= reach AND size <= most_reach").select(
        *postings.columns, "root"
    )


def _mark_pivots(postings: DataFrame, num_pivots: int) -> DataFrame:
    """Flag the pivots in each shingle's posting list.

    These are the node with the most slack (``reach - size``) and about ``num_pivots`` nodes sampled by hash from
    outside the largest component.
    """
    max_slack = F.max(
        struct((col("reach") - col("size")).alias("slack"), "node")
    ).alias("furthest")
    components = postings.groupBy("shingle", "root").agg(
        count("*").alias("members"), max_slack
    )
    shingle_stats = components.groupBy("shingle").agg(
        F.max(struct("members", "root"))["root"].alias("largest"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max("furthest")["node"].alias("furthest"),
    )
    is_outside_largest = col("root") != col("largest")
    is_sampled = (
        shiftrightunsigned(xxhash64("node"), 32) / 2**32 * col("outsiders") < num_pivots
    )
    is_pivot = (is_outside_largest & is_sampled) | (col("node") == col("furthest"))
    with_stats = salted_lookup_join(
        postings, "shingle", ["node"], shingle_stats.filter("outsiders > 0")
    )
    return with_stats.select(
        *postings.columns,
        is_outside_largest.alias("is_outsider"),
        is_pivot.alias("is_pivot"),
    )


def _compute_bitmaps(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def build_bitmaps(batch: pa.RecordBatch) -> list:
        hashes, bounds = shingle_hashes(batch["text"], similarity.shingle_words)
        return [
            batch["node"],
            np.diff(bounds),
            _matrix_to_list_array(parity_bitmaps(hashes, bounds, _BITMAP_WORDS)),
        ]

    return map_slices(
        texts, build_bitmaps, "node bigint, size bigint, bitmap array<bigint>"
    )


def _find_candidate_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each shingle's nodes with its pivots in other components, applying the positional and bitmap filters."""
    pivot_struct = struct("node", "size", "reach", "root", "bitmap").alias("other")
    pairs = salted_lookup_join(
        postings,
        "shingle",
        ["node"],
        postings.filter("is_pivot").select("shingle", pivot_struct),
    )
    word_indices = range(_BITMAP_WORDS)
    hamming_dist = sum(
        bit_count(col("bitmap")[i].bitwiseXOR(col("other.bitmap")[i]))
        for i in word_indices
    )
    candidates = pairs.filter(
        "root != other.root AND size <= other.reach AND other.size <= reach"
    ).filter(
        (100 + similarity.percent) * hamming_dist
        <= (100 - similarity.percent) * (col("size") + col("other.size"))
    )
    node_cols = ("node", "other.node")
    return candidates.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("pivot")
    ).distinct()


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold, comparing shingles rather than hashes."""

    def verify_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        get_shingles = lru_cache(maxsize=4)(
            partial(shingle_set, width=similarity.shingle_words)
        )
        match_mask = []
        for text_pair in zip(batch["own_text"], batch["pivot_text"]):
            left, right = (
                get_shingles(text.as_buffer().to_pybytes()) for text in text_pair
            )
            overlap = len(left & right)
            match_mask.append(
                overlap > 0
                and 100 * overlap
                >= similarity.percent * (len(left) + len(right) - overlap)
            )
        return batch.select(["node", "pivot"]).filter(match_mask).columns

    # Renaming the text columns in both joins gives them the same plan, so Spark shuffles once and reuses the exchange.
    with_pivot_text = salted_lookup_join(
        pairs, "pivot", ["node"], texts.toDF("pivot", "pivot_text")
    )
    with_both_texts = with_pivot_text.join(
        texts.toDF("own", "own_text"), col("node") == col("own")
    )
    return map_slices(
        with_both_texts, verify_batch, "node bigint, pivot bigint", sized_by="own_text"
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _filter_multi_component_groups(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    spans_components = (F.min("root") != F.max("root")).alias("mixed")
    return join_group_aggregates(
        df, key, ["node"], [spans_components, *aggs], col("mixed")
    )


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    materialized = materialize(df)
    return materialized, materialized.count()
