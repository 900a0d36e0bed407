"""Distributed connected components for graphs too large for a single machine.

Each iteration contracts size-bounded blocks of edges to stars within each task, then merges stars across blocks with
the large-star and small-star steps of Kiveris et al. (2014). The iteration count is logarithmic in the graph size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, stack, when

from farelake.llm.hot_groups import join_group_aggregates
from farelake.sources.workspace import materialize

EDGES_PER_BLOCK = 1 << 19


def connected_components(
    edges: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots have no row of their own.

    ``edges`` must have two non-null bigint columns. Edge direction, duplicates and self-loops are ignored.
    """
    edges = edges.toDF("node", "root")
    while True:
        edges = materialize(edges)
        blocks = edges.coalesce(edges.count() // block_links + 1)
        stars = materialize(
            blocks.mapInArrow(
                lambda batches: _contract_edge_blocks(batches, block_links),
                "node long, root long",
            )
        )
        if _are_disjoint_stars(stars):
            return stars
        edges = _small_star(materialize(_large_star(stars)))


def _contract_edge_blocks(
    batches: Iterable[pa.RecordBatch], block_links: int
) -> Iterator[pa.RecordBatch]:
    block, edge_count = [], 0
    for batch in batches:
        block.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += len(batch)
        if edge_count >= block_links:
            yield _contract_to_stars(np.hstack(block))
            block, edge_count = [], 0
    if block:
        yield _contract_to_stars(np.hstack(block))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Attach each edge's larger root to its smaller one and compress paths until both endpoints share a root."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    nodes = (
        _symmetrize_edges(stars)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("root").alias("least"))
    )
    return not nodes.filter("links > 1 AND least < node").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = join_group_aggregates(
        _symmetrize_edges(edges), "node", ["root"], [F.min("root").alias("least")]
    )
    return (
        neighbours.filter("root > node")
        .select("root", least("node", "least"))
        .toDF("node", "root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = join_group_aggregates(
        edges, "node", ["root"], [F.min("root").alias("least")]
    )
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return neighbours.select(source_node, "least").toDF("node", "root").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("node", "root")
    )
