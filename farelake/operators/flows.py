"""PageRank over the directed graph defined by a table's source and target columns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, when, xxhash64

from farelake.operators.caching import shared
from farelake.operators.frequencies import count_by_key
from farelake.operators.salting import apply_salt_plan, build_salt_plan, drop_null_keys
from farelake.plans.sizing import (
    fits_broadcast,
    get_shuffle_partitions,
    get_shuffle_parallelism,
)
from farelake.sources.workspace import materialize, materialize_with_aggregate

# Each partition costs one task and one file per iteration, so use few partitions for small graphs.
MIN_EDGES_PER_PARTITION = 100_000


def compute_pagerank(
    df: DataFrame,
    source_col: str,
    target_col: str,
    iterations: int = 10,
    damping: float = 0.85,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``. Scores sum to 1.

    Each iteration distributes a node's score over its outgoing edges, weighted by row count, or uniformly
    over all nodes if it has no outgoing edges. Rows with a null source or target are ignored.

    Rows are aggregated into edges once, then partitioned and cached. If the scores are small enough to
    broadcast, edges are partitioned by target and iterations need no shuffle. Otherwise they are
    partitioned by source, with high-degree nodes salted, and only scores and their partial sums
    are shuffled. Every iteration is checkpointed. See ``lookup_join`` for ``broadcast_bytes``.
    """
    raw_edges = drop_null_keys(df, [source_col, target_col]).select(
        col(source_col).alias("node"), col(target_col).alias("target")
    )
    with shared(count_by_key(raw_edges, ["node", "target"])) as counts:
        out_weights = counts.select("node", "row_count").union(
            counts.select("target", lit(0))
        )
        nodes, node_count = materialize_with_aggregate(
            out_weights.groupBy("node").agg(F.sum("row_count").alias("rows_out")),
            count("node"),
        )
        uniform_score = 1 / max(node_count, 1)
        scores = nodes.withColumn("score", lit(uniform_score))
        hubs = None if fits_broadcast(scores, broadcast_bytes) else _find_hubs(counts)
        num_partitions = min(
            get_shuffle_partitions(df.sparkSession),
            math.ceil(counts.count() / MIN_EDGES_PER_PARTITION) or 1,
        )
        # Zero-weight self-loops retain nodes that have no incoming edges.
        self_loops = nodes.select("node", col("node").alias("target"), lit(0))
        with shared(
            _partition_edges(counts.union(self_loops), hubs, num_partitions)
        ) as edges:
            for _ in range(iterations):
                inflows, total_inflow = materialize_with_aggregate(
                    _compute_inflows(edges, scores, hubs), F.sum("inflow")
                )
                # Uniformly redistribute the mass lost to damping and dangling nodes.
                residual_mass = 1 - damping * (total_inflow or 0)
                scores = inflows.withColumn(
                    "score", residual_mass * uniform_score + damping * col("inflow")
                )
    return scores.select("node", "score")


def _find_hubs(edges: DataFrame) -> DataFrame:
    """Return the nodes with too many edges for one task, along with their ``salts``."""
    return materialize(
        build_salt_plan(
            edges, ["node"], get_shuffle_parallelism(edges.sparkSession)
        ).select("node", "salts")
    )


def _partition_edges(
    edges: DataFrame, hubs: DataFrame | None, num_partitions: int
) -> DataFrame:
    """Partition the edges for ``_compute_inflows``. Without ``hubs``, in-degree is bounded by the broadcast row count."""
    if hubs is None:
        return edges.repartition(num_partitions, "target")
    salted = apply_salt_plan(edges, hubs, ["node"], "salt", split_by=xxhash64("target"))
    return salted.repartition(num_partitions, "node", "salt").sortWithinPartitions(
        "node", "salt"
    )


def _compute_inflows(
    edges: DataFrame, scores: DataFrame, hubs: DataFrame | None
) -> DataFrame:
    """Return each ``node`` with its ``rows_out`` and ``inflow``, the total score from its incoming edges."""
    if hubs is None:
        joined = edges.join(broadcast(scores), "node")
    else:
        joined = edges.join(
            apply_salt_plan(scores, hubs, ["node"], "salt").hint("merge"),
            ["node", "salt"],
        )
    contribution = col("score") * col("row_count") / greatest("rows_out", lit(1))
    target_rows_out = when(col("node") == col("target"), col("rows_out"))
    totals = joined.groupBy("target").agg(
        F.max(target_rows_out).alias("rows_out"), F.sum(contribution).alias("inflow")
    )
    return totals.withColumnRenamed("target", "node")
