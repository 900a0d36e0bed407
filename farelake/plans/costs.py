"""Profile a query by running it and collecting the metrics of its executed plan."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from farelake.operators.checksums import merge_checksums, compute_task_checksums
from farelake.operators.frequencies import count_by_key

# Maps Spark plan metric names to QueryCost fields.
_METRICS = {
    "numFiles": "files_read",
    "filesSize": "bytes_opened",
    "shuffleBytesWritten": "shuffle_bytes",
    "spillSize": "spill_bytes",
}


class QueryCost(NamedTuple):
    """Execution metrics and a result summary for one query run.

    ``strategy`` lists the joins and cache scans in the executed plan. ``bytes_opened`` is the total size of the
    files opened, regardless of column pruning. ``tasks`` and ``largest_task_rows`` describe the non-empty tasks
    of the main processing stage. ``checksum`` is an order-independent checksum of the result.
    """

    strategy: str
    seconds: float
    files_read: int
    bytes_opened: int
    shuffle_bytes: int
    spill_bytes: int
    tasks: int
    largest_task_rows: int
    result_rows: int
    checksum: int

    def same_result(self, other: QueryCost) -> bool:
        """Return whether two runs produced the same rows, based on row count and checksum."""
        return (self.result_rows, self.checksum) == (other.result_rows, other.checksum)


COST_SCHEMA = ", ".join(
    [
        "strategy string",
        "seconds double",
        *(f"{name} bigint" for name in QueryCost._fields[2:]),
    ]
)


class QueryProfiler:
    """Profiles queries sequentially. The cost of populating a cache is attributed to the first query that reads it."""

    def __init__(self) -> None:
        self._charged: dict[int, int] = {}

    def measure(self, df: DataFrame, work: DataFrame | None = None) -> QueryCost:
        """Fully evaluate ``df`` and return its cost. Profiling itself shuffles one small row per task.

        Task statistics describe the last stage by default. An aggregation does its work earlier, so pass its input
        as ``work``; its tasks are counted in a separate pass that is excluded from the timing and plan metrics.
        """
        task_aggs = count("*").alias("tasks"), F.max("row_count").alias(
            "largest_task_rows"
        )
        result_aggs = F.sum("row_count").alias("result_rows"), merge_checksums(
            col("checksum")
        )
        summary_df = compute_task_checksums(df).agg(*task_aggs, *result_aggs)
        start_time = time.perf_counter()
        (summary_row,) = summary_df.collect()
        seconds = time.perf_counter() - start_time
        nodes = list(_walk_plan(summary_df._jdf.queryExecution().executedPlan()))
        metrics = summary_row.asDict() | self._new_charges(nodes)
        if work is not None:
            rows_per_task = count_by_key(
                work.select(spark_partition_id().alias("task")), ["task"]
            )
            metrics |= rows_per_task.agg(*task_aggs).first().asDict()
        return QueryCost(
            _describe_strategy(nodes),
            seconds,
            **{name: value or 0 for name, value in metrics.items()},
        )

    def _new_charges(self, nodes: Iterable[JavaObject]) -> dict[str, int]:
        deltas = dict.fromkeys(_METRICS.values(), 0)
        for node in nodes:
            metrics = node.metrics()
            for key, name in _METRICS.items():
                if metrics.contains(key):
                    metric = metrics.apply(key)
                    deltas[name] += metric.value() - self._charged.get(metric.id(), 0)
                    self._charged[metric.id()] = metric.value()
        return deltas


def _describe_strategy(nodes: Iterable[JavaObject]) -> str:
    names = {node.nodeName() for node in nodes}
    return (
        ", ".join(
            sorted(
                name for name in names if "Join" in name or name == "InMemoryTableScan"
            )
        )
        or "FileScan"
    )


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    """Traverse a physical plan, including the subplans nested in adaptive execution and cache scan leaf nodes."""
    yield node
    class_name = node.getClass().getSimpleName()
    if class_name == "AdaptiveSparkPlanExec":
        yield from _walk_plan(node.executedPlan())
    elif class_name.endswith("QueryStageExec"):
        yield from _walk_plan(node.plan())
    elif class_name == "InMemoryTableScanExec":
        yield from _walk_plan(node.relation().cachedPlan())
    else:
        children = node.children()
        for i in range(children.size()):
            yield from _walk_plan(children.apply(i))
