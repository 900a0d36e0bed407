"""Load tables with schema drift, quarantining rows that fail type conversion so they can be repaired."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake.concurrency import map_concurrently
from farelake.operators.schema import (
    TargetSchema,
    first_conversion_error,
    harmonize,
    union_all,
)
from farelake.sources.datasets import write_dataset
from farelake.sources.landing import SOURCE_COLUMN

REJECTION_REASON_COLUMN = "rejection_reason"


@dataclass(frozen=True)
class LoadResult:
    """The datasets written by a load: the ``loaded`` rows, and the ``rejected`` rows keyed by source."""

    loaded: DataFrame
    rejected: Mapping[str, DataFrame]


def load_or_quarantine(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: TargetSchema,
    output_dir: str,
    passthrough_cols: Sequence[str] = (),
    reasons: Mapping[str, str] | None = None,
    mode: str = "error",
) -> LoadResult:
    """Write every row of ``tables`` exactly once, with its table name in ``source_table``.

    Valid rows go to ``output_dir/loaded`` in the target schema, plus ``passthrough_cols``. Rows that fail
    conversion go to ``output_dir/quarantine/NAME`` unchanged, plus a ``rejection_reason`` (see
    ``first_conversion_error``), so that they can be repaired and reloaded. ``mode`` is the Spark save mode.
    """
    valid_dfs, outputs = [], {}
    for name, table in tables.items():
        validated_df = table.withColumns(
            {
                SOURCE_COLUMN: lit(name),
                REJECTION_REASON_COLUMN: first_conversion_error(
                    table.schema, target, reasons
                ),
            }
        )
        valid_dfs.append(
            harmonize(
                validated_df.filter(col(REJECTION_REASON_COLUMN).isNull()),
                target,
                [SOURCE_COLUMN, *passthrough_cols],
            )
        )
        outputs[f"{output_dir}/quarantine/{name}"] = validated_df.filter(
            col(REJECTION_REASON_COLUMN).isNotNull()
        )
    outputs[f"{output_dir}/loaded"] = union_all(valid_dfs)
    written_dfs = map_concurrently(
        spark, lambda path: write_dataset(outputs[path], path, mode=mode), outputs
    )
    return LoadResult(loaded=written_dfs[-1], rejected=dict(zip(tables, written_dfs)))
