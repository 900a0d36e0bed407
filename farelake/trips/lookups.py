"""Join trips to the zone and tariff lookup tables, which grow with trip volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.keys import position_hash
from farelake.operators.joins import lookup_join
from farelake.plans.sizing import broadcast_limit

# Spark compares its broadcast threshold with compressed file size, whereas lookups are sized as decoded rows.
DECOMPRESSION_RATIO = 8
MAX_LOOKUP_BROADCAST_BYTES = 1 << 30


def get_lookup_broadcast_threshold(spark: SparkSession) -> int:
    """Return the lookup broadcast threshold in decoded bytes (80 MiB by default; disabled if broadcasting is off)."""
    return min(DECOMPRESSION_RATIO * broadcast_limit(spark), MAX_LOOKUP_BROADCAST_BYTES)


def enrich_trips(
    trips: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join a trips scan to a lookup table: broadcast it if within the threshold, else shuffle with hot keys salted."""
    return lookup_join(
        trips,
        lookup,
        on,
        how,
        position_hash(),
        get_lookup_broadcast_threshold(trips.sparkSession),
    )
