"""Join trips to vendors, labels, zones and tariffs while avoiding straggler tasks from skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from farelake.functions.keys import position_hash, salted_key
from farelake.operators.joins import (
    balanced_join,
    compute_join_cardinality,
    salted_join,
)
from farelake.operators.salting import DEFAULT_SALTS
from farelake.operators.schema import union_all
from farelake.trips.columns import fare_total, trip_count
from farelake.trips.lookups import enrich_trips
from farelake.trips.schema import ROUTE
from farelake.trips.tables import read_lookup, read_trips
from farelake.trips.vendors import (
    key_labels,
    with_key_label,
    with_skew_key,
    with_vendor_name,
)


def join_vendor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join vendor names to trips without shuffling the trips.

    The vendor lookup is broadcast after a size check. Trips with a null or unmatched vendor are dropped;
    ``unmatched_key_audit`` reports them.
    """
    return with_vendor_name(
        read_trips(spark, data_dir), read_lookup(spark, data_dir, "taxi_vendors")
    )


def shuffle_join_vendor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add vendor names using a shuffle join that splits skewed vendors across tasks.

    Returns the same rows as ``join_vendor_names``. This is the fallback plan for any lookup whose
    dimension is too large to broadcast, applied here to the most skewed join key.
    """
    vendors = read_lookup(spark, data_dir, "taxi_vendors")
    return balanced_join(
        read_trips(spark, data_dir), vendors, ["vendorid"], tag=position_hash()
    )


def trips_per_vendor_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per vendor name, pre-aggregating by id so that only the counts are joined.

    Ids that share a name are combined. Unmatched vendors and names without trips are omitted.
    """
    counts = read_trips(spark, data_dir).groupBy("vendorid").agg(trip_count())
    joined_df = counts.join(read_lookup(spark, data_dir, "taxi_vendors"), "vendorid")
    return joined_df.groupBy("vendorname").agg(F.sum("trip_count").alias("trip_count"))


def skewed_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the vendor as a skewed string key and join its label; trips are not shuffled, so skew is harmless.

    Returns ``skew_key``, the trip columns and the label as ``vendor_name``. Only the two large vendors have labels;
    all other trips are dropped.
    """
    return with_key_label(read_trips(spark, data_dir))


def salted_label_join(
    spark: SparkSession, data_dir: str, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Join trips to labels on key and salt to distribute the hot key across tasks.

    Returns the same rows as ``skewed_label_join``, plus ``salt_val`` and ``salted_key``. The salt is derived
    from the row's position in its file, so duplicate trips are spread out and salts are deterministic across
    task retries.

    Trips are always shuffled by key and salt, as would be required if the labels were too large to broadcast.
    """
    trips = with_skew_key(read_trips(spark, data_dir))
    joined_df = salted_join(
        trips,
        key_labels(spark),
        ["skew_key"],
        tag=position_hash(),
        salts=salts,
        keep_salt="salt_val",
    )
    key = salted_key(col("skew_key"), col("salt_val"))
    return joined_df.select(
        *trips.columns, "vendor_name", "salt_val", key.alias("salted_key")
    )


def join_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the pickup zone's name and district to every trip; ``zone_found`` is false for unmatched zones.

    Each trip is returned exactly once. The zone lookup is broadcast if it is small enough; otherwise trips
    are shuffled and hot zones are salted.
    """
    zones = read_lookup(spark, data_dir, "taxi_zones").select(
        col("locationid").alias("pulocationid"),
        "zone_name",
        "district",
        lit(True).alias("zone_found"),
    )
    return enrich_trips(
        read_trips(spark, data_dir), zones, ["pulocationid"], "left"
    ).fillna(False, ["zone_found"])


def join_route_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to every tariff for its route.

    A route is an ordered pair of zones. Returns one row per trip and tariff, with ``tariff_id`` and ``list_fare``;
    trips without a tariff are dropped. If the tariffs are too large to broadcast, falls back to a shuffle join
    with hot routes salted.
    """
    tariffs = read_lookup(spark, data_dir, "route_tariffs").select(
        *ROUTE, "tariff_id", "list_fare"
    )
    return enrich_trips(read_trips(spark, data_dir), tariffs, ROUTE, "inner")


def trips_without_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose route has no tariff, which ``join_route_tariffs`` drops.

    Trips with a null zone have no route and are always included. A tariff with a null fare still counts as a
    match.
    """
    tariffs = read_lookup(spark, data_dir, "route_tariffs")
    return enrich_trips(read_trips(spark, data_dir), tariffs, ROUTE, "left_anti")


def join_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact output cardinality of ``join_route_tariffs`` per pickup zone using only key counts.

    Returns one row per pickup zone: its trip count, the ``matched_trips`` that have a tariff, the ``output_rows``
    they would produce, and the maximum output rows for a single route.
    """
    route_counts = compute_join_cardinality(
        read_trips(spark, data_dir),
        read_lookup(spark, data_dir, "route_tariffs"),
        ROUTE,
    )
    return route_counts.groupBy("pulocationid").agg(
        F.sum("fact_rows").alias("trip_count"),
        F.sum(when(col("matches") > 0, col("fact_rows")).otherwise(0)).alias(
            "matched_trips"
        ),
        F.sum("output_rows").alias("output_rows"),
        F.max("output_rows").alias("largest_route_rows"),
    )


def unmatched_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per join key, the trips and fares that inner joins to vendors and zones would silently drop.

    Returns one row per ``lookup`` and null or unmatched ``key_value``. A trip is counted once for each lookup
    it fails to match.

    A single scan aggregates trips by each of the three keys, and only the aggregates are joined to the lookups.
    """
    vendors = read_lookup(spark, data_dir, "taxi_vendors").select(
        col("vendorid").alias("key_value")
    )
    zones = read_lookup(spark, data_dir, "taxi_zones").select(
        col("locationid").alias("key_value")
    )
    lookups = {
        "vendor": ("vendorid", vendors),
        "pickup_zone": ("pulocationid", zones),
        "dropoff_zone": ("dolocationid", zones),
    }
    totals = (
        read_trips(spark, data_dir)
        .unpivot(
            "fare_amount",
            [col(key).alias(name) for name, (key, _) in lookups.items()],
            "lookup",
            "key_value",
        )
        .groupBy("lookup", "key_value")
        .agg(trip_count(), fare_total())
    )
    lookup_keys = union_all(
        dimension.withColumn("lookup", lit(name))
        for name, (_, dimension) in lookups.items()
    )
    # Avoid an anti join: Spark would push it below the aggregation and look up every trip.
    joined_df = totals.join(
        lookup_keys.withColumn("listed", lit(True)), ["lookup", "key_value"], "left"
    )
    return joined_df.filter(col("listed").isNull()).drop("listed")
