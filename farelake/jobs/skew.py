"""Detect hot keys, and plan and validate the salting that spreads them across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farelake.functions.keys import position_hash, salted_key
from farelake.operators.frequencies import (
    find_top_keys,
    find_top_keys_high_cardinality,
    find_top_keys_by_period,
    key_shares,
)
from farelake.operators.salting import (
    DEFAULT_SALTS,
    add_salt,
    expand_salts,
    count_rows_per_partition,
    build_salt_plan,
)
from farelake.sources.landing import MONTH_COLUMN
from farelake.trips.columns import rename_to_trip_count, trip_count
from farelake.trips.schema import ROUTE
from farelake.trips.tables import read_lookup, read_trips
from farelake.trips.vendors import with_skew_key

CLUSTER_TASKS = 2000


def hot_vendor_keys(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List the most frequent vendors to detect skew before a join or aggregation.

    Counts are exact and null is treated as a key. Ties in ``key_rank`` are broken by ascending id, nulls last.
    """
    return rename_to_trip_count(
        find_top_keys(read_trips(spark, data_dir), ["vendorid"], top)
    ).drop("share")


def hot_routes(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List the most frequent routes with their exact counts and shares of all trips.

    A null zone is treated as a regular value. Ties are broken by pickup zone, then drop-off zone, both
    ascending.
    """
    return rename_to_trip_count(
        find_top_keys_high_cardinality(read_trips(spark, data_dir), ROUTE, top)
    )


def hot_zones_by_month(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List the top pickup zones in each monthly file, flagging those absent from the previous month's list.

    If few zones are flagged ``is_new``, the same salt plan can be reused across loads. ``share`` is relative
    to the file's trip count.
    """
    trips = read_trips(spark, data_dir, with_month=True)
    return rename_to_trip_count(
        find_top_keys_by_period(trips, MONTH_COLUMN, ["pulocationid"], top)
    )


def skew_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the distribution of trips over the string key that identifies the hot vendor.

    Returns one row per ``skew_key``, including null, with its trip count and ``share`` of all trips.
    """
    # The vendor-to-key mapping is one-to-one, so it can be applied after the aggregation.
    counts = with_skew_key(key_shares(read_trips(spark, data_dir), ["vendorid"]))
    return rename_to_trip_count(counts).drop("vendorid")


def salt_trip_keys(
    spark: SparkSession, data_dir: str, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Count trips per salted key to show that salting distributes the hot key evenly.

    Returns one row per ``skew_key`` and ``salt_val`` that has trips. ``salted_key`` concatenates the two.
    """
    salted = add_salt(read_trips(spark, data_dir), "salt_val", salts, position_hash())
    counts = with_skew_key(salted.groupBy("vendorid", "salt_val").agg(trip_count()))
    key = salted_key(col("skew_key"), col("salt_val"))
    return counts.select("skew_key", "salt_val", key.alias("salted_key"), "trip_count")


def expand_zone_salts(
    spark: SparkSession, data_dir: str, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Replicate each zone once per salt so that it can be joined to salted trips.

    ``salted_key`` concatenates the zone id and ``salt_val``, for example ``7-0``.
    """
    zones = expand_salts(read_lookup(spark, data_dir, "taxi_zones"), "salt_val", salts)
    key = salted_key(col("locationid"), col("salt_val"))
    return zones.select(
        "locationid", "salt_val", key.alias("salted_key"), "zone_name", "district"
    )


def zone_salt_plan(
    spark: SparkSession, data_dir: str, tasks: int = CLUSTER_TASKS
) -> DataFrame:
    """Determine which pickup zones need salting and with how many salts, so that only their rows are replicated.

    A zone needs salting if its trip count exceeds the per-task load of an even split across ``tasks`` tasks.
    ``salts`` is the smallest number that brings ``rows_per_salt`` down to that load. Trips with a null zone
    are excluded.
    """
    return rename_to_trip_count(
        build_salt_plan(read_trips(spark, data_dir), ["pulocationid"], tasks)
    )


def shuffle_balance_forecast(
    spark: SparkSession,
    data_dir: str,
    salts: int = DEFAULT_SALTS,
    tasks: int = CLUSTER_TASKS,
) -> DataFrame:
    """Predict how a shuffle on the skewed key would load ``tasks`` tasks, unsalted and salted, without running it.

    Returns one row per ``form``: the non-empty task count (``busy_tasks``) and the largest task's rows and share.
    """
    salted = add_salt(
        with_skew_key(read_trips(spark, data_dir)), "salt_val", salts, position_hash()
    )
    loads = count_rows_per_partition(
        salted, {"unsalted": ["skew_key"], "salted": ["skew_key", "salt_val"]}, tasks
    )
    return loads.groupBy("form").agg(
        count("*").alias("busy_tasks"),
        F.max("row_count").alias("largest_task_rows"),
        (F.max("row_count") / F.sum("row_count")).alias("largest_task_share"),
    )
