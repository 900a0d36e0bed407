"""Jobs that fit and apply models on trip data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    stack,
    when,
)

from farelake.functions.arithmetic import magnitude_band
from farelake.operators.flows import compute_pagerank
from farelake.operators.learning import MajorityClassifier, fit_linear_regression
from farelake.plans.sizing import SMALL_TABLE_BYTES
from farelake.sources.landing import MONTH_COLUMN
from farelake.sources.workspace import materialize
from farelake.trips.columns import with_duration
from farelake.trips.lookups import get_lookup_broadcast_threshold
from farelake.trips.schema import PICKUP, ROUTE
from farelake.trips.tables import read_trips

# Trips outside these bounds are treated as meter errors.
MAX_FARE = 500.0
MAX_MILES = 100.0
MIN_SECONDS, MAX_SECONDS = 60, 10_800

MIN_TRIPS_PER_FIT = 30
LAST_TRAINING_MONTH = 10

_ANY_HOUR = -1


def zone_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute the PageRank of each zone, weighting routes by trip count.

    Returns one row per pickup or drop-off zone, using only trips where both zones are non-null.
    The scores sum to 1.
    """
    scores = compute_pagerank(
        read_trips(spark, data_dir),
        *ROUTE,
        iterations,
        broadcast_bytes=get_lookup_broadcast_threshold(spark),
    )
    return scores.withColumnRenamed("node", "locationid")


def fare_model_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, per-mile rate and per-minute rate for each rate code by least squares.

    Returns one row per rate code with at least ``MIN_TRIPS_PER_FIT`` plausible trips, including the
    model's ``rmse``. The coefficients are null when distance and duration are collinear.
    """
    fare = col("fare_amount")
    trips = _filter_plausible_trips(read_trips(spark, data_dir)).filter(
        (fare > 0) & (fare <= MAX_FARE)
    )
    models = fit_linear_regression(
        trips, ["ratecodeid"], fare, col("trip_distance"), col("trip_duration") / 60
    )
    return models.filter(col("row_count") >= MIN_TRIPS_PER_FIT).select(
        "ratecodeid",
        col("row_count").alias("trip_count"),
        col("intercept").alias("base_fare"),
        col("first_slope").alias("per_mile"),
        col("second_slope").alias("per_minute"),
        "rmse",
    )


def predict_trip_duration(
    spark: SparkSession, data_dir: str, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Train on files through ``last_training_month`` and predict durations for plausible trips in later files.

    Speeds are higher on long trips and lower at rush hour, so log duration is modeled as a quadratic
    in log distance for each pickup hour. Null hours and hours with too few trips fall back to the global
    model fitted on all hours. ``predicted_seconds`` is null only if there is no training data.
    """
    trips = _filter_plausible_trips(read_trips(spark, data_dir, with_month=True))
    is_training = col(MONTH_COLUMN) <= last_training_month
    log_miles = log("trip_distance")
    training_df = trips.filter(is_training).withColumn(
        "hour", stack(lit(2), hour(PICKUP), lit(_ANY_HOUR))
    )
    # At most 26 models: one per hour, one for the null hour and one global model.
    models = materialize(
        fit_linear_regression(
            training_df,
            ["hour"],
            log("trip_duration"),
            log_miles,
            log_miles * log_miles,
        )
    )
    model_coeffs = _coefficients_or_mean().alias("curve")
    is_reliable = (col("row_count") >= MIN_TRIPS_PER_FIT) & col("intercept").isNotNull()
    global_coeffs = (
        models.filter(col("hour") == _ANY_HOUR).select(model_coeffs).scalar()
    )

    coeffs = coalesce("curve", global_coeffs)
    seconds = exp(coeffs[0] + coeffs[1] * log_miles + coeffs[2] * log_miles * log_miles)
    clamped_seconds = when(
        coeffs.isNotNull(), least(greatest(seconds, lit(MIN_SECONDS)), lit(MAX_SECONDS))
    )
    return (
        trips.filter(~is_training)
        .withColumn("hour", hour(PICKUP))
        .join(
            broadcast(models.filter(is_reliable).select("hour", model_coeffs)),
            "hour",
            "left",
        )
        .select(
            PICKUP,
            *ROUTE,
            "trip_distance",
            "trip_duration",
            clamped_seconds.alias("predicted_seconds"),
        )
    )


def predict_rate_code(
    spark: SparkSession, data_dir: str, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Predict rate codes for trips missing one and, as a holdout set, for all trips in later files.

    ``predicted_code`` is always a code seen in the training data, or null if that data is empty.

    The features identify flat and negotiated rates from the fare-distance relationship and the fees charged.
    """
    trips = read_trips(spark, data_dir, with_month=True)
    is_training = col("ratecodeid").isNotNull() & (
        col(MONTH_COLUMN) <= last_training_month
    )
    features = [
        col("mta_tax") == 0,
        magnitude_band(col("fare_amount"), 4, MAX_FARE),
        magnitude_band(col("trip_distance"), 4, MAX_MILES),
        col("airport_fee") == 0,
    ]
    model = MajorityClassifier.fit(trips.filter(is_training), "ratecodeid", features)
    return model.predict(
        trips.filter(~is_training), "predicted_code", SMALL_TABLE_BYTES
    ).select(
        MONTH_COLUMN,
        PICKUP,
        *ROUTE,
        "trip_distance",
        "fare_amount",
        "ratecodeid",
        "predicted_code",
    )


def _filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration`` and keep trips whose distance and duration are within bounds."""
    miles = col("trip_distance")
    seconds = col("trip_duration")
    return with_duration(trips).filter(
        (miles > 0) & (miles <= MAX_MILES) & seconds.between(MIN_SECONDS, MAX_SECONDS)
    )


def _coefficients_or_mean() -> Column:
    """Return the three regression coefficients, or the mean with zero slopes if the fit is degenerate."""
    coeffs = array("intercept", "first_slope", "second_slope")
    return when(col("intercept").isNotNull(), coeffs).otherwise(
        array("mean_outcome", lit(0.0), lit(0.0))
    )
