"""DuckDB SQL fragments shared by the reference queries that define each job's expected output."""

_SHARED_COLUMNS = """
    tpep_dropoff_datetime, passenger_count::DOUBLE AS passenger_count, trip_distance,
    {rate_code} AS ratecodeid, store_and_fwd_flag,
    PULocationID::BIGINT AS pulocationid, DOLocationID::BIGINT AS dolocationid, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"""

TRIP_COLUMNS = """vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
    store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee"""

VENDOR_FROM_TEXT = """CASE WHEN regexp_full_match(trim(VendorID, ' '), '[+-]?[0-9]{1,18}')
    THEN trim(VendorID, ' ')::BIGINT END"""

PICKUP_FROM_TEXT = r"""CASE WHEN regexp_full_match(trim(tpep_pickup_datetime, ' '),
        '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
    THEN TRY_CAST(trim(tpep_pickup_datetime, ' ') AS TIMESTAMP) END"""

RATE_CODE_FROM_FLOAT = "TRY_CAST(trunc(RatecodeID) AS BIGINT)"

_CURRENT_COLUMNS = f"""VendorID::BIGINT AS vendorid, tpep_pickup_datetime,
    {_SHARED_COLUMNS.format(rate_code="RatecodeID")}, Airport_fee AS airport_fee, file_month"""

TRIPS = f"(SELECT {_CURRENT_COLUMNS} FROM trips)"

ALL_TRIPS = f"""(
    SELECT {_CURRENT_COLUMNS}, 'trips' AS source_table FROM trips
    UNION ALL
    SELECT VendorID, tpep_pickup_datetime, {_SHARED_COLUMNS.format(rate_code=RATE_CODE_FROM_FLOAT)},
        airport_fee, file_month, 'trips_wide' FROM trips_wide
    UNION ALL
    SELECT {VENDOR_FROM_TEXT}, {PICKUP_FROM_TEXT}, {_SHARED_COLUMNS.format(rate_code=RATE_CODE_FROM_FLOAT)},
        NULL, file_month, 'trips_legacy' FROM trips_legacy
)"""

LATEST_RESENT_TRIPS = f"""(
    SELECT {_CURRENT_COLUMNS}, revision FROM trips_resent
    QUALIFY revision = max(revision) OVER (PARTITION BY file_month)
)"""

PICKUP_SECOND = "(epoch_us(date_trunc('second', tpep_pickup_datetime)) // 1000000)"

DURATION = f"(epoch_us(date_trunc('second', tpep_dropoff_datetime)) // 1000000 - {PICKUP_SECOND})"

SKEW_KEY = "CASE WHEN vendorid = 2 THEN 'BIG_DATA' ELSE vendorid::VARCHAR END"


def build_reports_sql(trips: str, by: str = "") -> str:
    """Build the fare and distance report SQL over ``trips``; ``by`` lists extra grouping keys, each comma-terminated."""
    return f"""(
    SELECT {by} 'fare_by_payment' AS report, payment_type AS code, count(*) AS trip_count, sum(fare_amount) AS value
    FROM {trips} GROUP BY ALL
    UNION ALL
    SELECT {by} 'distance_by_rate', ratecodeid, count(*), avg(trip_distance) FROM {trips} GROUP BY ALL
)"""
