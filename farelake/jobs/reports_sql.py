"""DuckDB reference queries for the expected results of the report jobs."""

from farelake.trips.sql import DURATION, TRIP_COLUMNS, TRIPS, build_reports_sql

FARE_BY_PAYMENT_TYPE = "SELECT payment_type, sum(fare_amount) AS fare_total FROM trips WHERE VendorID = 2 GROUP BY ALL"

DISTANCE_BY_RATE_CODE = f"""
SELECT ratecodeid, avg(trip_distance) AS mean_distance FROM {TRIPS} WHERE vendorid = 2 GROUP BY ALL
"""

SHARED_BASE_REPORTS = f"SELECT report, code, value FROM {build_reports_sql('(FROM trips WHERE VendorID = 2)')}"

VENDOR_MONTH_REPORTS = "SELECT * FROM " + build_reports_sql(
    TRIPS,
    by="vendorid, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,",
)

DISTRICT_FLOW_REPORT = f"""
SELECT VendorName AS vendorname, pickup.district AS pickup_district, dropoff.district AS dropoff_district,
    count(*) AS trip_count, sum(fare_amount) AS fare_total, avg(trip_distance) AS mean_distance,
    avg({DURATION}) AS mean_duration
FROM trips
JOIN taxi_vendors USING (VendorID)
LEFT JOIN taxi_zones pickup ON PULocationID = pickup.LocationID
LEFT JOIN taxi_zones dropoff ON DOLocationID = dropoff.LocationID
GROUP BY ALL
"""

ZONE_DURATION_REPORT = f"""
SELECT pulocationid, trip_count, destinations,
    durations[(len(durations) + 1) // 2] AS median_seconds, durations[(19 * len(durations) + 19) // 20] AS p95_seconds
FROM (
    SELECT pulocationid, count(*) AS trip_count, count(DISTINCT dolocationid) AS destinations,
        list(duration ORDER BY duration) FILTER (duration IS NOT NULL) AS durations
    FROM (SELECT *, {DURATION} AS duration FROM {TRIPS}) GROUP BY ALL
)
"""

TRIP_DURATIONS = f"""
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, {DURATION} AS trip_duration FROM {TRIPS}
"""

SORT_TRIPS_BY_TOTAL = f"""
SELECT rank() OVER (ORDER BY total_amount DESC NULLS LAST) AS total_rank, {TRIP_COLUMNS} FROM {TRIPS}
"""
