"""DuckDB reference queries for the streaming jobs' results once all files have been processed."""

from farelake.trips.sql import ALL_TRIPS, DURATION, TRIPS, build_reports_sql

STREAM_MONTHLY_INGEST = f"""
SELECT file_month, vendorid, count(*) AS trip_count, count(tpep_pickup_datetime) AS with_pickup,
    count(ratecodeid) AS with_rate_code, sum(fare_amount) AS fare_total
FROM {ALL_TRIPS} GROUP BY ALL
"""

STREAM_VENDOR_REPORTS = (
    f"SELECT * FROM {build_reports_sql('(FROM trips WHERE VendorID = 2)')}"
)

STREAM_ENRICH_TRIPS = f"""
SELECT vendorid, VendorName AS vendorname, tpep_pickup_datetime, pulocationid, district AS pickup_district,
    {DURATION} AS trip_duration, fare_amount
FROM {TRIPS} JOIN taxi_vendors USING (vendorid) LEFT JOIN taxi_zones ON pulocationid = LocationID
"""

STREAM_HOT_ZONE_ALERTS = f"""
SELECT pickup_date, pulocationid, count(*) AS trip_count,
    sum(count(*)) OVER (PARTITION BY pickup_date)::BIGINT AS day_trips
FROM (SELECT tpep_pickup_datetime::DATE AS pickup_date, pulocationid FROM {TRIPS})
WHERE pickup_date IS NOT NULL
GROUP BY pickup_date, pulocationid
QUALIFY trip_count >= 2 AND 20 * trip_count >= day_trips
"""
