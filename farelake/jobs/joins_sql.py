"""DuckDB reference queries for the join jobs."""

from farelake.trips.sql import SKEW_KEY, TRIP_COLUMNS, TRIPS

JOIN_VENDOR_NAMES = f"SELECT {TRIP_COLUMNS}, VendorName AS vendorname FROM {TRIPS} JOIN taxi_vendors USING (vendorid)"

SHUFFLE_JOIN_VENDOR_NAMES = JOIN_VENDOR_NAMES

TRIPS_PER_VENDOR_NAME = (
    f"SELECT vendorname, count(*) AS trip_count FROM ({JOIN_VENDOR_NAMES}) GROUP BY ALL"
)

SKEWED_LABEL_JOIN = f"""
SELECT skew_key, {TRIP_COLUMNS}, vendor_name
FROM {TRIPS}
JOIN (VALUES ('BIG_DATA', 'This is the skewed record'), ('1', 'Normal Vendor')) key_labels(skew_key, vendor_name)
    ON skew_key = {SKEW_KEY}
"""

JOIN_PICKUP_ZONES = f"""
SELECT {TRIP_COLUMNS}, zone_name, district, LocationID IS NOT NULL AS zone_found
FROM {TRIPS} LEFT JOIN taxi_zones ON pulocationid = LocationID
"""

JOIN_ROUTE_TARIFFS = f"""
SELECT {TRIP_COLUMNS}, tariff_id, list_fare FROM {TRIPS} JOIN route_tariffs USING (pulocationid, dolocationid)
"""

TRIPS_WITHOUT_TARIFF = f"SELECT {TRIP_COLUMNS} FROM {TRIPS} ANTI JOIN route_tariffs USING (pulocationid, dolocationid)"

JOIN_SIZE_FORECAST = f"""
WITH matched AS (
    SELECT pulocationid, dolocationid, (
        SELECT count(*) FROM route_tariffs r WHERE r.PULocationID = t.pulocationid AND r.DOLocationID = t.dolocationid
    ) AS matches
    FROM {TRIPS} t
)
SELECT pulocationid, count(*) AS trip_count, count(*) FILTER (matches > 0) AS matched_trips,
    sum(matches)::BIGINT AS output_rows, max(route_rows)::BIGINT AS largest_route_rows
FROM (SELECT *, sum(matches) OVER (PARTITION BY pulocationid, dolocationid) AS route_rows FROM matched)
GROUP BY ALL
"""

UNMATCHED_KEY_AUDIT = f"""
SELECT lookup, key_value, count(*) AS trip_count, sum(fare_amount) AS fare_total
FROM (
    SELECT 'vendor' AS lookup, vendorid AS key_value, fare_amount FROM {TRIPS} ANTI JOIN taxi_vendors USING (vendorid)
    UNION ALL
    SELECT 'pickup_zone', pulocationid, fare_amount FROM {TRIPS} ANTI JOIN taxi_zones ON pulocationid = LocationID
    UNION ALL
    SELECT 'dropoff_zone', dolocationid, fare_amount FROM {TRIPS} ANTI JOIN taxi_zones ON dolocationid = LocationID
)
GROUP BY ALL
"""
