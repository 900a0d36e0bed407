"""DuckDB reference queries for the expected results of the layout jobs."""

from farelake.trips.sql import PICKUP_SECOND, TRIP_COLUMNS, TRIPS, build_reports_sql

PARTITION_BY_VENDOR = f"""
SELECT vendorid, count(*) AS trip_count, sum(fare_amount) AS fare_total,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM {TRIPS} GROUP BY ALL
"""

PARTITION_BY_MONTH = """
SELECT year(tpep_pickup_datetime)::INTEGER AS pickup_year, month(tpep_pickup_datetime)::INTEGER AS pickup_month,
    count(*) AS trip_count, sum(fare_amount) AS fare_total
FROM trips GROUP BY ALL
"""

VERIFY_VENDOR_LAYOUT = f"""
SELECT vendorid, count(*) AS source_rows, count(*) AS copy_rows, true AS matches FROM {TRIPS} GROUP BY vendorid
"""

QUERY_STORED_LAYOUT = f"""
WITH vendors AS (SELECT vendorid AS item, count(*) AS trip_count, sum(fare_amount) AS value FROM {TRIPS} GROUP BY ALL)
SELECT 'vendor_scan' AS request, item, NULL::VARCHAR AS name, trip_count, value FROM vendors WHERE item = 1
UNION ALL
SELECT 'vendor_join', item, VendorName, trip_count, value FROM vendors JOIN taxi_vendors ON item = VendorID
UNION ALL
SELECT 'label_join', item, if(item = 1, 'Normal Vendor', 'This is the skewed record'), trip_count, value
FROM vendors WHERE item IN (1, 2)
UNION ALL
(SELECT 'hot_key', item, NULL, trip_count, NULL FROM vendors ORDER BY trip_count DESC, item NULLS LAST LIMIT 10)
UNION ALL
SELECT report, code, NULL, trip_count, value FROM {build_reports_sql(f"(FROM {TRIPS} WHERE vendorid = 2)")}
"""

SCAN_VENDOR_FLAT = f"SELECT {TRIP_COLUMNS} FROM {TRIPS} WHERE vendorid = 1"

SCAN_VENDOR_PARTITION = SCAN_VENDOR_FLAT

SCAN_VENDOR_GROUP = f"""
SELECT {TRIP_COLUMNS}, VendorName AS vendorname FROM {TRIPS} JOIN taxi_vendors USING (vendorid)
WHERE VendorName = (SELECT VendorName FROM taxi_vendors WHERE VendorID = 1)
"""

SCAN_MONTH_PARTITIONS = f"""
SELECT {TRIP_COLUMNS} FROM {TRIPS}
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-08-15' AND tpep_pickup_datetime < TIMESTAMP '2023-10-01'
"""

PARTITION_KEY_PROFILE = """
WITH candidates AS (
    SELECT VendorID::VARCHAR AS vendorid, payment_type::VARCHAR AS payment_type, RatecodeID::VARCHAR AS ratecodeid,
        PULocationID::VARCHAR AS pulocationid, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
        strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date
    FROM trips
), sizes AS (
    SELECT candidate, folder, count(*) AS n
    FROM candidates UNPIVOT INCLUDE NULLS (folder FOR candidate IN (COLUMNS(*))) GROUP BY ALL
)
SELECT candidate, count(*) AS folders, max(if(folder IS NULL, n, 0)) AS null_rows, max(n) AS largest_rows,
    list(n ORDER BY n)[(count(*) + 1) // 2] AS median_rows, largest_rows / median_rows AS skew_ratio
FROM sizes GROUP BY candidate
"""

SPLIT_TIME_RANGES = f"""
WITH RECURSIVE seconds AS (
    SELECT {PICKUP_SECOND} AS s FROM trips WHERE tpep_pickup_datetime IS NOT NULL
), most AS (
    SELECT (count(*) + 63) // 64 FROM seconds
), ranges(first_second, last_second, depth, trip_count) AS (
    SELECT min(s), max(s), 0, count(*) FROM seconds HAVING count(*) > 0
    UNION ALL
    SELECT if(s <= middle, first_second, middle + 1), if(s <= middle, middle, last_second), depth + 1, count(*)
    FROM (
        SELECT *, floor((first_second + last_second) / 2)::BIGINT AS middle FROM ranges
        WHERE first_second < last_second AND trip_count > (FROM most)
    )
    JOIN seconds ON s BETWEEN first_second AND last_second
    GROUP BY ALL
)
SELECT * FROM ranges WHERE first_second = last_second OR trip_count <= (FROM most)
"""
