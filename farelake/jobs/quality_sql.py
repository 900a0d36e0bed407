"""DuckDB reference queries for the expected results of the data quality jobs."""

from farelake.trips.sql import (
    ALL_TRIPS,
    RATE_CODE_FROM_FLOAT,
    PICKUP_FROM_TEXT,
    VENDOR_FROM_TEXT,
    TRIP_COLUMNS,
    TRIPS,
)

_NULL_CELLS = " + ".join(
    f"({name.strip()} IS NULL)::INTEGER" for name in TRIP_COLUMNS.split(",")
)

DRY_RUN_SCAN = f"""
SELECT count(*) AS trip_count, coalesce(sum(absent), 0)::BIGINT AS null_cells,
    count(*) FILTER (absent > 0) AS rows_with_null
FROM (SELECT {_NULL_CELLS} AS absent FROM trips)
"""

READ_MERGED_SCHEMAS = """
SELECT file_month, count(*) AS trip_count, count(fare_amount) AS with_fare,
    count(Airport_fee) AS with_airport_fee, count(app_booked) AS with_app_booked
FROM (SELECT * FROM trips UNION ALL BY NAME SELECT * FROM trips_incomplete)
GROUP BY ALL
"""

SCHEMA_DRIFT_REPORT = f"""
WITH spellings(data_type, spelling) AS (
    VALUES ('INTEGER', 'int'), ('BIGINT', 'bigint'), ('DOUBLE', 'double'), ('VARCHAR', 'string'),
        ('BOOLEAN', 'boolean'), ('TIMESTAMP', 'timestamp_ntz')
), standard AS (
    SELECT unnest(['trips', 'trips_wide', 'trips_legacy', 'trips_incomplete']) AS source_table, column_name,
        spelling AS standard_type
    FROM (DESCRIBE SELECT {TRIP_COLUMNS} FROM {TRIPS}) JOIN spellings ON column_type = data_type
), delivered AS (
    SELECT table_name AS source_table, lower(c.column_name) AS column_name, c.column_name AS source_name,
        spelling AS source_type
    FROM information_schema.columns c JOIN spellings USING (data_type)
    WHERE table_name IN (SELECT source_table FROM standard) AND c.column_name <> 'file_month'
)
SELECT source_table, column_name, source_name, source_type, standard_type, CASE
    WHEN standard_type IS NULL THEN 'drop'
    WHEN source_type IS NULL THEN if(column_name = 'airport_fee', 'fill', 'missing')
    ELSE if(source_type = standard_type, 'keep', 'convert') END AS action
FROM standard FULL JOIN delivered USING (source_table, column_name)
"""

# DuckDB evaluates isnan using Parquet statistics, which exclude NaN, so compare the value as a string instead.
UNCONVERTIBLE_VALUES = f"""
SELECT source_table, column_name, raw_value, count(*) AS trip_count
FROM (
    SELECT 'trips_legacy' AS source_table, 'vendorid' AS column_name, VendorID AS raw_value
    FROM trips_legacy WHERE {VENDOR_FROM_TEXT} IS NULL
    UNION ALL
    SELECT 'trips_legacy', 'tpep_pickup_datetime', tpep_pickup_datetime FROM trips_legacy WHERE {PICKUP_FROM_TEXT} IS NULL
    UNION ALL
    SELECT source_table, 'ratecodeid', if(RatecodeID::VARCHAR LIKE '%nan', 'NaN', 'out_of_range')
    FROM (
        SELECT 'trips_legacy' AS source_table, RatecodeID FROM trips_legacy
        UNION ALL SELECT 'trips_wide', RatecodeID FROM trips_wide
    )
    WHERE RatecodeID IS NOT NULL AND {RATE_CODE_FROM_FLOAT} IS NULL
)
WHERE raw_value IS NOT NULL
GROUP BY ALL
"""

COLUMN_PROFILE_BY_FILE = f"""
SELECT file_month, column_name, count(*) AS trip_count, count(*) - count(v) AS null_count,
    count(*) FILTER (NOT isfinite(v)) AS non_finite_count, count(*) FILTER (isfinite(v) AND v < 0) AS negative_count,
    min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value,
    avg(v) FILTER (isfinite(v)) AS mean_value
FROM {ALL_TRIPS} UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge, airport_fee
))
GROUP BY ALL
"""

LATE_TRIPS_BY_FILE = """
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY file_month) AS share
FROM (
    SELECT file_month, 2023 * 12 + file_month - (year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime))
        AS months_late, count(*) AS trip_count
    FROM trips GROUP BY ALL
)
"""

REPEATED_TRIP_PROFILE = f"""
SELECT vendorid, copies, count(*) AS distinct_trips
FROM (SELECT {TRIP_COLUMNS}, count(*) AS copies FROM {TRIPS} GROUP BY ALL)
GROUP BY ALL
"""

VENDOR_MONTH_GRID = f"""
SELECT vendorid, vendorname, file_month, count(source_table) AS trip_count
FROM (
    SELECT VendorID AS vendorid, VendorName AS vendorname, unnest(range(1, 13))::INTEGER AS file_month FROM taxi_vendors
)
LEFT JOIN {ALL_TRIPS} USING (vendorid, file_month)
GROUP BY ALL
"""
