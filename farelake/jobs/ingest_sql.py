"""DuckDB reference queries for the ingest jobs."""

from farelake.trips.sql import (
    ALL_TRIPS,
    RATE_CODE_FROM_FLOAT,
    PICKUP_FROM_TEXT,
    VENDOR_FROM_TEXT,
    TRIP_COLUMNS,
    TRIPS,
)

INGEST_MONTHLY_FILES = f"SELECT {TRIP_COLUMNS} FROM {ALL_TRIPS}"

INGEST_LOAD_REPORT = f"""
WITH files AS (
    SELECT file_month, source_table, count(*) AS file_rows
    FROM (
        SELECT file_month, source_table FROM {ALL_TRIPS}
        UNION ALL SELECT file_month, 'trips_incomplete' FROM trips_incomplete
    )
    GROUP BY ALL
), required AS (
    SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (airport_fee, file_month) FROM {TRIPS})
), checked AS (
    SELECT *, (
        SELECT string_agg(column_name, ',' ORDER BY column_name) FROM required
        WHERE column_name NOT IN (
            SELECT lower(column_name) FROM information_schema.columns WHERE table_name = files.source_table
        )
    ) AS missing_columns
    FROM files
)
SELECT file_month, source_table, if(missing_columns IS NULL, 'loaded', 'skipped') AS status, missing_columns,
    file_rows, if(missing_columns IS NULL, file_rows, 0) AS loaded_rows
FROM checked
UNION ALL
SELECT range::INTEGER, 'none', 'absent', NULL, 0, 0 FROM range(1, 13) WHERE range NOT IN (SELECT file_month FROM files)
"""

INGEST_WITH_QUARANTINE = f"""
SELECT source_table, file_month, outcome, count(*) AS trip_count, sum(fare_amount) AS fare_total
FROM (
    SELECT 'trips' AS source_table, file_month, fare_amount, 'loaded' AS outcome FROM trips
    UNION ALL
    SELECT 'trips_wide', file_month, fare_amount,
        if(RatecodeID IS NOT NULL AND {RATE_CODE_FROM_FLOAT} IS NULL, 'bad_rate_code', 'loaded')
    FROM trips_wide
    UNION ALL
    SELECT 'trips_legacy', file_month, fare_amount, CASE
        WHEN VendorID IS NOT NULL AND {VENDOR_FROM_TEXT} IS NULL THEN 'bad_vendor'
        WHEN tpep_pickup_datetime IS NOT NULL AND {PICKUP_FROM_TEXT} IS NULL THEN 'bad_pickup'
        WHEN RatecodeID IS NOT NULL AND {RATE_CODE_FROM_FLOAT} IS NULL THEN 'bad_rate_code'
        ELSE 'loaded' END
    FROM trips_legacy
)
GROUP BY ALL
"""

RESUME_INTERRUPTED_INGEST = f"""
SELECT source_table, file_month, count(*) AS trip_count, count(vendorid) AS with_vendor,
    count(tpep_pickup_datetime) AS with_pickup, sum(fare_amount) AS fare_total
FROM {ALL_TRIPS} GROUP BY ALL
"""
