"""DuckDB reference queries for the skew jobs."""

from farelake.trips.sql import SKEW_KEY, TRIPS

HOT_VENDOR_KEYS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, vendorid NULLS LAST)::INTEGER AS key_rank,
    vendorid, count(*) AS trip_count
FROM {TRIPS} GROUP BY vendorid QUALIFY key_rank <= 10
"""

HOT_ROUTES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, pulocationid NULLS LAST, dolocationid NULLS LAST)::INTEGER
        AS key_rank,
    pulocationid, dolocationid, count(*) AS trip_count, count(*) / sum(count(*)) OVER () AS share
FROM {TRIPS} GROUP BY pulocationid, dolocationid QUALIFY key_rank <= 10
"""

HOT_ZONES_BY_MONTH = f"""
WITH leaders AS (
    SELECT file_month,
        row_number() OVER (PARTITION BY file_month ORDER BY count(*) DESC, pulocationid NULLS LAST)::INTEGER
            AS key_rank,
        pulocationid, count(*) AS trip_count, count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS share
    FROM {TRIPS} GROUP BY file_month, pulocationid QUALIFY key_rank <= 10
)
SELECT *, NOT EXISTS (
    FROM leaders earlier
    WHERE earlier.file_month = leaders.file_month - 1 AND earlier.pulocationid IS NOT DISTINCT FROM leaders.pulocationid
) AS is_new
FROM leaders
"""

SKEW_KEY_COUNTS = f"""
SELECT {SKEW_KEY} AS skew_key, count(*) AS trip_count, count(*) / sum(count(*)) OVER () AS share
FROM {TRIPS} GROUP BY skew_key
"""

EXPAND_ZONE_SALTS = """
SELECT LocationID AS locationid, salt_val, LocationID || '-' || salt_val AS salted_key, zone_name, district
FROM (SELECT *, unnest(range(20)) AS salt_val FROM taxi_zones)
"""

ZONE_SALT_PLAN = f"""
WITH zones AS (
    SELECT pulocationid, count(*) AS trip_count, ceil(sum(count(*)) OVER () / 2000) AS fair_load
    FROM {TRIPS} WHERE pulocationid IS NOT NULL GROUP BY pulocationid
)
SELECT pulocationid, trip_count, ceil(trip_count / fair_load)::INTEGER AS salts,
    ceil(trip_count / salts)::BIGINT AS rows_per_salt
FROM zones WHERE trip_count > fair_load
"""
