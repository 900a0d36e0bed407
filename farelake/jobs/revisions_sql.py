"""DuckDB reference queries for the expected results of the revision jobs."""

from farelake.trips.sql import (
    LATEST_RESENT_TRIPS,
    TRIP_COLUMNS,
    TRIPS,
    build_reports_sql,
)

_REVISED_TRIPS = f"""(
    SELECT *, 0 AS revision FROM {TRIPS} WHERE file_month NOT IN (SELECT file_month FROM trips_resent)
    UNION ALL
    SELECT * FROM {LATEST_RESENT_TRIPS}
)"""

REPLACE_RESENT_MONTHS = f"""
SELECT file_month, year(tpep_pickup_datetime)::INTEGER AS pickup_year,
    month(tpep_pickup_datetime)::INTEGER AS pickup_month, revision,
    count(*) AS trip_count, sum(fare_amount) AS fare_total
FROM {_REVISED_TRIPS} GROUP BY ALL
"""

RESENT_MONTH_DIFF = f"""
SELECT file_month, {TRIP_COLUMNS}, count(*) - count(revision) AS old_copies, count(revision) AS new_copies
FROM (
    SELECT *, NULL AS revision FROM {TRIPS} WHERE file_month IN (SELECT file_month FROM trips_resent)
    UNION ALL
    SELECT * FROM {LATEST_RESENT_TRIPS}
)
GROUP BY ALL HAVING old_copies <> new_copies
"""

REFRESH_REPORTS_AFTER_RESEND = f"""
SELECT coalesce(earlier.report, later.report) AS report, coalesce(earlier.code, later.code) AS code,
    earlier.value AS old_value, later.value AS new_value
FROM {build_reports_sql(f"(FROM {TRIPS} WHERE vendorid = 2)")} earlier
FULL JOIN {build_reports_sql(f"(FROM {_REVISED_TRIPS} WHERE vendorid = 2)")} later
    ON earlier.report = later.report AND earlier.code IS NOT DISTINCT FROM later.code
"""
