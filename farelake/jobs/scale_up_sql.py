"""DuckDB reference queries for the expected results of the scale-up jobs."""

from farelake.trips.sql import ALL_TRIPS, build_reports_sql

BUILD_REPLICATED_DATASET = f"""
SELECT vendorid, count(*) AS original_rows, 50 * count(*) AS stored_rows, 50 * sum(fare_amount) AS fare_total
FROM {ALL_TRIPS} GROUP BY ALL
"""

END_TO_END_RUN = f"""
WITH ingested AS {ALL_TRIPS}
SELECT 'ingested' AS stage, NULL::BIGINT AS item, count(*) AS row_count, NULL::DOUBLE AS value FROM ingested
UNION ALL
SELECT 'replicated', NULL, 50 * count(*), NULL FROM ingested
UNION ALL
SELECT 'vendor_scan', NULL, 50 * count(*), NULL FROM ingested WHERE vendorid = 1
UNION ALL
SELECT 'vendor_join', NULL, 50 * count(*), NULL FROM ingested JOIN taxi_vendors USING (vendorid)
UNION ALL
SELECT 'label_join', NULL, 50 * count(*), NULL FROM ingested WHERE vendorid IN (1, 2)
UNION ALL (
    SELECT 'hot_key', vendorid, 50 * count(*), NULL FROM ingested
    GROUP BY vendorid ORDER BY count(*) DESC, vendorid NULLS LAST LIMIT 10
)
UNION ALL
SELECT report, code, 50 * trip_count, if(report = 'fare_by_payment', 50 * value, value)
FROM {build_reports_sql("(FROM ingested WHERE vendorid = 2)")}
"""
