"""DuckDB reference queries for the model jobs that have a fixed expected result."""

from farelake.trips.sql import DURATION, TRIPS

_FLOW_ITERATION = """,
scores_{next} AS MATERIALIZED (
    SELECT locationid, 0.15 / (FROM zone_count) + 0.85 * (coalesce(inflow, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores_{last} ANTI JOIN routes ON locationid = pulocationid
    ) / (FROM zone_count)) AS score
    FROM zones LEFT JOIN (
        SELECT dolocationid AS locationid, sum(score * share) AS inflow
        FROM routes JOIN scores_{last} s ON s.locationid = pulocationid GROUP BY dolocationid
    ) USING (locationid)
)"""

ZONE_FLOW_RANK = f"""
WITH routes AS MATERIALIZED (
    SELECT pulocationid, dolocationid, count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS share
    FROM {TRIPS} WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY pulocationid, dolocationid
),
zones AS MATERIALIZED (SELECT pulocationid AS locationid FROM routes UNION SELECT dolocationid FROM routes),
zone_count AS (SELECT count(*)::DOUBLE FROM zones),
scores_0 AS (SELECT locationid, 1 / (FROM zone_count) AS score FROM zones)
{"".join(_FLOW_ITERATION.format(last=i, next=i + 1) for i in range(10))}
SELECT * FROM scores_10
"""

FARE_MODEL_BY_RATE_CODE = f"""
WITH usable AS (
    SELECT ratecodeid, fare_amount AS fare, trip_distance AS miles, {DURATION} / 60 AS minutes FROM {TRIPS}
    WHERE fare > 0 AND fare <= 500 AND miles > 0 AND miles <= 100 AND {DURATION} BETWEEN 60 AND 10800
), fits AS (
    SELECT ratecodeid, count(*) AS trip_count,
        CASE WHEN min(miles) < max(miles) AND min(minutes) < max(minutes) AND corr(miles, minutes) ** 2 <= 0.999999
            THEN 1 - corr(miles, minutes) ** 2 END AS independence,
        (regr_slope(fare, miles) - regr_slope(fare, minutes) * regr_slope(minutes, miles)) / independence AS per_mile,
        (regr_slope(fare, minutes) - regr_slope(fare, miles) * regr_slope(miles, minutes)) / independence AS per_minute,
        avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes) AS base_fare
    FROM usable GROUP BY ratecodeid HAVING count(*) >= 30
)
SELECT fits.ratecodeid, trip_count, base_fare, per_mile, per_minute,
    sqrt(avg((fare - base_fare - per_mile * miles - per_minute * minutes) ** 2)) AS rmse
FROM fits JOIN usable ON fits.ratecodeid IS NOT DISTINCT FROM usable.ratecodeid
GROUP BY ALL
"""
