"""Independent DuckDB reference query for ``plans.questions``, run against the input tables."""

from flagfall.plans.demand_sql import SAVED_MODEL_FORECAST_SQL
from flagfall.plans.quotes_sql import ZONE_PAIR_STATS_SQL
from flagfall.plans.trips_sql import CLEAN_TRIPS_SQL

FORECAST_AND_ROUTE_ANSWERS_SQL = f"""
WITH morning AS (
    SELECT pulocationid, zone_name, floor(forecast_trips * 1000)::BIGINT AS millitrips
    FROM ({SAVED_MODEL_FORECAST_SQL}) LEFT JOIN zone_lookup ON locationid = pulocationid
    WHERE hour(ts) = 8 QUALIFY ts = min(ts) OVER ()
), detoured AS (
    SELECT pulocationid, dolocationid, trip_count, count(*) AS detours
    FROM ({CLEAN_TRIPS_SQL}) JOIN ({ZONE_PAIR_STATS_SQL}) USING (pulocationid, dolocationid)
    WHERE reliable AND trip_distance > 2 * median_trip_distance GROUP BY 1, 2, 3
)
SELECT 3 AS statement_no, row_number() OVER (ORDER BY millitrips DESC, pulocationid)::INT AS row_no, 'ok' AS status,
    to_json(morning)::VARCHAR AS row_json
FROM morning QUALIFY row_no <= 100
UNION ALL
SELECT 4, row_number() OVER (ORDER BY detours DESC, pulocationid, dolocationid)::INT AS row_no, 'ok',
    to_json(detoured)::VARCHAR
FROM detoured QUALIFY row_no <= 100
UNION ALL VALUES (1, 0, 'refused', NULL), (2, 0, 'error', NULL)
"""
