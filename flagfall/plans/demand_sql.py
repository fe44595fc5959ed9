"""Independent DuckDB reference queries for the ``plans.demand`` results that need no model training."""

from flagfall.plans.champion_sql import TREE_PREDICTION_SQL
from flagfall.plans.trips_sql import CLEAN_TRIPS_SQL

HOURLY_DEMAND_SQL = f"""
SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS ts, count(*) AS trips
FROM ({CLEAN_TRIPS_SQL}) GROUP BY 1, 2
"""

DEMAND_SERIES_SQL = f"""
WITH kept AS (
    FROM ({HOURLY_DEMAND_SQL}) WHERE ts < TIMESTAMP '2025-10-01' QUALIFY ts >= max(ts) OVER () - INTERVAL 730 DAYS
), grid AS (
    SELECT pulocationid, unnest((SELECT generate_series(min(ts), max(ts), INTERVAL 1 HOUR) FROM kept)) AS ts
    FROM (SELECT DISTINCT pulocationid FROM kept)
)
SELECT pulocationid, ts, coalesce(trips, 0) AS trips FROM grid LEFT JOIN kept USING (pulocationid, ts)
"""

DEMAND_OUTAGES_SQL = f"""
WITH city AS (
    SELECT ts, sum(trips) AS trips, median(sum(trips)::DOUBLE) OVER (PARTITION BY isodow(ts), hour(ts)) AS usual
    FROM ({DEMAND_SERIES_SQL}) GROUP BY ts
), ordinary_days AS (SELECT ts::DATE FROM city GROUP BY 1 HAVING 4 * sum(trips) > sum(usual))
SELECT min(ts) AS first_ts, max(ts) AS last_ts, sum(trips)::BIGINT AS actual_trips, sum(usual) AS expected_trips
FROM (SELECT *, count(*) FILTER (4 * trips > usual) OVER (ORDER BY ts) AS ordinary_hours FROM city)
WHERE 4 * trips <= usual
    AND ts > (SELECT min(ts) FROM city WHERE 4 * trips > usual AND ts::DATE IN (FROM ordinary_days))
GROUP BY ordinary_hours HAVING expected_trips - actual_trips >= 20
"""

DEMAND_FEATURES_SQL = f"""
SELECT pulocationid, ts, trips, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month,
    (isodow(ts) >= 6)::INT AS is_weekend,
    lag(trips, 1) OVER by_zone AS lag_1h, lag(trips, 24) OVER by_zone AS lag_24h,
    lag(trips, 168) OVER by_zone AS lag_168h,
    sum(trips) OVER (by_zone ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) / 168 AS rolling_mean_7d,
    if(ts >= max(ts) OVER () - INTERVAL 7 DAYS, 'test', 'train') AS split
FROM ({DEMAND_SERIES_SQL}) WINDOW by_zone AS (PARTITION BY pulocationid ORDER BY ts) QUALIFY lag_168h IS NOT NULL
"""

HELD_OUT_WEEK_SQL = f"FROM ({DEMAND_FEATURES_SQL}) WHERE split = 'test'"

WEEKLY_BASELINE_ERROR_SQL = f"""
SELECT min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS test_rows, coalesce(sum(trips), 0)::BIGINT AS test_trips,
    avg(abs(lag_168h - trips)) AS mae, sqrt(avg((lag_168h - trips) ** 2)) AS rmse
FROM ({HELD_OUT_WEEK_SQL})
"""

DEMAND_MODEL_SQL = "FROM model_runs WHERE model_name = 'demand' ORDER BY start_time DESC, run_id DESC LIMIT 1"

# Look up a demand model feature value by ``input_name``.
DEMAND_INPUT_SQL = """CASE input_name
    WHEN 'pulocationid' THEN pulocationid WHEN 'hour' THEN hour WHEN 'day_of_week' THEN day_of_week
    WHEN 'month' THEN month WHEN 'is_weekend' THEN is_weekend WHEN 'lag_1h' THEN lag_1h WHEN 'lag_24h' THEN lag_24h
    WHEN 'lag_168h' THEN lag_168h WHEN 'rolling_mean_7d' THEN rolling_mean_7d ELSE 0 END"""

SCORED_WEEK_SQL = TREE_PREDICTION_SQL.format(
    rows=HELD_OUT_WEEK_SQL, runs=DEMAND_MODEL_SQL, input=DEMAND_INPUT_SQL
)

SAVED_MODEL_FORECAST_SQL = f"""
SELECT pulocationid, ts + INTERVAL 7 DAYS AS ts, greatest(prediction, 0) AS forecast_trips
FROM (FROM ({SCORED_WEEK_SQL}) QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY ts DESC) <= 168)
"""

TOP_ZONES_VS_FORECAST_SQL = f"""
SELECT pulocationid, row_number() OVER (ORDER BY sum(trips) DESC, pulocationid)::INT AS position,
    sum(trips)::BIGINT AS actual_trips, round_even(sum(greatest(prediction, 0)), 0)::BIGINT AS predicted_trips
FROM ({SCORED_WEEK_SQL}) GROUP BY 1 QUALIFY position <= 10
"""

PEAK_FORECAST_ZONES_SQL = f"""
SELECT ts, row_number() OVER (PARTITION BY ts ORDER BY forecast_trips DESC, pulocationid)::INT AS position,
    pulocationid, zone_name, borough, forecast_trips
FROM ({SAVED_MODEL_FORECAST_SQL}) LEFT JOIN zone_lookup ON locationid = pulocationid QUALIFY position <= 10
"""

FORECAST_BACKTEST_SQL = f"""
SELECT weeks_back, count(*) AS zone_hours, sum(trips)::BIGINT AS actual_trips,
    avg(abs(published - trips)) AS week_ahead_mae, avg(abs(greatest(prediction, 0) - trips)) AS hour_ahead_mae,
    avg(abs(lag_168h - trips)) AS naive_mae
FROM (
    SELECT *, (date_diff('hour', ts, max(ts) OVER ()) // 168)::INT AS weeks_back,
        lag(greatest(prediction, 0), 168) OVER (PARTITION BY pulocationid ORDER BY ts) AS published
    FROM ({TREE_PREDICTION_SQL.format(rows=DEMAND_FEATURES_SQL, runs=DEMAND_MODEL_SQL, input=DEMAND_INPUT_SQL)}))
WHERE published IS NOT NULL GROUP BY 1
"""
