"""Independent DuckDB reference queries for the ``plans.fares`` results that need no solver."""

from flagfall.plans.trips_sql import FEATURES_WITH_TARGET_SQL, PRETRIP_COLUMNS

SEASONS = ("fall", "spring", "summer", "winter")

FARE_TIME_SPLIT_SQL = f"""
SELECT {PRETRIP_COLUMNS}, tpep_pickup_datetime, target_fare_total,
    if(tpep_pickup_datetime < max(tpep_pickup_datetime) OVER () - INTERVAL 1 MONTH, 'train', 'test') AS split
FROM ({FEATURES_WITH_TARGET_SQL})
WHERE target_fare_total IS NOT NULL AND tpep_pickup_datetime < TIMESTAMP '2025-10-01'
"""

TRAIN_ROWS_SQL = f"SELECT * FROM ({FARE_TIME_SPLIT_SQL}) WHERE split = 'train'"
TEST_ROWS_SQL = f"SELECT * FROM ({FARE_TIME_SPLIT_SQL}) WHERE split = 'test'"

FARE_DESIGN_MATRIX_SQL = f"""
SELECT * EXCLUDE (season, seen, tpep_pickup_datetime, target_fare_total, split),
    {", ".join(f"(seen AND season = '{season}')::INT AS season_{season}" for season in SEASONS)},
    tpep_pickup_datetime, target_fare_total, split
FROM (SELECT *, bool_or(split = 'train') OVER (PARTITION BY season) AS seen FROM ({FARE_TIME_SPLIT_SQL}))
"""

BASELINE_MEDIANS_SQL = f"""
WITH train AS ({TRAIN_ROWS_SQL})
SELECT pulocationid, dolocationid, count(*) AS train_trips, median(target_fare_total) AS pair_median,
    (SELECT median(target_fare_total) FROM train) AS global_median
FROM train GROUP BY 1, 2
"""

BASELINE_PREDICTIONS_SQL = f"""
WITH medians AS ({BASELINE_MEDIANS_SQL})
SELECT tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, target_fare_total,
    train_trips IS NOT NULL AS pair_seen, coalesce(pair_median, (SELECT max(global_median) FROM medians)) AS naive_pred
FROM ({TEST_ROWS_SQL}) LEFT JOIN medians USING (pulocationid, dolocationid)
"""

MONITORED_METRIC_COLUMNS = """
    avg(abs(prediction - target_fare_total)) AS mae,
    sqrt(avg((prediction - target_fare_total) ** 2)) AS rmse,
    1 - avg((prediction - target_fare_total) ** 2) / nullif(var_pop(target_fare_total), 0) AS r2,
    avg((abs(prediction - target_fare_total) <= 2 + 1e-9)::INT) * 100 AS pct_within_2usd
"""

FARE_METRIC_COLUMNS = f"""
    {MONITORED_METRIC_COLUMNS},
    avg((target_fare_total <> 0 AND abs(prediction - target_fare_total) / target_fare_total <= 0.1 + 1e-9)::INT)
        FILTER (prediction IS NOT NULL) * 100 AS pct_within_10pct
"""

BASELINE_METRICS_SQL = f"""
SELECT count(*) AS test_rows, avg((NOT pair_seen)::INT) * 100 AS unseen_pair_pct, {FARE_METRIC_COLUMNS}
FROM (SELECT *, naive_pred AS prediction FROM ({BASELINE_PREDICTIONS_SQL}))
"""
