"""DuckDB reference queries that independently compute the ``plans.champion`` results from the input tables."""

from flagfall.plans.fares_sql import (
    BASELINE_METRICS_SQL,
    FARE_METRIC_COLUMNS,
    MONITORED_METRIC_COLUMNS,
    TEST_ROWS_SQL,
)
from flagfall.plans.trips_sql import FEATURES_WITH_TARGET_SQL

# Resolves ``input_name`` to the value of that fare model input.
FARE_INPUT_SQL = """CASE input_name
    WHEN 'pulocationid' THEN pulocationid WHEN 'dolocationid' THEN dolocationid
    WHEN 'trip_distance' THEN trip_distance WHEN 'passenger_count' THEN passenger_count
    WHEN 'pickup_hour' THEN pickup_hour WHEN 'pickup_day_of_week' THEN pickup_day_of_week
    WHEN 'pickup_month' THEN pickup_month WHEN 'is_weekend' THEN is_weekend WHEN 'is_rush_hour' THEN is_rush_hour
    WHEN 'pickup_manhattan' THEN pickup_manhattan WHEN 'dropoff_manhattan' THEN dropoff_manhattan
    WHEN 'manhattan_trip' THEN manhattan_trip WHEN 'is_airport_trip' THEN is_airport_trip
    WHEN 'season_' || season THEN 1 ELSE 0 END"""

# Template: scores each row in {rows} with each model in {runs}, traversing all trees one level per recursive step.
TREE_PREDICTION_SQL = """
WITH RECURSIVE walkers AS MATERIALIZED (SELECT *, row_number() OVER () AS walker FROM ({rows})),
runs AS MATERIALIZED ({runs}),
tree_nodes AS MATERIALIZED (
    SELECT * EXCLUDE (feature_names), feature_names[feature_index + 1] AS input_name
    FROM (SELECT run_id, feature_names, unnest(nodes, recursive := true) FROM runs)
), starts AS MATERIALIZED (SELECT walker, unnest((SELECT list(run_id) FROM runs)) AS run_id FROM walkers),
walk AS (
    SELECT walker, run_id, tree_no, node_no FROM starts JOIN tree_nodes USING (run_id) WHERE node_no = 0
    UNION ALL
    SELECT walker, run_id, tree_no, if({input} < threshold, left_node, right_node)
    FROM walk JOIN tree_nodes USING (run_id, tree_no, node_no) JOIN walkers USING (walker) WHERE leaf_value IS NULL
), leaves AS (
    SELECT walker, run_id, sum(leaf_value) AS leaf_sum FROM walk JOIN tree_nodes USING (run_id, tree_no, node_no)
    GROUP BY 1, 2
)
SELECT walkers.* EXCLUDE (walker), run_id, model_version, base_score + coalesce(leaf_sum, 0) AS prediction
FROM walkers JOIN starts USING (walker) JOIN runs USING (run_id) LEFT JOIN leaves USING (walker, run_id)
"""

CHAMPION_SQL = "FROM model_runs WHERE model_name = 'fare' AND model_alias = 'champion' ORDER BY run_id DESC LIMIT 1"
REGISTERED_SQL = (
    "FROM model_runs WHERE model_name = 'fare' AND model_version IS NOT NULL"
)
CHALLENGER_SQL = f"""
{REGISTERED_SQL} AND regexp_full_match(model_version, '[0-9]+')
ORDER BY model_version::HUGEINT DESC, run_id DESC LIMIT 1
"""
CANDIDATE_SQL = """
FROM model_runs WHERE model_name = 'fare' AND run_name = 'boosted_default' ORDER BY start_time DESC, run_id DESC LIMIT 1
"""

SCORED_FEATURES_SQL = TREE_PREDICTION_SQL.format(
    rows=FEATURES_WITH_TARGET_SQL, runs=CHAMPION_SQL, input=FARE_INPUT_SQL
)

SCORED_TRIPS_SQL = f"""
SELECT source_key, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, target_fare_total, model_version,
    prediction
FROM ({SCORED_FEATURES_SQL})
"""

CHAMPION_ERROR_BY_MONTH_SQL = f"""
SELECT processed_year, processing_month, model_version, count(*) AS scored_rows, {MONITORED_METRIC_COLUMNS}
FROM ({SCORED_FEATURES_SQL}) WHERE processed_year IS NOT NULL AND target_fare_total IS NOT NULL GROUP BY 1, 2, 3
"""

GROUND_TRUTH_SQL = f"""
SELECT * FROM ({CHAMPION_ERROR_BY_MONTH_SQL})
WHERE processed_year || processing_month = (
    SELECT max(processed_year || processing_month) FROM ({FEATURES_WITH_TARGET_SQL}))
"""

CHAMPION_ERROR_BY_SEGMENT_SQL = f"""
SELECT coalesce(origin.borough, '(none)') AS puborough, coalesce(destination.borough, '(none)') AS doborough,
    is_airport_trip, is_rush_hour, count(*) AS trip_count, avg(target_fare_total) AS mean_target,
    avg(prediction) AS mean_prediction, avg(abs(prediction - target_fare_total)) AS mae,
    avg((abs(prediction - target_fare_total) <= 2 + 1e-9)::INT) * 100 AS pct_within_2usd,
    count(*) FILTER (prediction < 3) AS below_minimum
FROM ({SCORED_FEATURES_SQL})
LEFT JOIN zone_lookup AS origin ON origin.locationid = pulocationid
LEFT JOIN zone_lookup AS destination ON destination.locationid = dolocationid
WHERE target_fare_total IS NOT NULL GROUP BY 1, 2, 3, 4
"""

NAIVE_MAE_SQL = f"(SELECT mae FROM ({BASELINE_METRICS_SQL}))"

# Template: computes test metrics for each model in {runs}. The metrics are null if the test set is empty.
HOLDOUT_METRICS_SQL = f"""
SELECT run_id, judged.model_version, count(prediction) AS test_rows, {FARE_METRIC_COLUMNS}
FROM ({{runs}}) AS judged
LEFT JOIN ({TREE_PREDICTION_SQL.format(rows=TEST_ROWS_SQL, runs="{runs}", input=FARE_INPUT_SQL)}) USING (run_id) GROUP BY 1, 2
"""

MODEL_VERSION_COMPARISON_SQL = f"""
SELECT run_id, model_version, run_id IN (SELECT run_id FROM ({CHAMPION_SQL})) AS is_champion, test_rows,
    mae, rmse, r2, pct_within_2usd, pct_within_10pct, (1 - mae / nullif({NAIVE_MAE_SQL}, 0)) * 100 AS mae_improvement_pct,
    row_number() OVER (ORDER BY mae, run_id)::INT AS position
FROM ({HOLDOUT_METRICS_SQL.format(runs=REGISTERED_SQL)})
"""

REGISTRATION_SQL = f"""
SELECT run_id, test_rows, mae AS candidate_mae, naive_mae,
    (naive_mae - mae) / nullif(naive_mae, 0) * 100 AS mae_improvement_pct,
    coalesce(mae_improvement_pct > 10, false) AS accepted,
    CASE WHEN accepted
        THEN coalesce(model_version, (SELECT (model_version::HUGEINT + 1)::VARCHAR FROM ({CHALLENGER_SQL})), '1') END
        AS registered_version
FROM (SELECT *, {NAIVE_MAE_SQL} AS naive_mae FROM ({HOLDOUT_METRICS_SQL.format(runs=CANDIDATE_SQL)}))
"""

PROMOTION_SQL = f"""
SELECT challenger.model_version AS challenger_version, champion.model_version AS champion_version, test_rows,
    challenger.mae AS challenger_mae, champion.mae AS champion_mae,
    CASE WHEN champion.run_id IS NULL THEN 'first_champion' WHEN champion_version = challenger_version THEN 'unchanged'
        WHEN challenger_mae < champion_mae THEN 'promoted' ELSE 'kept' END AS decision,
    if(decision IN ('first_champion', 'promoted'), challenger_version, champion_version) AS new_champion_version
FROM ({HOLDOUT_METRICS_SQL.format(runs=CHALLENGER_SQL)}) AS challenger
LEFT JOIN ({HOLDOUT_METRICS_SQL.format(runs=CHAMPION_SQL)}) AS champion USING (test_rows)
"""
