"""Independent DuckDB reference queries for ``plans.quotes``, run against the input tables."""

from flagfall.plans.champion_sql import (
    CHALLENGER_SQL,
    CHAMPION_SQL,
    FARE_INPUT_SQL,
    TREE_PREDICTION_SQL,
)
from flagfall.plans.corrections_sql import CORRECTED_TRIPS_SQL, ROUNDED_MEDIAN_DISTANCE
from flagfall.plans.fares_sql import SEASONS, TEST_ROWS_SQL, TRAIN_ROWS_SQL
from flagfall.plans.trips_sql import (
    CALENDAR_COLUMNS,
    CLEAN_TRIPS_SQL,
    PRETRIP_COLUMNS,
    ZONE_COLUMNS,
)

ZONE_PAIR_STATS_SQL = f"""
SELECT pulocationid, dolocationid, {ROUNDED_MEDIAN_DISTANCE} AS median_trip_distance,
    quantile_disc(tolls_amount, 0.5) AS median_tolls, quantile_disc(target_fare_total, 0.5) AS median_fare_total,
    count(*) AS trip_count, count(*) >= 10 AS reliable
FROM ({CLEAN_TRIPS_SQL}) GROUP BY 1, 2
"""

BOROUGH_PAIR_STATS_SQL = f"""
SELECT origin.borough AS puborough, destination.borough AS doborough, {ROUNDED_MEDIAN_DISTANCE} AS median_trip_distance,
    quantile_disc(tolls_amount, 0.5) AS median_tolls, count(*) AS trip_count
FROM ({CLEAN_TRIPS_SQL})
JOIN zone_lookup AS origin ON origin.locationid = pulocationid
JOIN zone_lookup AS destination ON destination.locationid = dolocationid
GROUP BY 1, 2
"""

GLOBAL_STATS_SQL = f"""
SELECT quantile_disc(trip_distance, 0.5) AS global_median_distance,
    quantile_disc(tolls_amount, 0.5) AS global_median_tolls, count(*) AS trip_count
FROM ({CLEAN_TRIPS_SQL})
"""

BUNDLED_STATISTICS_SQL = f"""
SELECT level, pulocationid, dolocationid, puborough, doborough,
    (SELECT model_version FROM ({CHAMPION_SQL})) AS model_version,
    median_trip_distance, median_tolls, median_fare_total, trip_count, reliable
FROM (
    SELECT 'pair' AS level, * FROM ({ZONE_PAIR_STATS_SQL})
    UNION ALL BY NAME SELECT 'borough' AS level, * FROM ({BOROUGH_PAIR_STATS_SQL})
    UNION ALL BY NAME SELECT 'global' AS level, * FROM ({GLOBAL_STATS_SQL}) AS city(median_trip_distance, median_tolls))
""".replace(CLEAN_TRIPS_SQL, CORRECTED_TRIPS_SQL)

# SQL template: add an estimated distance for each zone pair in {rows}, based on the trips in {history}.
WITH_ESTIMATED_DISTANCE_SQL = f"""
WITH history AS ({{history}}),
by_pair AS (
    SELECT pulocationid, dolocationid, count(*) AS n, {ROUNDED_MEDIAN_DISTANCE} AS miles FROM history GROUP BY 1, 2
), by_borough AS (
    SELECT origin.borough AS puborough, destination.borough AS doborough, {ROUNDED_MEDIAN_DISTANCE} AS miles
    FROM history
    JOIN zone_lookup AS origin ON origin.locationid = pulocationid
    JOIN zone_lookup AS destination ON destination.locationid = dolocationid
    GROUP BY 1, 2
)
SELECT asked.*, coalesce(by_pair.n, 0) AS pair_trips,
    CASE WHEN pair_trips >= 10 THEN 'pair' WHEN puborough IS NULL THEN 'global' ELSE 'borough' END AS distance_source,
    CASE distance_source WHEN 'pair' THEN by_pair.miles WHEN 'borough' THEN by_borough.miles
        ELSE (SELECT quantile_disc(trip_distance, 0.5) FROM history) END AS estimated_distance
FROM ({{rows}}) AS asked
LEFT JOIN by_pair USING (pulocationid, dolocationid)
LEFT JOIN zone_lookup AS origin ON origin.locationid = pulocationid
LEFT JOIN zone_lookup AS destination ON destination.locationid = dolocationid
LEFT JOIN by_borough ON puborough = origin.borough AND doborough = destination.borough
"""

ESTIMATED_DISTANCES_SQL = WITH_ESTIMATED_DISTANCE_SQL.format(
    rows="SELECT range AS pulocationid, unnest(range(1, 264)) AS dolocationid FROM range(1, 264)",
    history=CLEAN_TRIPS_SQL,
)

ZONE_COVERAGE_SQL = f"""
SELECT locationid, (SELECT model_version FROM ({CHAMPION_SQL})) AS model_version, borough,
    coalesce(borough = 'Manhattan', false) AS is_manhattan, coalesce(service_zone = 'Airports', false) AS is_airport,
    count(dolocationid) AS pair_count, count(*) FILTER (reliable) AS reliable_pairs,
    coalesce(sum(trip_count), 0)::BIGINT AS trip_count
FROM zone_lookup LEFT JOIN ({ZONE_PAIR_STATS_SQL}) ON pulocationid = locationid
GROUP BY locationid, borough, service_zone
"""

CHECKED_REQUESTS_SQL = """
WITH bodies AS (
    SELECT DISTINCT request_id, received_at, coalesce(nullif(request_body, ''), '{}') AS sent FROM quote_requests
), fields AS (
    SELECT request_id, received_at, CASE WHEN json_valid(sent) THEN sent END AS body,
        (body -> 'pickup_zone')::VARCHAR AS pickup, (body -> 'dropoff_zone')::VARCHAR AS dropoff,
        if(json_exists(body, 'passenger_count'), (body -> 'passenger_count')::VARCHAR, '1') AS passengers,
        replace(body ->> 'pickup_datetime', 'T', ' ') AS time_text,
        CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?')
            AND time_text > '0001' THEN try_strptime(time_text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS moment
    FROM bodies
)
SELECT request_id, received_at,
    CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
        WHEN NOT json_exists(body, 'pickup_zone') THEN 'missing_pickup_zone'
        WHEN NOT json_exists(body, 'dropoff_zone') THEN 'missing_dropoff_zone'
        WHEN NOT json_exists(body, 'pickup_datetime') THEN 'missing_pickup_datetime'
        WHEN list_contains(range(1, 264)::VARCHAR[], pickup) IS NOT TRUE THEN 'bad_pickup_zone'
        WHEN list_contains(range(1, 264)::VARCHAR[], dropoff) IS NOT TRUE THEN 'bad_dropoff_zone'
        WHEN list_contains(range(1, 5)::VARCHAR[], passengers) IS NOT TRUE THEN 'bad_passenger_count'
        WHEN moment IS NULL THEN 'bad_pickup_datetime' END AS error_code,
    CASE WHEN error_code IS NULL THEN pickup::BIGINT END AS pulocationid,
    CASE WHEN error_code IS NULL THEN dropoff::BIGINT END AS dolocationid,
    CASE WHEN error_code IS NULL THEN moment END AS pickup_datetime,
    CASE WHEN error_code IS NULL THEN passengers::BIGINT END AS passenger_count
FROM fields
"""

VALIDATED_REQUESTS_SQL = f"SELECT * EXCLUDE (received_at) FROM ({CHECKED_REQUESTS_SQL})"

# SQL template: derive pre-trip features for the valid rows in {requests}.
REQUEST_FEATURES_SQL = f"""
SELECT request_id, {PRETRIP_COLUMNS}, distance_source FROM (
    SELECT *, estimated_distance AS trip_distance, {CALENDAR_COLUMNS}, {ZONE_COLUMNS}
    FROM (SELECT *, pickup_datetime AS tpep_pickup_datetime FROM ({{requests}}) WHERE error_code IS NULL)
    JOIN ({ESTIMATED_DISTANCES_SQL}) USING (pulocationid, dolocationid))
"""

VALID_REQUEST_FEATURES_SQL = REQUEST_FEATURES_SQL.format(requests=CHECKED_REQUESTS_SQL)

QUOTE_FEATURES_SQL = f"""
SELECT * EXCLUDE (season, distance_source),
    {", ".join(f"(season = '{season}')::INT AS season_{season}" for season in SEASONS)}, distance_source
FROM ({VALID_REQUEST_FEATURES_SQL})
"""

# SQL template: add estimated fares to {requests}.
WITH_FARE_SQL = f"""
SELECT asked.* REPLACE (coalesce(error_code, if(prediction IS NULL, 'no_model', NULL)) AS error_code),
    round_even(if(prediction < 3, 3, prediction), 2) AS estimated_fare_total,
    if(prediction IS NULL, NULL, 'USD') AS currency
FROM ({{requests}}) AS asked
LEFT JOIN ({TREE_PREDICTION_SQL.format(rows=REQUEST_FEATURES_SQL, runs=CHAMPION_SQL, input=FARE_INPUT_SQL)}) AS scored
    ON scored.request_id = asked.request_id AND trip_distance IS NOT NULL
"""

QUOTED_REQUESTS_SQL = WITH_FARE_SQL.format(requests=CHECKED_REQUESTS_SQL)

FARE_QUOTES_SQL = f"SELECT request_id, error_code, estimated_fare_total, currency FROM ({QUOTED_REQUESTS_SQL})"

QUOTES_AGAINST_PAID_SQL = f"""
WITH asked AS (
    SELECT *, pickup_datetime AS tpep_pickup_datetime, {CALENDAR_COLUMNS}
    FROM ({QUOTED_REQUESTS_SQL}) WHERE estimated_fare_total IS NOT NULL
), paid AS (
    SELECT pulocationid, dolocationid, target_fare_total AS fare, {CALENDAR_COLUMNS} FROM ({CORRECTED_TRIPS_SQL})
)
SELECT request_id, pulocationid, dolocationid, pickup_datetime, estimated_fare_total, count(fare) AS paid_trips,
    avg(fare) AS mean_paid, avg(abs(fare - estimated_fare_total)) AS mae,
    avg((abs(fare - estimated_fare_total) <= 2 + 1e-9)::INT) * 100 AS pct_within_2usd
FROM asked LEFT JOIN paid USING (pulocationid, dolocationid, pickup_year, pickup_month, is_weekend, is_rush_hour)
GROUP BY 1, 2, 3, 4, 5
"""

CHALLENGER_QUOTE_IMPACT_SQL = f"""
SELECT distance_source, count(*) AS request_count, avg(fare) AS mean_fare, avg(change) AS mean_change,
    min(change) AS min_change, max(change) AS max_change, count(*) FILTER (abs(change) > 2.005) AS moved_over_2usd
FROM (
    SELECT distance_source, round_even(greatest(serving.prediction, 3), 2) AS fare,
        round_even(greatest(waiting.prediction, 3), 2) - fare AS change
    FROM ({TREE_PREDICTION_SQL.format(rows=VALID_REQUEST_FEATURES_SQL, runs=CHAMPION_SQL, input=FARE_INPUT_SQL)}) AS serving
    JOIN ({TREE_PREDICTION_SQL.format(rows=VALID_REQUEST_FEATURES_SQL, runs=CHALLENGER_SQL, input=FARE_INPUT_SQL)}) AS waiting
    USING (request_id, distance_source, trip_distance))
GROUP BY 1
"""

QUOTE_COVERAGE_GAPS_SQL = f"""
SELECT * FROM (
    SELECT pulocationid, dolocationid, count(*) AS request_count,
        count(*) / sum(count(*)) OVER () * 100 AS request_share_pct, max(received_at) AS last_requested_at
    FROM ({CHECKED_REQUESTS_SQL}) WHERE error_code IS NULL GROUP BY 1, 2)
JOIN ({ESTIMATED_DISTANCES_SQL}) USING (pulocationid, dolocationid) WHERE distance_source <> 'pair'
"""

ZONE_NAME_MATCHES_SQL = """
SELECT question_id, side,
    count(locationid) OVER (PARTITION BY question_id, side ORDER BY locationid)::INT AS match_no,
    count(locationid) OVER (PARTITION BY question_id, side)::INT AS match_count, locationid, zone_name, borough
FROM (SELECT question_id, unnest(['from', 'to']) AS side, unnest([from_place, to_place]) AS place FROM place_questions)
LEFT JOIN zone_lookup ON contains(lower(zone_name), nullif(lower(trim(place, ' ')), ''))
"""

QUESTION_REQUESTS_SQL = f"""
WITH pickups AS (SELECT pulocationid AS locationid, count(*) AS n FROM ({CLEAN_TRIPS_SQL}) GROUP BY 1),
chosen AS (
    SELECT question_id,
        first(locationid ORDER BY n DESC NULLS LAST, locationid) FILTER (side = 'from') AS pulocationid,
        first(locationid ORDER BY n DESC NULLS LAST, locationid) FILTER (side = 'to') AS dolocationid
    FROM ({ZONE_NAME_MATCHES_SQL}) LEFT JOIN pickups USING (locationid) WHERE locationid BETWEEN 1 AND 263 GROUP BY 1
)
SELECT question_id AS request_id, pulocationid, dolocationid, pickup_datetime,
    CASE WHEN pulocationid IS NULL THEN 'unknown_from_place' WHEN dolocationid IS NULL THEN 'unknown_to_place'
        WHEN pickup_datetime IS NULL THEN 'missing_pickup_datetime'
        WHEN passenger_count NOT BETWEEN 1 AND 4 THEN 'bad_passenger_count' END AS error_code,
    coalesce(passenger_count, 1) AS passenger_count
FROM place_questions LEFT JOIN chosen USING (question_id)
"""

PLACE_NAME_QUOTES_SQL = f"""
SELECT request_id AS question_id, pulocationid, dolocationid, error_code, estimated_fare_total
FROM ({WITH_FARE_SQL.format(requests=QUESTION_REQUESTS_SQL)})
"""

# Emit two rows per test trip: one with the metered distance and one with the estimated distance.
BACKTEST_TRIPS_SQL = f"""
SELECT * REPLACE (unnest([trip_distance, estimated_distance]) AS trip_distance), unnest([true, false]) AS metered
FROM ({WITH_ESTIMATED_DISTANCE_SQL.format(rows=TEST_ROWS_SQL, history=TRAIN_ROWS_SQL)})
WHERE estimated_distance IS NOT NULL
"""

QUOTE_BACKTEST_SQL = f"""
SELECT distance_source, count(*) FILTER (metered) AS trip_count,
    avg(abs(estimated_distance - trip_distance)) FILTER (metered) AS distance_mae,
    avg(abs(greatest(prediction, 3) - target_fare_total)) FILTER (metered) AS metered_mae,
    avg(abs(greatest(prediction, 3) - target_fare_total)) FILTER (NOT metered) AS quoted_mae,
    count(*) FILTER (NOT metered AND prediction < 3) AS floored_quotes
FROM ({TREE_PREDICTION_SQL.format(rows=BACKTEST_TRIPS_SQL, runs=CHAMPION_SQL, input=FARE_INPUT_SQL)}) GROUP BY 1
"""
