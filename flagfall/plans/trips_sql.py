"""Independent DuckDB SQL reference queries for the results of ``plans.trips``, run on the input tables."""

DOUBLE_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
FINITE_DOUBLES = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in DOUBLE_COLUMNS
)

PRETRIP_COLUMNS = """
    pulocationid, dolocationid, trip_distance, passenger_count, pickup_hour, pickup_day_of_week, pickup_month,
    is_weekend, is_rush_hour, season, pickup_manhattan, dropoff_manhattan, manhattan_trip, is_airport_trip
"""

DURATION_SECONDS_SQL = "date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime))"

YEAR_MONTH = "coalesce(processed_year || '-' || processing_month, 'orphan')"

IS_CLEAN = f"""coalesce(
    pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND trip_distance > 0 AND fare_amount > 0
    AND fare_amount < 1000 AND total_amount > 0 AND passenger_count BETWEEN 1 AND 6
    AND tpep_dropoff_datetime > tpep_pickup_datetime AND {DURATION_SECONDS_SQL} < 86400, false)"""

# Select list for raw records that replaces non-finite values with null and adds the source month.
RECORD_COLUMNS = f"""
    * REPLACE ({FINITE_DOUBLES}),
    CASE WHEN regexp_matches(source_key, 'month=[0-9][0-9]')
        THEN nullif(regexp_extract(source_key, 'year=([0-9][0-9][0-9][0-9])', 1), '') END AS processed_year,
    if(processed_year IS NULL, NULL, regexp_extract(source_key, 'month=([0-9][0-9])', 1)) AS processing_month
"""

RECORDS_SQL = f"SELECT {RECORD_COLUMNS} FROM raw_trips"

CLEAN_TRIPS_SQL = f"SELECT *, total_amount - tip_amount AS target_fare_total FROM ({RECORDS_SQL}) WHERE {IS_CLEAN}"

CALENDAR_COLUMNS = """
    hour(tpep_pickup_datetime)::INT AS pickup_hour,
    (dayofweek(tpep_pickup_datetime) + 1)::INT AS pickup_day_of_week,
    month(tpep_pickup_datetime)::INT AS pickup_month,
    year(tpep_pickup_datetime)::INT AS pickup_year,
    (isodow(tpep_pickup_datetime) >= 6)::INT AS is_weekend,
    (pickup_hour BETWEEN 7 AND 9 OR pickup_hour BETWEEN 17 AND 19)::INT AS is_rush_hour,
    ['winter', 'spring', 'summer', 'fall'][pickup_month % 12 // 3 + 1] AS season
"""

ZONE_COLUMNS = """
    (pulocationid IN (SELECT locationid FROM zone_lookup WHERE borough = 'Manhattan'))::INT AS pickup_manhattan,
    (dolocationid IN (SELECT locationid FROM zone_lookup WHERE borough = 'Manhattan'))::INT AS dropoff_manhattan,
    (EXISTS (FROM zone_lookup WHERE borough = 'Manhattan' AND locationid IN (pulocationid, dolocationid)))::INT
        AS manhattan_trip,
    (EXISTS (FROM zone_lookup WHERE service_zone = 'Airports' AND locationid IN (pulocationid, dolocationid)))::INT
        AS is_airport_trip
"""

FEATURES_WITH_TARGET_SQL = f"""
SELECT *, {DURATION_SECONDS_SQL} / 60 AS duration_minutes, {CALENDAR_COLUMNS},
    trip_distance * 1.60934 AS trip_distance_km,
    CASE WHEN duration_minutes = 0 THEN 0 ELSE trip_distance_km / duration_minutes * 60 END AS avg_speed_kmh,
    fare_amount / trip_distance AS fare_per_mile,
    fare_amount / nullif(duration_minutes, 0) AS fare_per_minute,
    tip_amount / fare_amount * 100 AS tip_percentage,
    total_amount / passenger_count AS total_amount_per_passenger,
    {ZONE_COLUMNS}
FROM ({CLEAN_TRIPS_SQL})
"""

TRIP_FEATURES_SQL = (
    f"SELECT * EXCLUDE (target_fare_total) FROM ({FEATURES_WITH_TARGET_SQL})"
)

REJECTED_RECORDS_SQL = f"""
SELECT *, concat_ws(',',
    if(pulocationid IS NOT NULL, NULL, 'pickup_zone'),
    if(dolocationid IS NOT NULL, NULL, 'dropoff_zone'),
    if(trip_distance > 0, NULL, 'distance'),
    if(fare_amount > 0, NULL, 'fare_min'),
    if(fare_amount < 1000, NULL, 'fare_max'),
    if(total_amount > 0, NULL, 'total'),
    if(passenger_count > 0, NULL, 'passengers_min'),
    if(passenger_count <= 6, NULL, 'passengers_max'),
    if(tpep_pickup_datetime IS NOT NULL, NULL, 'pickup_time'),
    if(tpep_dropoff_datetime IS NOT NULL, NULL, 'dropoff_time'),
    if(tpep_dropoff_datetime > tpep_pickup_datetime, NULL, 'time_order'),
    if({DURATION_SECONDS_SQL} < 86400, NULL, 'duration')) AS failed_rules
FROM ({RECORDS_SQL}) WHERE NOT {IS_CLEAN}
"""

REJECTED_TRIPS_SQL = (
    f"SELECT * EXCLUDE (processed_year, processing_month) FROM ({REJECTED_RECORDS_SQL})"
)

REJECTION_REASONS_SQL = f"""
SELECT year_month, rule, count(*) AS failed_rows, count(*) FILTER (failed_rules NOT LIKE '%,%') AS only_reason_rows,
    count(*) / received * 100 AS failed_pct
FROM (SELECT *, {YEAR_MONTH} AS year_month, unnest(split(failed_rules, ',')) AS rule FROM ({REJECTED_RECORDS_SQL}))
JOIN (SELECT {YEAR_MONTH} AS year_month, count(*) AS received FROM ({RECORDS_SQL}) GROUP BY 1) USING (year_month)
GROUP BY year_month, rule, received
"""

PROCESSING_METRICS_SQL = f"""
WITH volumes AS (
    SELECT processed_year, processing_month, count(*) AS received, count(*) FILTER ({IS_CLEAN}) AS kept
    FROM ({RECORDS_SQL}) WHERE processed_year IS NOT NULL GROUP BY ALL
), checks AS (
    SELECT processed_year, processing_month,
        count(*) - count(duration_minutes) AS no_duration, count(*) - count(avg_speed_kmh) AS no_speed,
        count(*) - count(fare_per_mile) AS no_rate, count(*) - count(tip_percentage) AS no_tip,
        count(*) FILTER (avg_speed_kmh > 200) AS too_fast, count(*) FILTER (duration_minutes > 1440) AS too_long
    FROM ({TRIP_FEATURES_SQL}) GROUP BY ALL
), listed AS (
    SELECT processed_year, processing_month, unnest([
        ('InitialRecords', '', received::DOUBLE),
        ('RecordsWritten', '', kept),
        ('RecordsRemoved', '', received - kept),
        ('DataQualityPercent', '', kept / received * 100),
        ('ProcessingSuccess', '', 1),
        ('FeatureValidation', 'duration_minutes_nulls', no_duration),
        ('FeatureValidation', 'avg_speed_kmh_nulls', no_speed),
        ('FeatureValidation', 'fare_per_mile_nulls', no_rate),
        ('FeatureValidation', 'tip_percentage_nulls', no_tip),
        ('FeatureValidation', 'unreasonable_speed_count', too_fast),
        ('FeatureValidation', 'unreasonable_duration_count', too_long)]) AS metric
    FROM volumes LEFT JOIN checks USING (processed_year, processing_month)
)
SELECT processed_year, processing_month, metric[1] AS metric_name, metric[2] AS check_name,
    coalesce(metric[3], 0) AS metric_value, if(metric_name = 'DataQualityPercent', 'Percent', 'Count') AS unit
FROM listed
"""

RAW_NULL_PROFILE_SQL = f"""
WITH missing AS (
    SELECT {YEAR_MONTH} AS year_month, COLUMNS(* EXCLUDE (source_key, processed_year, processing_month)) IS NULL
    FROM ({RECORDS_SQL})
)
SELECT year_month, column_name, count(*) AS row_count, count(*) FILTER (is_missing) AS null_count,
    null_count / row_count * 100 AS null_pct, null_count = row_count AS absent
FROM (UNPIVOT missing ON COLUMNS(* EXCLUDE (year_month)) INTO NAME column_name VALUE is_missing)
GROUP BY year_month, column_name
"""

MISDATED_TRIPS_SQL = f"""
SELECT processed_year, processing_month,
    ((year(tpep_pickup_datetime) - processed_year::INT) * 12 + month(tpep_pickup_datetime) - processing_month::INT)::INT
        AS month_offset,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY processed_year, processing_month) * 100 AS share_pct,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM ({CLEAN_TRIPS_SQL}) WHERE processed_year IS NOT NULL GROUP BY 1, 2, 3
"""

FEATURE_TABLE_AUDIT_SQL = f"""
WITH trips AS ({FEATURES_WITH_TARGET_SQL}),
nulls AS (SELECT count(*) - count(COLUMNS(*)) FROM (SELECT {PRETRIP_COLUMNS} FROM trips))
SELECT 'total' AS check_name, 'all' AS subject, count(*) AS row_count FROM trips
UNION ALL SELECT 'month', {YEAR_MONTH}, count(*) FROM trips GROUP BY 2
UNION ALL SELECT 'outlier', 'speed', count(*) FROM trips WHERE avg_speed_kmh NOT BETWEEN 1 AND 120
UNION ALL SELECT 'outlier', 'distance', count(*) FROM trips WHERE trip_distance > 100
UNION ALL SELECT 'outlier', 'fare', count(*) FROM trips WHERE target_fare_total > 500
UNION ALL SELECT 'target', 'nonpositive', count(*) FROM trips WHERE target_fare_total <= 0
UNION ALL SELECT 'target', 'missing', count(*) FROM trips WHERE target_fare_total IS NULL
UNION ALL SELECT 'nulls', feature, found FROM (UNPIVOT nulls ON COLUMNS(*) INTO NAME feature VALUE found)
"""

ORPHANS_BY_MONTH_SQL = f"""
SELECT pickup_year, pickup_month, count(*) AS row_count,
    row_number() OVER (ORDER BY count(*) DESC, pickup_year, pickup_month)::INT AS position
FROM ({TRIP_FEATURES_SQL}) WHERE processed_year IS NULL GROUP BY 1, 2 QUALIFY position <= 20
"""

TRIP_OUTLIERS_SQL = f"""
SELECT source_key, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, target_fare_total,
    duration_minutes, avg_speed_kmh, fare_amount, tip_amount,
    avg_speed_kmh NOT BETWEEN 1 AND 120 AS speed_outlier,
    trip_distance > 100 AS distance_outlier,
    coalesce(target_fare_total > 500, false) AS fare_outlier
FROM ({FEATURES_WITH_TARGET_SQL}) WHERE speed_outlier OR distance_outlier OR fare_outlier
"""

OUTLIER_EXAMPLES_SQL = f"""
SELECT replace(flag, '_outlier', '') AS kind,
    row_number() OVER (
        PARTITION BY flag ORDER BY tpep_pickup_datetime DESC, source_key, pulocationid, dolocationid, trip_distance,
            target_fare_total NULLS FIRST, duration_minutes, fare_amount, tip_amount)::INT AS position,
    * EXCLUDE (flag, is_set)
FROM (UNPIVOT ({TRIP_OUTLIERS_SQL}) ON speed_outlier, distance_outlier, fare_outlier INTO NAME flag VALUE is_set)
WHERE is_set QUALIFY position <= 20
"""

TARGET_HISTOGRAM_SQL = f"""
SELECT round(target_fare_total / 5) * 5 + 0.0 AS target_bucket, count(*) AS trip_count
FROM ({CLEAN_TRIPS_SQL}) GROUP BY 1
"""

FEATURE_DRIFT_SQL = f"""
WITH categories AS (
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT {YEAR_MONTH} AS year_month, {PRETRIP_COLUMNS}
        FROM (SELECT * REPLACE (floor(trip_distance) AS trip_distance) FROM ({TRIP_FEATURES_SQL}))
        WHERE processed_year IS NOT NULL)
), shares AS (
    SELECT year_month, feature, category, count(*) / sum(count(*)) OVER (PARTITION BY year_month, feature) AS part
    FROM (UNPIVOT categories ON COLUMNS(* EXCLUDE (year_month)) INTO NAME feature VALUE category) GROUP BY 1, 2, 3
), months AS (
    SELECT year_month, lag(year_month) OVER (ORDER BY year_month) AS previous_month FROM categories GROUP BY 1
), earlier AS (
    SELECT months.year_month, feature, category, part FROM months JOIN shares ON shares.year_month = previous_month
)
SELECT year_month, feature, previous_month,
    sum(abs(coalesce(shares.part, 0) - coalesce(earlier.part, 0))) / 2 AS drift,
    count(*) FILTER (earlier.part IS NULL) AS new_categories
FROM shares FULL JOIN earlier USING (year_month, feature, category) JOIN months USING (year_month)
WHERE previous_month IS NOT NULL GROUP BY 1, 2, 3
"""

BUSIEST_PICKUP_ZONES_SQL = f"""
SELECT borough, period,
    row_number() OVER (PARTITION BY borough, period ORDER BY count(*) DESC, locationid)::INT AS position,
    locationid, zone_name, count(*) AS pickups
FROM (SELECT pulocationid, unnest(['all', strftime(tpep_pickup_datetime, '%Y-%m')]) AS period FROM ({CLEAN_TRIPS_SQL}))
JOIN zone_lookup ON locationid = pulocationid
WHERE borough IS NOT NULL GROUP BY borough, period, locationid, zone_name QUALIFY position <= 10
"""

EXAMPLE_ANSWERS_SQL = f"""
SELECT 1 AS statement_no, row_number() OVER (ORDER BY count(*) DESC, borough NULLS FIRST, pickup_hour)::INT AS row_no,
    'ok' AS status, json_object('borough', borough, 'pickup_hour', pickup_hour, 'trips', count(*))::VARCHAR AS row_json
FROM ({TRIP_FEATURES_SQL}) JOIN zone_lookup ON locationid = pulocationid
GROUP BY borough, pickup_hour QUALIFY row_no <= 100
UNION ALL SELECT 2, 0, 'refused', NULL
"""
