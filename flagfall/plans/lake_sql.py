"""Independent DuckDB reference queries for ``plans.lake``, run against the input tables."""

from flagfall.plans.trips_sql import IS_CLEAN, RECORDS_SQL, YEAR_MONTH

ROUTED_ARRIVALS_SQL = """
WITH events AS (
    SELECT DISTINCT event_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS body FROM arrival_events
), fields AS (
    SELECT event_id, received_at,
        if(json_type(body, '$.detail.bucket.name') = 'VARCHAR', body ->> '$.detail.bucket.name', NULL) AS bucket,
        if(json_type(body, '$.detail.object.key') = 'VARCHAR', body ->> '$.detail.object.key', NULL) AS object_key,
        body ->> '$."detail-type"' AS kind
    FROM events
)
SELECT event_id, received_at, bucket, object_key,
    CASE WHEN coalesce(bucket, '') = '' OR coalesce(object_key, '') = '' THEN 'invalid_event'
        WHEN (kind = 'Object Created' AND bucket = 'trip-lake' AND object_key LIKE 'raw/%') IS NOT TRUE THEN 'ignored'
        WHEN NOT (contains(object_key, 'yellow_tripdata') AND ends_with(object_key, '.parquet')) THEN 'skipped'
        WHEN NOT (regexp_matches(object_key, 'year=[0-9]{4}') AND regexp_matches(object_key, 'month=[0-9]{2}'))
            THEN 'invalid_key'
        ELSE 'process' END AS action,
    if(action = 'process', regexp_extract(object_key, 'year=([0-9]{4})', 1), NULL) AS source_year,
    if(action = 'process', regexp_extract(object_key, 'month=([0-9]{2})', 1), NULL) AS source_month
FROM fields
"""

MISSING_MONTHS_SQL = """
SELECT strftime(first_day, '%Y-%m') AS year_month,
    strftime(first_day, 'historical/year=%Y/month=%m/yellow_tripdata_%Y-%m.parquet') AS object_key
FROM generate_series(DATE '2024-05-01', DATE '2025-10-01', INTERVAL 1 MONTH) AS expected(first_day)
WHERE NOT EXISTS (
    FROM lake_files WHERE lake_files.object_key IN (
        strftime(first_day, 'raw/year=%Y/month=%m/yellow_tripdata_%Y-%m.parquet'),
        strftime(first_day, 'historical/year=%Y/month=%m/yellow_tripdata_%Y-%m.parquet')))
"""

FOLDER_OBJECTS_SQL = """
SELECT *, split_part(object_key, '/', 1) AS area,
    split_part(object_key, '/', 2)[6:] || '-' || split_part(object_key, '/', 3)[7:] AS year_month,
    ends_with(object_key, '.parquet') AS is_parquet
FROM lake_files WHERE regexp_matches(object_key, '^[^/]+/year=[0-9]{4}/month=[0-9]{2}/')
"""

MONTH_INVENTORY_SQL = f"""
SELECT area, year_month, count(*) AS object_count, count(*) FILTER (is_parquet) AS parquet_files,
    sum(if(is_parquet, size_bytes, 0))::BIGINT AS parquet_bytes,
    count(*) FILTER (is_parquet AND footer_columns IS NULL) AS unreadable_files, max(modified_at) AS last_modified
FROM ({FOLDER_OBJECTS_SQL}) GROUP BY area, year_month
"""

RECONCILED_MONTHS_SQL = f"""
WITH landed AS (
    SELECT year_month, count(*) AS n FROM ({FOLDER_OBJECTS_SQL})
    WHERE is_parquet AND area IN ('raw', 'historical') GROUP BY 1
), triggered AS (
    SELECT source_year || '-' || source_month AS year_month, count(*) AS n FROM ({ROUTED_ARRIVALS_SQL})
    WHERE action = 'process' GROUP BY 1
), loaded AS (
    SELECT {YEAR_MONTH} AS year_month, count(*) AS n, count(*) FILTER ({IS_CLEAN}) AS kept FROM ({RECORDS_SQL})
    WHERE processed_year IS NOT NULL GROUP BY 1
)
SELECT year_month, coalesce(landed.n, 0) AS landed_files, coalesce(triggered.n, 0) AS trigger_count,
    coalesce(loaded.n, 0) AS raw_rows, coalesce(kept, 0) AS clean_rows,
    CASE WHEN clean_rows > 0 THEN 'loaded' WHEN raw_rows > 0 THEN 'all_rejected' WHEN landed_files = 0 THEN 'no_file'
        WHEN trigger_count > 0 THEN 'triggered' ELSE 'landed' END AS state
FROM landed FULL JOIN triggered USING (year_month) FULL JOIN loaded USING (year_month)
"""

SCHEMA_PRESENCE_SQL = f"""
WITH readable AS (
    SELECT area, year_month, [field.column_name FOR field IN footer_columns] AS listed
    FROM ({FOLDER_OBJECTS_SQL}) WHERE footer_columns IS NOT NULL
), area_columns AS (SELECT DISTINCT area, unnest(listed) AS column_name FROM readable)
SELECT area, year_month, column_name, count(*) AS file_count,
    count(*) FILTER (list_contains(listed, column_name)) AS files_with_column,
    files_with_column > 0 AS present, files_with_column = file_count AS complete
FROM readable JOIN area_columns USING (area) WHERE column_name IS NOT NULL GROUP BY 1, 2, 3
"""

SCHEMA_GAPS_SQL = f"""
SELECT column_name, string_agg(year_month, ',' ORDER BY year_month) AS missing_months, count(*)::INT AS missing_count,
    column_name = 'cbd_congestion_fee' AND missing_months = '2024-12' AS documented
FROM ({SCHEMA_PRESENCE_SQL}) WHERE area = 'historical' AND NOT present GROUP BY column_name
"""

SCHEMA_TYPE_DRIFT_SQL = f"""
SELECT column_name, data_type, lower(column_name) AS canonical_name, count(DISTINCT object_key) AS file_count,
    min(year_month) AS first_month, max(year_month) AS last_month,
    count(*) OVER (PARTITION BY lower(column_name))::INT AS variant_count
FROM (
    SELECT object_key, year_month, unnest(footer_columns, recursive := true) FROM ({FOLDER_OBJECTS_SQL})
    WHERE area IN ('raw', 'historical'))
WHERE column_name IS NOT NULL AND data_type IS NOT NULL GROUP BY column_name, data_type QUALIFY variant_count > 1
"""
