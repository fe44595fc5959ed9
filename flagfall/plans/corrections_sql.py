"""DuckDB reference queries that independently compute the ``plans.corrections`` results from the input tables."""

from flagfall.plans.trips_sql import (
    CLEAN_TRIPS_SQL,
    IS_CLEAN,
    RECORD_COLUMNS,
    YEAR_MONTH,
)

STORED_TRIPS_SQL = f"SELECT *, {YEAR_MONTH} AS year_month FROM ({CLEAN_TRIPS_SQL})"

DELIVERED_RECORDS_SQL = f"""
SELECT *, {YEAR_MONTH} AS year_month FROM (SELECT {RECORD_COLUMNS} FROM redelivered_trips)
WHERE processed_year IS NOT NULL
"""

CORRECTED_TRIPS_SQL = f"""
WITH delivered AS ({DELIVERED_RECORDS_SQL})
SELECT * FROM ({STORED_TRIPS_SQL}) WHERE year_month NOT IN (SELECT year_month FROM delivered)
UNION ALL BY NAME
SELECT *, total_amount - tip_amount AS target_fare_total FROM delivered
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY year_month) AND {IS_CLEAN}
"""

REDELIVERY_PREVIEW_SQL = f"""
WITH earlier AS (SELECT * EXCLUDE (source_key, target_fare_total) FROM ({STORED_TRIPS_SQL})),
later AS (SELECT * EXCLUDE (source_key, target_fare_total, delivered_at) FROM ({CORRECTED_TRIPS_SQL})),
kept AS (SELECT year_month, count(*) AS n FROM (FROM earlier INTERSECT ALL FROM later) GROUP BY 1),
added AS (SELECT year_month, count(*) AS n FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY 1),
removed AS (SELECT year_month, count(*) AS n FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY 1)
SELECT year_month, delivered_at, coalesce(kept.n, 0) AS unchanged_rows, coalesce(added.n, 0) AS added_rows,
    coalesce(removed.n, 0) AS removed_rows, 2 * added_rows + unchanged_rows < removed_rows AS suspicious
FROM (SELECT year_month, max(delivered_at) AS delivered_at FROM ({DELIVERED_RECORDS_SQL}) GROUP BY 1)
LEFT JOIN kept USING (year_month) LEFT JOIN added USING (year_month) LEFT JOIN removed USING (year_month)
"""

REPLACED_MONTHS_SQL = f"""
WITH sent AS (
    SELECT year_month, count(DISTINCT delivered_at) AS n, max(delivered_at) AS last_delivered_at
    FROM ({DELIVERED_RECORDS_SQL}) GROUP BY 1
), earlier AS (SELECT year_month, count(*) AS n FROM ({STORED_TRIPS_SQL}) GROUP BY 1),
later AS (SELECT year_month, count(*) AS n, sum(total_amount) AS amount FROM ({CORRECTED_TRIPS_SQL}) GROUP BY 1)
SELECT year_month, coalesce(sent.n, 0) AS deliveries, last_delivered_at, coalesce(earlier.n, 0) AS rows_before,
    coalesce(later.n, 0) AS rows_after, coalesce(amount, 0) AS total_amount_after
FROM sent FULL JOIN earlier USING (year_month) LEFT JOIN later USING (year_month)
"""

# Lower median distance, cast to decimal before rounding so that 1.005 rounds to 1.01.
ROUNDED_MEDIAN_DISTANCE = (
    "round(quantile_disc(trip_distance, 0.5)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE"
)

ZONE_PAIR_CHANGES_SQL = f"""
WITH earlier AS (
    SELECT pulocationid, dolocationid, count(*) AS n, {ROUNDED_MEDIAN_DISTANCE} AS miles
    FROM ({STORED_TRIPS_SQL}) GROUP BY 1, 2
), later AS (
    SELECT pulocationid, dolocationid, count(*) AS n, {ROUNDED_MEDIAN_DISTANCE} AS miles
    FROM ({CORRECTED_TRIPS_SQL}) GROUP BY 1, 2
)
SELECT pulocationid, dolocationid,
    CASE WHEN earlier.n IS NULL THEN 'added' WHEN later.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(earlier.n, 0) AS trips_before, coalesce(later.n, 0) AS trips_after,
    earlier.miles AS distance_before, later.miles AS distance_after,
    trips_before >= 10 AS reliable_before, trips_after >= 10 AS reliable_after
FROM earlier FULL JOIN later USING (pulocationid, dolocationid)
WHERE trips_before <> trips_after OR distance_before <> distance_after
"""

DELETED_ORPHANS_SQL = f"""
SELECT source_key, count(*) AS rows_before, count(*) - count(processed_year) AS rows_deleted,
    count(processed_year) AS rows_after
FROM ({CLEAN_TRIPS_SQL}) GROUP BY 1
"""
