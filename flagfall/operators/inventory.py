"""Report landed and missing files from a bucket's object listing."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    lit,
    regexp_extract,
    when,
)

from flagfall.functions import keys
from flagfall.functions.clock import month_label
from flagfall.functions.numbers import total
from flagfall.operators import arrivals, quality
from flagfall.operators.relational import broadcast_if_small


def filter_to_month_folders(listing: DataFrame) -> DataFrame:
    """Return the objects under ``AREA/year=dddd/month=dd/``, with ``area`` and ``year_month`` parsed from the key."""
    area, year, month = (
        regexp_extract("object_key", keys.MONTH_FOLDER_PATTERN, group)
        for group in (1, 2, 3)
    )
    return listing.filter(
        col("object_key").rlike(keys.MONTH_FOLDER_PATTERN)
    ).withColumns({"area": area, "year_month": concat_ws("-", year, month)})


def build_month_inventory(listing: DataFrame) -> DataFrame:
    """Summarize each month folder's object count and the count, size and readability of its Parquet files."""
    is_parquet = col("object_key").endswith(keys.PARQUET_SUFFIX)
    return (
        filter_to_month_folders(listing)
        .groupBy("area", "year_month")
        .agg(
            count("*").alias("object_count"),
            count_if(is_parquet).alias("parquet_files"),
            total(when(is_parquet, col("size_bytes"))).alias("parquet_bytes"),
            count_if(is_parquet & isnull("footer_columns")).alias("unreadable_files"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def missing_months(
    listing: DataFrame, as_of: date, lag_months: int = 2, lookback_months: int = 18
) -> DataFrame:
    """Return the month and backfill object key of each expected file missing from both landing areas.

    Data is published with a delay of ``lag_months``; the latest ``lookback_months`` published months are expected.
    """
    month_date = add_months(lit(as_of), (-lag_months - col("id")).cast("int"))
    expected_files = listing.sparkSession.range(
        lookback_months, numPartitions=1
    ).select(
        month_label(month_date).alias("year_month"),
        explode(
            array(
                *[keys.trip_file_key(area, month_date) for area in keys.LANDING_AREAS]
            )
        ).alias("object_key"),
        keys.trip_file_key(keys.HISTORICAL_AREA, month_date).alias("backfill_key"),
    )
    # Inner join first so the few expected keys can be broadcast to filter the listing without a shuffle.
    landed_months = listing.join(
        broadcast_if_small(expected_files), "object_key"
    ).select("year_month")
    missing_files = expected_files.join(landed_months, "year_month", "left_anti")
    return missing_files.filter(col("object_key") == col("backfill_key")).select(
        "year_month", "object_key"
    )


def reconcile_months(
    listing: DataFrame, events: DataFrame, raw: DataFrame
) -> DataFrame:
    """Reconcile landed files, job triggers and loaded rows per month, reporting ingestion status in ``state``."""
    landed_files = (
        filter_to_month_folders(listing)
        .filter(
            col("area").isin(*keys.LANDING_AREAS)
            & col("object_key").endswith(keys.PARQUET_SUFFIX)
        )
        .selectExpr("year_month", "1 AS landed_files")
    )
    job_triggers = arrivals.triggers(events).selectExpr(
        "concat_ws('-', source_year, source_month) AS year_month", "1 AS trigger_count"
    )
    loaded_row_counts = quality.count_by_file(raw).select(
        keys.source_month_label(),
        col("initial_records").alias("raw_rows"),
        col("final_records").alias("clean_rows"),
    )
    stage_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [landed_files, job_triggers, loaded_row_counts],
    )
    monthly_counts = stage_counts.groupBy("year_month").agg(
        *[total(name).alias(name) for name in stage_counts.columns[1:]]
    )
    return monthly_counts.withColumn(
        "state",
        when(col("clean_rows") > 0, "loaded")
        .when(col("raw_rows") > 0, "all_rejected")
        .when(col("landed_files") == 0, "no_file")
        .when(col("trigger_count") > 0, "triggered")
        .otherwise("landed"),
    )
