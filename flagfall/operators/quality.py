"""Data quality reports for raw data: volumes, rule failures, missing columns and incorrect dates.

Each report scans the records once and aggregates them by source file. The source month is then parsed
from the few aggregated keys rather than from every record.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    split,
)

from flagfall.functions.keys import BUCKET, has_source_month, source_month_label
from flagfall.functions.numbers import percent, quote_identifier
from flagfall.operators.cleaning import (
    DEFAULT_RULES,
    QualityRules,
    with_finite_numbers,
    with_source_month,
)
from flagfall.operators.features import with_duration, with_rates
from flagfall.schemas import PICKUP_TIME, SOURCE_MONTH

# Checks on the features of clean trips. They are report-only and do not drop rows.
FEATURE_CHECKS = {
    "duration_minutes_nulls": "duration_minutes IS NULL",
    "avg_speed_kmh_nulls": "avg_speed_kmh IS NULL",
    "fare_per_mile_nulls": "fare_per_mile IS NULL",
    "tip_percentage_nulls": "tip_percentage IS NULL",
    "unreasonable_speed_count": "avg_speed_kmh > 200",
    "unreasonable_duration_count": "duration_minutes > 1440",
}

# Monthly volume metrics: name -> (SQL expression, unit).
VOLUME_METRICS = {
    "InitialRecords": ("initial_records", "Count"),
    "RecordsWritten": ("final_records", "Count"),
    "RecordsRemoved": ("initial_records - final_records", "Count"),
    "DataQualityPercent": ("final_records / initial_records * 100", "Percent"),
    "ProcessingSuccess": ("1", "Count"),
}


def count_by_file(
    raw_trips: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count records, clean trips and ``FEATURE_CHECKS`` violations for each file that has a source month."""
    records = with_rates(
        with_duration(
            with_finite_numbers(raw_trips.withColumn("is_clean", rules.passed()))
        )
    )
    file_counts = records.groupBy("source_key").agg(
        count("*").alias("initial_records"),
        count_if("is_clean").alias("final_records"),
        *[
            expr(f"count_if(is_clean AND {check}) AS {name}")
            for name, check in FEATURE_CHECKS.items()
        ],
    )
    return with_source_month(file_counts).filter(has_source_month())


def count_by_month(file_counts: DataFrame) -> DataFrame:
    """Aggregate ``count_by_file`` output by source month."""
    count_cols = ("initial_records", "final_records", *FEATURE_CHECKS)
    return file_counts.groupBy(*SOURCE_MONTH).agg(
        *[expr(f"sum({name}) AS {name}") for name in count_cols]
    )


def processing_metrics(file_counts: DataFrame) -> DataFrame:
    """Convert ``count_by_file`` output to eleven long-format metrics per source month for dashboards and alarms."""
    metrics = [
        (name, "", formula, unit) for name, (formula, unit) in VOLUME_METRICS.items()
    ]
    metrics += [
        ("FeatureValidation", check, check, "Count") for check in FEATURE_CHECKS
    ]
    stack_args = ", ".join(
        f"'{name}', '{check}', double({formula}), '{unit}'"
        for name, check, formula, unit in metrics
    )
    return count_by_month(file_counts).selectExpr(
        *SOURCE_MONTH,
        f"stack({len(metrics)}, {stack_args}) AS (metric_name, check_name, metric_value, unit)",
    )


def build_run_summaries(
    file_counts: DataFrame, run_time: datetime, bucket: str = BUCKET
) -> DataFrame:
    """Convert ``count_by_file`` output to processing log records."""
    return file_counts.select(
        concat(lit(f"{bucket}/"), "source_key").alias("source_file"),
        lit(run_time.astimezone(UTC).isoformat()).alias("processing_date"),
        "initial_records",
        "final_records",
        lit(True).alias("success"),
    )


def summarize_rejection_reasons(
    raw_trips: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the count and percentage of records that fail each rule, per source month.

    ``only_reason_rows`` counts records that fail no other rule, so relaxing this rule would recover them.
    """
    file_counts = raw_trips.groupBy(
        "source_key", rules.failed().alias("failed_rules")
    ).count()
    return (
        with_source_month(file_counts)
        .groupBy(source_month_label(), "failed_rules")
        .agg(F.sum("count").alias("records"))
        .withColumn(
            "month_records", F.sum("records").over(Window.partitionBy("year_month"))
        )
        .filter("failed_rules <> ''")
        .withColumn("rule", explode(split("failed_rules", ",")))
        .groupBy("year_month", "rule")
        .agg(
            F.sum("records").alias("failed_rows"),
            expr("sum(IF(failed_rules = rule, records, 0)) AS only_reason_rows"),
            percent(F.sum("records"), F.max("month_records")).alias("failed_pct"),
        )
    )


def profile_nulls(raw_trips: DataFrame) -> DataFrame:
    """Count null, NaN and infinite values per source month and raw column.

    ``absent`` flags a column with no values, which usually means it was missing from that month's file.
    """
    data_cols = [name for name in raw_trips.columns if name != "source_key"]
    file_counts = (
        with_finite_numbers(raw_trips)
        .groupBy("source_key")
        .agg(
            count("*").alias("row_count"),
            *[count(quote_identifier(name)).alias(name) for name in data_cols],
        )
        .unpivot(["source_key", "row_count"], None, "column_name", "filled")
    )
    return (
        with_source_month(file_counts)
        .groupBy(source_month_label(), lower("column_name").alias("column_name"))
        .agg(
            F.sum("row_count").alias("row_count"),
            expr("sum(row_count - filled) AS null_count"),
        )
        .withColumns(
            {
                "null_pct": percent("null_count", "row_count"),
                "absent": expr("null_count = row_count"),
            }
        )
    )


def count_trips_by_month_offset(trips: DataFrame) -> DataFrame:
    """Count trips by source month and the pickup's offset from it in calendar months."""
    year_col, month_col = SOURCE_MONTH
    pickup_month = expr(
        f"year({PICKUP_TIME}) * 12 + month({PICKUP_TIME}) AS pickup_month_no"
    )
    file_counts = trips.groupBy("source_key", pickup_month).agg(
        count("*").alias("trips"),
        F.min(PICKUP_TIME).alias("first"),
        F.max(PICKUP_TIME).alias("last"),
    )
    offset_counts = (
        with_source_month(file_counts)
        .filter(has_source_month())
        .groupBy(
            *SOURCE_MONTH,
            expr(
                f"pickup_month_no - (int({year_col}) * 12 + int({month_col})) AS month_offset"
            ),
        )
        .agg(
            F.sum("trips").alias("trip_count"),
            F.min("first").alias("first_pickup"),
            F.max("last").alias("last_pickup"),
        )
    )
    share_pct = percent(
        "trip_count", F.sum("trip_count").over(Window.partitionBy(*SOURCE_MONTH))
    ).alias("share_pct")
    return offset_counts.select(
        *SOURCE_MONTH,
        "month_offset",
        "trip_count",
        share_pct,
        "first_pickup",
        "last_pickup",
    )
