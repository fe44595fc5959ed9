"""Profile the stored trips before model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    inline,
    lit,
    month,
    percentile_approx,
    struct,
    trunc,
    when,
    year,
)

from flagfall.functions.keys import has_source_month, source_month_label
from flagfall.functions.numbers import round_half_away
from flagfall.operators.cleaning import with_target
from flagfall.operators.relational import top, top_n_per_group
from flagfall.schemas import (
    PICKUP_TIME,
    PICKUP_ZONE,
    PRETRIP_FEATURES,
    SOURCE_MONTH,
    TARGET,
    ZONE_PAIR,
    Month,
)
from flagfall.sources.scratch import create_small_df

# Rules for trips that pass cleaning but are still implausible.
OUTLIER_RULES = {
    "speed": "avg_speed_kmh > 120 OR avg_speed_kmh < 1",
    "distance": "trip_distance > 100",
    "fare": f"{TARGET} > 500",
}
OUTLIER_COLUMNS = (
    "source_key",
    PICKUP_TIME,
    *ZONE_PAIR,
    "trip_distance",
    TARGET,
    "duration_minutes",
    "avg_speed_kmh",
    "fare_amount",
    "tip_amount",
)

# SQL predicates for the rows the audit counts, keyed by (check, subject).
AUDIT_CHECKS = {
    ("total", "all"): "true",
    **{("outlier", kind): rule for kind, rule in OUTLIER_RULES.items()},
    ("target", "nonpositive"): f"{TARGET} <= 0",
    ("target", "missing"): f"{TARGET} IS NULL",
    **{("nulls", feature): f"{feature} IS NULL" for feature in PRETRIP_FEATURES},
}

# Fee columns that are missing from some monthly files.
FEE_COLUMNS = {
    "congestion": "congestion_surcharge",
    "airport": "airport_fee",
    "cbd": "cbd_congestion_fee",
}

BUCKET_WIDTH_DOLLARS = 5.0
TARGET_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}

# An approximate quantile of n values has a rank error of at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000


def get_latest_month(df: DataFrame) -> Month | None:
    """Return the latest source month present, ignoring orphans (rows without a source month)."""
    latest = (
        df.select(*SOURCE_MONTH)
        .distinct()
        .orderBy(*[desc_nulls_last(name) for name in SOURCE_MONTH])
        .first()
    )
    return Month(*latest) if latest and latest[0] is not None else None


def aggregate_audit_checks(features: DataFrame) -> DataFrame:
    """Pre-aggregate ``row_count`` and ``AUDIT_CHECKS`` at the grain the audit reports need.

    Trips are grouped by source month, target bucket and, for orphans, pickup month. A single scan of the feature
    table therefore serves ``summarize_audit_counts``, ``target_histogram`` and ``orphans_by_month``.
    """
    checks_sql = ", ".join(
        f"named_struct('check_name', '{check}', 'subject', '{subject}', 'row_count', count_if({rule}))"
        for (check, subject), rule in AUDIT_CHECKS.items()
    )
    orphan_month = when(~has_source_month(), trunc(PICKUP_TIME, "month")).alias(
        PICKUP_TIME
    )
    grouped = with_target(features).groupBy(
        *SOURCE_MONTH, _target_bucket().alias(TARGET), orphan_month
    )
    return grouped.agg(
        count("*").alias("row_count"), expr(f"array({checks_sql}) AS checks")
    )


def summarize_audit_counts(aggregates: DataFrame) -> DataFrame:
    """Summarize ``aggregate_audit_checks`` output into row counts per source month and ``AUDIT_CHECKS`` totals."""
    month_entry = struct(
        lit("month").alias("check_name"),
        source_month_label().alias("subject"),
        "row_count",
    )
    zero_counts = create_small_df(
        aggregates.sparkSession,
        [
            {"check_name": check, "subject": subject, "row_count": 0}
            for check, subject in AUDIT_CHECKS
        ],
        "check_name string, subject string, row_count bigint",
    )
    return (
        aggregates.select(inline(array_append("checks", month_entry)))
        .unionByName(zero_counts)
        .groupBy("check_name", "subject")
        .agg(F.sum("row_count").alias("row_count"))
    )


def outliers(trips: DataFrame) -> DataFrame:
    """Return trips that match any of the ``OUTLIER_RULES``. The input must include the speed and target columns."""
    flags = [
        f"coalesce({rule}, false) AS {kind}_outlier"
        for kind, rule in OUTLIER_RULES.items()
    ]
    return trips.filter(" OR ".join(OUTLIER_RULES.values())).selectExpr(
        *OUTLIER_COLUMNS, *flags
    )


def outlier_examples(trips: DataFrame, limit: int = 20) -> DataFrame:
    """Return the ``limit`` most recent ``outliers`` of each ``kind`` for manual review."""
    kinds = array_compact(
        array(*[when(col(f"{kind}_outlier"), kind) for kind in OUTLIER_RULES])
    )
    outliers_by_kind = outliers(trips).select(
        explode(kinds).alias("kind"), *OUTLIER_COLUMNS
    )
    latest = top_n_per_group(
        outliers_by_kind, ["kind"], limit, desc(PICKUP_TIME), *OUTLIER_COLUMNS
    )
    return latest.select("kind", "position", *OUTLIER_COLUMNS)


def target_summary(trips: DataFrame) -> DataFrame:
    """Return one row with the target's count, minimum, maximum and approximate ``TARGET_QUANTILES``."""
    summary = trips.agg(
        count(TARGET).alias("target_count"),
        F.min(TARGET).alias("min_target"),
        percentile_approx(
            TARGET, list(TARGET_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max(TARGET).alias("max_target"),
    )
    quantiles = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(TARGET_QUANTILES)
    ]
    return summary.selectExpr("target_count", "min_target", *quantiles, "max_target")


def _target_bucket() -> Column:
    return round_half_away(col(TARGET) / BUCKET_WIDTH_DOLLARS) * BUCKET_WIDTH_DOLLARS


def target_histogram(trips: DataFrame, weight: str | None = None) -> DataFrame:
    """Count trips by target, rounded to the nearest multiple of ``BUCKET_WIDTH_DOLLARS``.

    Null targets form a null bucket. Each row counts as one trip unless a ``weight`` column is given.
    """
    return trips.groupBy(_target_bucket().alias("target_bucket")).agg(
        F.sum(weight or lit(1)).alias("trip_count")
    )


def orphans_by_month(
    trips: DataFrame, limit: int = 20, weight: str | None = None
) -> DataFrame:
    """Return the top pickup months among rows without a source month, by row count or total ``weight``."""
    monthly_counts = (
        trips.filter(~has_source_month())
        .groupBy(
            year(PICKUP_TIME).alias("pickup_year"),
            month(PICKUP_TIME).alias("pickup_month"),
        )
        .agg(F.sum(weight or lit(1)).alias("row_count"))
    )
    return top(monthly_counts, limit, desc("row_count"), "pickup_year", "pickup_month")


def compute_control_totals(features: DataFrame) -> DataFrame:
    """Compute control totals per source file and pickup zone to reconcile a load with its source."""
    return features.groupBy("source_key", PICKUP_ZONE, *SOURCE_MONTH).agg(
        count("*").alias("trip_count"),
        F.sum("is_airport_trip").alias("airport_trips"),
        F.sum("duration_minutes").alias("total_minutes"),
        F.sum("fare_amount").alias("total_fare"),
    )


def compute_fee_coverage(trips: DataFrame) -> DataFrame:
    """Compute each fee's non-null count and total per source month. The total is null if all values are null."""
    fees = trips.withColumns(
        {
            name: lit(None).cast("double")
            for name in FEE_COLUMNS.values()
            if name not in trips.columns
        }
    )
    return fees.groupBy(*SOURCE_MONTH).agg(
        count("*").alias("row_count"),
        F.sum("passenger_count").alias("passengers"),
        *[count(name).alias(f"{fee}_rows") for fee, name in FEE_COLUMNS.items()],
        *[F.sum(name).alias(f"{fee}_total") for fee, name in FEE_COLUMNS.items()],
    )
