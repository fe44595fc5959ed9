"""Measure drift in the fare model's features between consecutive source months."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, get, lit, posexplode

from flagfall.functions.keys import has_source_month, source_month_label
from flagfall.operators.features import SEASON_MONTHS
from flagfall.operators.relational import broadcast_if_small
from flagfall.schemas import PRETRIP_FEATURES
from flagfall.sources.scratch import materialize, create_small_df

# Features are compared as integer categories, so these two need binning or encoding first.
CATEGORY_SQL = {
    "trip_distance": "floor(trip_distance)",
    "season": f"array_position(array{tuple(SEASON_MONTHS)}, season)",
}


def compute_feature_drift(features: DataFrame) -> DataFrame:
    """Compute each pre-trip feature's total variation distance between consecutive non-empty months.

    ``drift`` ranges from 0 (identical distributions) to 1 (disjoint distributions). The trips are read
    once and aggregated by month, feature and category; the comparison uses only those counts.
    """
    categories_sql = ", ".join(
        f"bigint({CATEGORY_SQL.get(name, name)})" for name in PRETRIP_FEATURES
    )
    counts = materialize(
        features.filter(has_source_month())
        .select(
            source_month_label().alias("counted_month"),
            expr(f"array({categories_sql}) AS categories"),
        )
        .select(
            "counted_month", posexplode("categories").alias("feature_no", "category")
        )
        .groupBy("counted_month", "feature_no", "category")
        .count()
    )
    category_changes = (
        counts.join(
            broadcast_if_small(_pair_consecutive_months(counts)), "counted_month"
        )
        .groupBy("year_month", "previous_month", "feature_no", "category")
        .agg(
            expr(
                "sum(IF(counted_month = year_month, 1, -1) * count / month_rows) AS share_change"
            ),
            expr("bool_and(counted_month = year_month) AS is_new"),
        )
    )
    feature_name = get(lit(list(PRETRIP_FEATURES)), "feature_no").alias("feature")
    return category_changes.groupBy("year_month", feature_name, "previous_month").agg(
        expr("least(sum(abs(share_change)) / 2, 1) AS drift"),
        count_if("is_new").alias("new_categories"),
    )


def _pair_consecutive_months(counts: DataFrame) -> DataFrame:
    """Return two rows per pair of consecutive months: one for each month, with its row count."""
    monthly_row_counts = dict(
        counts.filter("feature_no = 0").groupBy("counted_month").sum("count").collect()
    )
    pair_records = [
        {
            "year_month": month,
            "previous_month": previous_month,
            "counted_month": counted_month,
            "month_rows": monthly_row_counts[counted_month],
        }
        for previous_month, month in pairwise(sorted(monthly_row_counts))
        for counted_month in (previous_month, month)
    ]
    schema = "year_month string, previous_month string, counted_month string, month_rows bigint"
    return create_small_df(counts.sparkSession, pair_records, schema)
