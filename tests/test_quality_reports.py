import math
from datetime import UTC, datetime

import pytest

from flagfall.jobs import audits, ingest
from flagfall.operators import profiling, quality
from flagfall.operators.cleaning import with_target
from flagfall.operators.drift import compute_feature_drift
from flagfall.plans import trips as plans
from flagfall.schemas import Month
from tests.builders import (
    make_clean_df,
    column,
    make_features_df,
    make_source_key,
    make_raw_df,
    rows,
    trip,
)


def test_month_without_clean_trips_reports_all_metrics(spark):
    metrics_df = quality.processing_metrics(
        quality.count_by_file(make_raw_df(spark, [trip(trip_distance=0.0, seconds=0)]))
    )
    values = {
        (name, check): value
        for name, check, value in rows(
            metrics_df, "metric_name", "check_name", "metric_value"
        )
    }
    assert len(values) == 11
    nonzero_metrics = {name for (name, _), value in values.items() if value}
    assert nonzero_metrics == {"InitialRecords", "RecordsRemoved", "ProcessingSuccess"}


def test_logs_one_summary_per_file_with_month_in_source_key(spark, warehouse):
    second_key = make_source_key("2025-01", suffix="_b")
    records = [
        trip(),
        trip(),
        trip(seconds=0),
        trip(seconds=0, source_key=second_key),
        trip(source_key="legacy/a.parquet"),
    ]
    started_at = datetime.now(UTC)
    summaries_df = ingest.log_summaries(
        warehouse, quality.count_by_file(make_raw_df(spark, records))
    )
    assert rows(summaries_df.drop("processing_date")) == [
        (f"trip-lake/{make_source_key('2025-01')}", 3, 2, True),
        (f"trip-lake/{second_key}", 1, 0, True),
    ]
    assert (
        started_at
        <= datetime.fromisoformat(summaries_df.first().processing_date)
        <= datetime.now(UTC)
    )


def test_run_summaries_reconcile_with_clean_trip_count(spark, odd_dir):
    logged_count = sum(column(plans.run_summaries(spark, odd_dir), "final_records"))
    assert (
        logged_count
        == plans.clean_trips(spark, odd_dir)
        .filter("processed_year IS NOT NULL")
        .count()
    )


def test_rejection_reasons_distinguish_single_and_multiple_check_failures(spark):
    records = [
        trip(),
        trip(seconds=0),
        trip(seconds=0, trip_distance=None),
        trip(seconds=0),
    ]
    assert rows(quality.summarize_rejection_reasons(make_raw_df(spark, records))) == [
        ("2025-01", "distance", 1, 0, 25.0),
        ("2025-01", "time_order", 3, 2, 75.0),
    ]


def test_null_profile_counts_nan_but_not_zero_or_empty_string(spark):
    profile_df = quality.profile_nulls(
        make_raw_df(spark, [trip(tip_amount=math.nan, store_and_fwd_flag=""), trip()])
    )
    stats_by_column = {
        name: stats
        for name, *stats in rows(
            profile_df, "column_name", "null_count", "null_pct", "absent"
        )
    }
    assert stats_by_column["tip_amount"] == [1, 50.0, False]
    assert (
        stats_by_column["store_and_fwd_flag"]
        == stats_by_column["tolls_amount"]
        == [0, 0.0, False]
    )
    assert stats_by_column["airport_fee"] == [2, 100.0, True]


def test_histogram_rounds_to_nearest_bucket_with_ties_away_from_zero(spark):
    tips = [12 - target for target in (2.49, -2.49, 2.5, -2.5)] + [None]
    histogram_df = profiling.target_histogram(
        make_clean_df(spark, [trip(tip_amount=tip) for tip in tips])
    )
    assert rows(histogram_df) == [(None, 1), (-5.0, 1), (0.0, 2), (5.0, 1)]


def test_values_at_threshold_are_not_outliers(spark):
    records = [
        trip(trip_distance=100.0, seconds=7200, total_amount=500.0),
        trip(trip_distance=100.5, seconds=60, total_amount=500.5),
        trip(seconds=0.5, tip_amount=None),
    ]
    outliers_df = profiling.outliers(with_target(make_features_df(spark, records)))
    flag_columns = ("speed_outlier", "distance_outlier", "fare_outlier")
    assert rows(outliers_df, *flag_columns) == [
        (True, False, False),
        (True, True, True),
    ]


def test_target_quantiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    targets = column(
        plans.clean_trips(spark, medium_dir).dropna(subset="target_fare_total"),
        "target_fare_total",
    )
    summary = plans.target_summary(spark, medium_dir).first()
    rank_tolerance = 1 + len(targets) // 10_000
    assert (summary.target_count, summary.min_target, summary.max_target) == (
        len(targets),
        targets[0],
        targets[-1],
    )
    for name, quantile in profiling.TARGET_QUANTILES.items():
        index = math.ceil(quantile * len(targets)) - 1
        assert (
            summary[name]
            in targets[index - rank_tolerance : index + rank_tolerance + 1]
        )


def test_target_summary_is_exact_for_small_input(spark):
    tips = [14.0, 12.0, 11.0, 11.0, 2.0, None, math.nan]
    summary_df = profiling.target_summary(
        make_clean_df(spark, [trip(tip_amount=tip) for tip in tips])
    )
    assert rows(summary_df) == [(5, -2.0, 0.0, 1.0, 1.0, 10.0, 10.0, 10.0)]


def test_target_summary_without_targets(spark):
    assert rows(
        profiling.target_summary(make_clean_df(spark, [trip(tip_amount=None)]))
    ) == [(0, *[None] * 7)]


def test_latest_month_uses_source_file_month_and_ignores_orphans(spark):
    orphan = trip("2030-01-01", source_key="legacy/a.parquet")
    records = [
        trip("2024-12-01"),
        trip("2001-01-01", source_key=make_source_key("2025-02")),
        orphan,
    ]
    assert profiling.get_latest_month(make_clean_df(spark, records)) == Month(
        "2025", "02"
    )
    assert profiling.get_latest_month(make_clean_df(spark, [orphan])) is None


def test_audit_counts_all_outliers_and_limits_examples_to_twenty_per_kind(
    spark, warehouse
):
    records = [trip(total_amount=600.0)] * 25 + [
        trip(seconds=1, source_key="legacy/a.parquet")
    ]
    counts_df = audits.audit_feature_table(warehouse, make_features_df(spark, records))
    assert rows(counts_df.filter("row_count > 0")) == [
        ("month", "2025-01", 25),
        ("month", "orphan", 1),
        ("outlier", "fare", 25),
        ("outlier", "speed", 1),
        ("total", "all", 26),
    ]
    examples_df = spark.read.parquet(warehouse.path("reports", "outlier_examples"))
    assert column(examples_df, "kind") == ["fare"] * 20 + ["speed"]
    assert rows(spark.read.parquet(warehouse.path("reports", "orphans_by_month"))) == [
        (2025, 1, 1, 1)
    ]


def test_drift_uses_previous_nonempty_month_as_baseline(spark):
    january_trips = [trip("2025-01-15", trip_distance=miles) for miles in (1.1, 1.9)]
    april_trips = [
        trip("2025-04-16", trip_distance=miles) for miles in (1.5, 2.0, 3.0, 3.5)
    ]
    drift_df = compute_feature_drift(
        make_features_df(spark, january_trips + april_trips)
    )
    drift_by_feature = {
        name: stats
        for name, *stats in rows(
            drift_df, "feature", "previous_month", "drift", "new_categories"
        )
    }
    assert drift_by_feature["trip_distance"] == ["2025-01", 0.75, 2]
    assert drift_by_feature["season"] == ["2025-01", 1.0, 1]
    assert drift_by_feature["pickup_day_of_week"] == ["2025-01", pytest.approx(0), 0]


def test_audit_reports_from_shared_scan_match_standalone_plans(
    spark, warehouse, odd_dir
):
    audits.audit_feature_table(warehouse, plans.trip_features(spark, odd_dir))
    for plan in (plans.target_histogram, plans.orphans_by_month):
        assert rows(
            spark.read.parquet(warehouse.path("reports", plan.__name__))
        ) == rows(plan(spark, odd_dir))
