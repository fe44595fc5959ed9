"""Compare the result of each deterministic plan with its equivalent DuckDB SQL query."""

import pytest

from flagfall.plans import (
    champion,
    champion_sql,
    corrections,
    corrections_sql,
    demand,
    demand_sql,
    lake,
    lake_sql,
    questions,
    questions_sql,
    quotes,
    quotes_sql,
    trips,
    trips_sql,
)
from tests.comparing import assert_same_rows, get_physical_plan, run_sql

SQL_EQUIVALENTS = {
    trips.clean_trips: trips_sql.CLEAN_TRIPS_SQL,
    trips.trip_features: trips_sql.TRIP_FEATURES_SQL,
    trips.rejected_trips: trips_sql.REJECTED_TRIPS_SQL,
    trips.rejection_reasons: trips_sql.REJECTION_REASONS_SQL,
    trips.processing_metrics: trips_sql.PROCESSING_METRICS_SQL,
    trips.raw_null_profile: trips_sql.RAW_NULL_PROFILE_SQL,
    trips.misdated_trips: trips_sql.MISDATED_TRIPS_SQL,
    trips.feature_table_audit: trips_sql.FEATURE_TABLE_AUDIT_SQL,
    trips.orphans_by_month: trips_sql.ORPHANS_BY_MONTH_SQL,
    trips.trip_outliers: trips_sql.TRIP_OUTLIERS_SQL,
    trips.outlier_examples: trips_sql.OUTLIER_EXAMPLES_SQL,
    trips.target_histogram: trips_sql.TARGET_HISTOGRAM_SQL,
    trips.feature_drift: trips_sql.FEATURE_DRIFT_SQL,
    trips.busiest_pickup_zones: trips_sql.BUSIEST_PICKUP_ZONES_SQL,
    trips.adhoc_select: trips_sql.EXAMPLE_ANSWERS_SQL,
    questions.adhoc_forecast_and_routes: questions_sql.FORECAST_AND_ROUTE_ANSWERS_SQL,
    lake.route_arrivals: lake_sql.ROUTED_ARRIVALS_SQL,
    lake.missing_months: lake_sql.MISSING_MONTHS_SQL,
    lake.discover_months: lake_sql.MONTH_INVENTORY_SQL,
    lake.reconcile_months: lake_sql.RECONCILED_MONTHS_SQL,
    lake.schema_audit: lake_sql.SCHEMA_GAPS_SQL,
    lake.schema_presence: lake_sql.SCHEMA_PRESENCE_SQL,
    lake.schema_type_drift: lake_sql.SCHEMA_TYPE_DRIFT_SQL,
    corrections.replace_redelivered_months: corrections_sql.REPLACED_MONTHS_SQL,
    corrections.preview_redeliveries: corrections_sql.REDELIVERY_PREVIEW_SQL,
    corrections.refresh_zone_pair_stats: corrections_sql.ZONE_PAIR_CHANGES_SQL,
    corrections.bundle_published_stats: quotes_sql.BUNDLED_STATISTICS_SQL,
    corrections.delete_orphans: corrections_sql.DELETED_ORPHANS_SQL,
    quotes.zone_pair_stats: quotes_sql.ZONE_PAIR_STATS_SQL,
    quotes.borough_pair_stats: quotes_sql.BOROUGH_PAIR_STATS_SQL,
    quotes.global_stats: quotes_sql.GLOBAL_STATS_SQL,
    quotes.estimate_distances: quotes_sql.ESTIMATED_DISTANCES_SQL,
    quotes.export_serving_bundle: quotes_sql.ZONE_COVERAGE_SQL,
    quotes.validate_quote_requests: quotes_sql.VALIDATED_REQUESTS_SQL,
    quotes.quote_features: quotes_sql.QUOTE_FEATURES_SQL,
    quotes.fare_quotes: quotes_sql.FARE_QUOTES_SQL,
    quotes.quote_coverage_gaps: quotes_sql.QUOTE_COVERAGE_GAPS_SQL,
    quotes.resolve_zone_names: quotes_sql.ZONE_NAME_MATCHES_SQL,
    quotes.quote_by_place_names: quotes_sql.PLACE_NAME_QUOTES_SQL,
    quotes.quote_backtest: quotes_sql.QUOTE_BACKTEST_SQL,
    quotes.quotes_vs_paid_fares: quotes_sql.QUOTES_AGAINST_PAID_SQL,
    quotes.challenger_quote_impact: quotes_sql.CHALLENGER_QUOTE_IMPACT_SQL,
    champion.score_trips: champion_sql.SCORED_TRIPS_SQL,
    champion.ground_truth_eval: champion_sql.GROUND_TRUTH_SQL,
    champion.champion_error_by_segment: champion_sql.CHAMPION_ERROR_BY_SEGMENT_SQL,
    champion.compare_model_versions: champion_sql.MODEL_VERSION_COMPARISON_SQL,
    champion.register_candidate: champion_sql.REGISTRATION_SQL,
    champion.promote_champion: champion_sql.PROMOTION_SQL,
    demand.hourly_demand: demand_sql.HOURLY_DEMAND_SQL,
    demand.demand_series: demand_sql.DEMAND_SERIES_SQL,
    demand.demand_outages: demand_sql.DEMAND_OUTAGES_SQL,
    demand.demand_features: demand_sql.DEMAND_FEATURES_SQL,
    demand.demand_naive_mae: demand_sql.WEEKLY_BASELINE_ERROR_SQL,
    demand.saved_model_forecast: demand_sql.SAVED_MODEL_FORECAST_SQL,
    demand.top_zones_vs_forecast: demand_sql.TOP_ZONES_VS_FORECAST_SQL,
    demand.peak_forecast_zones: demand_sql.PEAK_FORECAST_ZONES_SQL,
    demand.demand_forecast_backtest: demand_sql.FORECAST_BACKTEST_SQL,
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("plan", SQL_EQUIVALENTS, ids=lambda plan: plan.__name__)
def test_plan_matches_equivalent_sql(spark, odd_dir, plan):
    result_df = plan(spark, odd_dir)
    assert_same_rows(result_df, run_sql(SQL_EQUIVALENTS[plan], odd_dir))
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]
