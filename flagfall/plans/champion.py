"""Plans for scoring with saved fare models and selecting the champion model to serve."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.keys import month_pushdown_filter
from flagfall.jobs import governance
from flagfall.models import selection
from flagfall.operators import scoring
from flagfall.operators.cleaning import with_source_month
from flagfall.operators.profiling import get_latest_month
from flagfall.plans.common import (
    END_OF_HISTORY,
    load_fare_split,
    load_features,
    load_model_runs,
    load_clean_trips,
    load_zones,
)
from flagfall.sources.warehouse import Warehouse


def _create_warehouse_with_registry(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.registry.store(load_model_runs(spark, data_dir))
    return warehouse


def _load_scored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score(
        load_features(spark, data_dir),
        selection.champion(load_model_runs(spark, data_dir)),
    )


def score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every clean trip with the champion model."""
    return governance.score_trips(
        Warehouse.temporary(spark),
        load_features(spark, data_dir),
        load_model_runs(spark, data_dir),
    )


def ground_truth_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the champion against the actual fares of the latest source month."""
    latest_month = get_latest_month(
        with_source_month(
            load_clean_trips(spark, data_dir).select("source_key").distinct()
        )
    )
    features = load_features(spark, data_dir, by_month=True)
    if latest_month:
        features = features.filter(
            month_pushdown_filter(features.source_key, latest_month)
        )
    return governance.evaluate_ground_truth(
        Warehouse.temporary(spark),
        features,
        load_model_runs(spark, data_dir),
        latest_month,
    )


def champion_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's error metrics by borough pair, airport flag and rush-hour flag."""
    return scoring.compute_error_by_segment(
        _load_scored_trips(spark, data_dir), load_zones(spark, data_dir)
    )


def champion_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's absolute error quantiles per pickup zone."""
    return scoring.compute_error_quantiles(_load_scored_trips(spark, data_dir))


def compare_model_versions(
    spark: SparkSession, data_dir: str, before: str | None = END_OF_HISTORY
) -> DataFrame:
    """Compare every registered fare model with the naive baseline on the same holdout set."""
    return scoring.compare_versions(
        load_fare_split(spark, data_dir, before), load_model_runs(spark, data_dir)
    )


def register_candidate(
    spark: SparkSession, data_dir: str, before: str | None = END_OF_HISTORY
) -> DataFrame:
    """Register the latest candidate if it beats the baseline by more than 10%. Return the decision and version."""
    split = load_fare_split(spark, data_dir, before)
    return governance.register_candidate(
        _create_warehouse_with_registry(spark, data_dir), split
    )


def promote_champion(
    spark: SparkSession, data_dir: str, before: str | None = END_OF_HISTORY
) -> DataFrame:
    """Promote the highest version if it is more accurate than the champion. Return the decision and serving version."""
    split = load_fare_split(spark, data_dir, before)
    return governance.promote_champion(
        _create_warehouse_with_registry(spark, data_dir), split
    )
