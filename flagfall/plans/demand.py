"""Hourly demand per zone and its forecasts. Hours at or after ``before`` are excluded from the series."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.jobs import forecasting as jobs
from flagfall.models import selection
from flagfall.models.boosting import DEMAND_SETTINGS, BoostingSettings, DemandBooster
from flagfall.models.recursion import recursive_forecast
from flagfall.operators import demand, forecasting
from flagfall.operators.outages import detect_outages
from flagfall.plans.common import (
    END_OF_HISTORY,
    load_model_runs,
    load_clean_trips,
    load_zones,
)
from flagfall.sources.warehouse import Warehouse


def load_demand_history(
    spark: SparkSession, data_dir: str, before: str | None
) -> demand.DemandHistory:
    return demand.DemandHistory.of(hourly_demand(spark, data_dir), before)


def load_saved_predictor(spark: SparkSession, data_dir: str) -> forecasting.Predictor:
    return forecasting.build_saved_predictor(
        selection.get_latest_demand_model(load_model_runs(spark, data_dir))
    )


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup zone and hour."""
    return demand.hourly_demand(load_clean_trips(spark, data_dir))


def demand_series(
    spark: SparkSession, data_dir: str, before: str | None = END_OF_HISTORY
) -> DataFrame:
    """Build a dense hourly series per zone, dropping out-of-range dates and zero-filling missing hours."""
    return load_demand_history(spark, data_dir, before).series()


def demand_outages(
    spark: SparkSession, data_dir: str, before: str | None = END_OF_HISTORY
) -> DataFrame:
    """Detect periods of abnormally low citywide trip counts, which suggest data loss."""
    return detect_outages(load_demand_history(spark, data_dir, before))


def demand_features(
    spark: SparkSession, data_dir: str, before: str | None = END_OF_HISTORY
) -> DataFrame:
    """Build the demand model's calendar, lag and 7-day rolling mean features, holding out the last week."""
    return load_demand_history(spark, data_dir, before).features()


def demand_naive_mae(
    spark: SparkSession, data_dir: str, before: str | None = END_OF_HISTORY
) -> DataFrame:
    """Evaluate the seasonal naive baseline (same hour last week) on the held-out week."""
    return demand.evaluate_weekly_baseline(
        load_demand_history(spark, data_dir, before).test()
    )


def demand_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    before: str | None = END_OF_HISTORY,
    settings: BoostingSettings = DEMAND_SETTINGS,
) -> DataFrame:
    """Train a demand model and return its one-hour-ahead predictions for the held-out week."""
    history = load_demand_history(spark, data_dir, before)
    model = DemandBooster.fit(history.train(), settings)
    return jobs.evaluate_demand_model(
        Warehouse.temporary(spark), history, model.predict
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    before: str | None = END_OF_HISTORY,
    settings: BoostingSettings = DEMAND_SETTINGS,
) -> DataFrame:
    """Train a model and forecast demand per zone and hour for the next seven days."""
    return jobs.forecast_demand(
        Warehouse.temporary(spark), load_clean_trips(spark, data_dir), before, settings
    )


def saved_model_forecast(
    spark: SparkSession, data_dir: str, before: str | None = END_OF_HISTORY
) -> DataFrame:
    """Forecast demand for the next seven days with the latest saved model, without retraining."""
    history = load_demand_history(spark, data_dir, before)
    return jobs.publish_forecast(
        Warehouse.temporary(spark), history, load_saved_predictor(spark, data_dir)
    )


def top_zones_vs_forecast(
    spark: SparkSession, data_dir: str, before: str | None = END_OF_HISTORY
) -> DataFrame:
    """Compare actual and predicted trips for the ten busiest zones in the held-out week."""
    predict = load_saved_predictor(spark, data_dir)
    return forecasting.evaluate_busiest_zones(
        predict(load_demand_history(spark, data_dir, before).test())
    )


def peak_forecast_zones(
    spark: SparkSession, data_dir: str, before: str | None = END_OF_HISTORY
) -> DataFrame:
    """Return the top ten zones by forecast demand for each hour of the next week."""
    forecast = forecasting.forecast_next_week(
        load_demand_history(spark, data_dir, before),
        load_saved_predictor(spark, data_dir),
    )
    return forecasting.rank_peak_zones(forecast, load_zones(spark, data_dir))


def demand_forecast_backtest(
    spark: SparkSession, data_dir: str, before: str | None = END_OF_HISTORY
) -> DataFrame:
    """Backtest the seven-day forecast by week against hour-ahead predictions and the weekly baseline."""
    return forecasting.backtest(
        load_demand_history(spark, data_dir, before),
        load_saved_predictor(spark, data_dir),
    )


def demand_recursive_forecast(
    spark: SparkSession, data_dir: str, before: str | None = END_OF_HISTORY
) -> DataFrame:
    """Forecast the next seven days recursively, using each hourly prediction in later hours' lag features."""
    return recursive_forecast(
        load_demand_history(spark, data_dir, before),
        selection.get_latest_demand_model(load_model_runs(spark, data_dir)),
    )
