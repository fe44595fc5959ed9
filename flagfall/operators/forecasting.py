"""Week-ahead demand forecasting, evaluation and backtesting."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, desc, floor, greatest, lag, lit

from flagfall.functions.accuracy import improvement_pct, metric_column
from flagfall.functions.clock import to_epoch_hour
from flagfall.models.ensemble import SavedModel
from flagfall.operators.demand import HOURS_PER_WEEK, DemandHistory, demand_input
from flagfall.operators.relational import broadcast_if_small, top, top_n_per_group
from flagfall.schemas import PICKUP_ZONE

# Adds a non-negative ``prediction`` column to demand features, using a fitted or saved model.
Predictor = Callable[[DataFrame], DataFrame]


def build_saved_predictor(model: SavedModel | None) -> Predictor:
    """Build a predictor from a saved demand model. The predictor returns no rows if ``model`` is None."""

    def predict(features: DataFrame) -> DataFrame:
        if model is None:
            return features.withColumn("prediction", lit(0.0)).filter(lit(False))
        return features.withColumn(
            "prediction", greatest(model.trees.prediction(demand_input), lit(0.0))
        )

    return predict


def forecast_next_week(history: DemandHistory, predict: Predictor) -> DataFrame:
    """Forecast each hour of the next week by reusing the features of the same hour a week earlier."""
    predictions = predict(history.features(last_hours=HOURS_PER_WEEK))
    return predictions.selectExpr(
        PICKUP_ZONE, "ts + INTERVAL 7 DAYS AS ts", "prediction AS forecast_trips"
    )


def compute_holdout_errors(predictions: DataFrame) -> DataFrame:
    """Return one row comparing the MAE of the model and the seasonal naive baseline (same hour last week)."""
    model_mae = metric_column("mae", "prediction", "trips")
    naive_mae = metric_column("mae", "lag_168h", "trips")
    return predictions.agg(
        model_mae.alias("mae"),
        naive_mae.alias("naive_mae"),
        improvement_pct(model_mae, naive_mae),
    )


def evaluate_busiest_zones(predictions: DataFrame, top_n: int = 10) -> DataFrame:
    """Compare actual and predicted trip counts for the ``top_n`` zones with the most trips."""
    zone_totals = predictions.groupBy(PICKUP_ZONE).agg(
        F.sum("trips").alias("actual_trips"),
        bround(F.sum("prediction")).cast("bigint").alias("predicted_trips"),
    )
    ranked_zones = top(zone_totals, top_n, desc("actual_trips"), PICKUP_ZONE)
    return ranked_zones.select(
        PICKUP_ZONE, "position", "actual_trips", "predicted_trips"
    )


def rank_peak_zones(
    forecast: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` zones by forecast trips for each hour, with zone names where available."""
    return (
        top_n_per_group(forecast, ["ts"], top_n, desc("forecast_trips"), PICKUP_ZONE)
        .join(broadcast_if_small(zones), col(PICKUP_ZONE) == col("locationid"), "left")
        .select("ts", "position", PICKUP_ZONE, "zone_name", "borough", "forecast_trips")
    )


def backtest(history: DemandHistory, predict: Predictor) -> DataFrame:
    """Compute the weekly MAE of the forecasts that ``forecast_next_week`` would have produced.

    A model's test error is an hour-ahead metric, since its features include the previous hour's actual
    count. That error and the weekly baseline's are reported alongside the week-ahead error for comparison.
    """
    week_ahead_prediction = lag("prediction", HOURS_PER_WEEK).over(
        Window.partitionBy(PICKUP_ZONE).orderBy("ts")
    )
    weeks_back = (
        floor((history.last_hour - to_epoch_hour("ts")) / HOURS_PER_WEEK)
        .cast("int")
        .alias("weeks_back")
    )
    return (
        predict(history.features())
        .withColumn("published", week_ahead_prediction)
        .filter(col("published").isNotNull())
        .groupBy(weeks_back)
        .agg(
            count("*").alias("zone_hours"),
            F.sum("trips").alias("actual_trips"),
            metric_column("mae", "published", "trips").alias("week_ahead_mae"),
            metric_column("mae", "prediction", "trips").alias("hour_ahead_mae"),
            metric_column("mae", "lag_168h", "trips").alias("naive_mae"),
        )
    )
