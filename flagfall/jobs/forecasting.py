"""Train the demand model and publish the forecast for the next seven days."""

from datetime import datetime

from pyspark.sql import DataFrame

from flagfall.concurrency import run_concurrently
from flagfall.errors import MissingModelError
from flagfall.jobs.training import new_run_id
from flagfall.models import selection
from flagfall.models.boosting import DEMAND_SETTINGS, BoostingSettings, DemandBooster
from flagfall.operators import forecasting
from flagfall.operators.demand import DemandHistory, hourly_demand
from flagfall.sources import files
from flagfall.sources.warehouse import Warehouse

FORECAST_TABLE = "demand_forecast"
MODEL_FOLDER = ("models", "demand")


def evaluate_demand_model(
    warehouse: Warehouse, history: DemandHistory, predict: forecasting.Predictor
) -> DataFrame:
    """Evaluate the model on the holdout week, and return its one-hour-ahead predictions.

    Records error metrics for the model and the weekly baseline in ``demand_runs``, and writes a report
    of totals for the busiest zones.
    """
    predictions_df = predict(history.test()).select(
        "pulocationid", "ts", "trips", "lag_168h", "prediction"
    )
    holdout_df = warehouse.report("demand_holdout", predictions_df)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.record(
            "demand_runs", new_run_id(), forecasting.compute_holdout_errors(holdout_df)
        ),
        lambda: warehouse.report(
            "top_zones_vs_forecast", forecasting.evaluate_busiest_zones(holdout_df)
        ),
    )
    return holdout_df


def publish_forecast(
    warehouse: Warehouse, history: DemandHistory, predict: forecasting.Predictor
) -> DataFrame:
    """Overwrite the entire forecast table, and return the stored result."""
    return warehouse.publish(
        FORECAST_TABLE, forecasting.forecast_next_week(history, predict)
    )


def forecast_demand(
    warehouse: Warehouse,
    trips_df: DataFrame,
    cutoff: datetime | str | None = None,
    settings: BoostingSettings = DEMAND_SETTINGS,
) -> DataFrame:
    """Count trips before ``cutoff`` per zone and hour, train and evaluate a model, and publish its forecast."""
    history = DemandHistory.of(hourly_demand(trips_df), cutoff)
    model = DemandBooster.fit(history.train(), settings)
    run_concurrently(
        warehouse.spark,
        lambda: evaluate_demand_model(warehouse, history, model.predict),
        lambda: _save_model(warehouse, model),
    )
    return publish_forecast(warehouse, history, model.predict)


def load_latest_predictor(warehouse: Warehouse) -> forecasting.Predictor:
    """Load the predictor last saved by ``forecast_demand``, falling back to the registry's latest demand model."""
    pointer_path = warehouse.path(*MODEL_FOLDER, "latest.json")
    if files.exists(warehouse.spark, pointer_path):
        filename = files.read_json(warehouse.spark, pointer_path)
        return DemandBooster.load(
            warehouse.spark, warehouse.path(*MODEL_FOLDER, filename)
        ).predict
    if registry_model := selection.get_latest_demand_model(warehouse.registry.runs()):
        return forecasting.build_saved_predictor(registry_model)
    raise MissingModelError("No demand model has been saved; train one first.")


def _save_model(warehouse: Warehouse, model: DemandBooster) -> None:
    """Save the model to its own file, since the registry's tree format can't represent categorical splits on zones."""
    filename = f"{new_run_id()}.npz"
    model.save(warehouse.spark, warehouse.path(*MODEL_FOLDER, filename))
    files.write_json(
        warehouse.spark, warehouse.path(*MODEL_FOLDER, "latest.json"), filename
    )
