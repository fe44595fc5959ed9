"""Recursive hourly demand forecasting: each prediction feeds the lag features of later hours.

The 168 steps are sequential within a zone, but zones are independent. Each zone's last week is
collected into an array so that one task runs all steps for its zones, avoiding 168 Spark jobs.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from flagfall.functions.clock import from_epoch_hour
from flagfall.models.ensemble import SavedModel, TreeEnsemble
from flagfall.operators.demand import (
    CALENDAR_INPUTS,
    LAG_HOURS,
    HOURS_PER_WEEK,
    ROLLING_MEAN_COLUMN,
    DemandHistory,
    build_calendar_inputs,
)
from flagfall.schemas import PICKUP_ZONE
from flagfall.sources.scratch import create_small_df

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECURSIVE_FORECAST_SCHEMA = (
    f"{PICKUP_ZONE} bigint, ts timestamp_ntz, step int, forecast_trips double"
)


def _roll_forward(
    trees: TreeEnsemble,
    calendar_rows: list[dict],
    zones: np.ndarray,
    last_week: np.ndarray,
) -> np.ndarray:
    """Forecast one hour per ``calendar_rows`` entry from a (zones, hours) trip matrix; return only the forecasts."""
    trips = np.hstack([last_week, np.zeros((len(zones), len(calendar_rows)))])
    feature_matrix = np.zeros((len(zones), len(trees.feature_names)))
    for hour_index, calendar_features in enumerate(calendar_rows, start=HOURS_PER_WEEK):
        feature_values = {
            PICKUP_ZONE: zones,
            **calendar_features,
            **{name: trips[:, hour_index - hours] for name, hours in LAG_HOURS.items()},
            ROLLING_MEAN_COLUMN: trips[
                :, hour_index - HOURS_PER_WEEK : hour_index
            ].mean(axis=1),
        }
        for feature_index, name in enumerate(trees.feature_names):
            feature_matrix[:, feature_index] = feature_values.get(name, 0)
        trips[:, hour_index] = np.maximum(trees.predict(feature_matrix), 0)
    return trips[:, HOURS_PER_WEEK:]


def recursive_forecast(history: DemandHistory, model: SavedModel | None) -> DataFrame:
    """Forecast the next 168 hours per zone. Return no rows if there is no model or less than a week of history."""
    spark = history.counts.sparkSession
    if model is None or history.hours < HOURS_PER_WEEK:
        return create_small_df(spark, [], RECURSIVE_FORECAST_SCHEMA)
    step_time = from_epoch_hour(f"({history.last_hour} + step)")
    steps = (
        spark.range(1, HOURS_PER_WEEK + 1, numPartitions=1)
        .toDF("step")
        .withColumns(build_calendar_inputs(step_time))
    )
    trees = model.trees
    calendar_rows = [row.asDict() for row in steps.select(*CALENDAR_INPUTS).collect()]

    @arrow_udf("array<double>")
    def forecast_week(zones: pa.Array, last_week_counts: pa.Array) -> pa.Array:
        counts = last_week_counts.flatten().to_numpy().reshape(-1, HOURS_PER_WEEK)
        return pa.array(
            list(_roll_forward(trees, calendar_rows, zones.to_numpy(), counts)),
            pa.list_(pa.float64()),
        )

    return (
        history.series(last_hours=HOURS_PER_WEEK)
        .groupBy(PICKUP_ZONE)
        .agg(
            sort_array(collect_list(struct("ts", "trips")))["trips"].alias("last_week")
        )
        .select(
            PICKUP_ZONE,
            posexplode(forecast_week(PICKUP_ZONE, "last_week")).alias(
                "step", "forecast_trips"
            ),
        )
        .withColumn("step", col("step") + 1)
        .select(PICKUP_ZONE, step_time.alias("ts"), "step", "forecast_trips")
    )
