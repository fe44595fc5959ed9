"""Score trips with saved fare models and compute error metrics."""

from collections.abc import Mapping
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    row_number,
)

from flagfall.functions.accuracy import (
    FARE_METRICS,
    MONITORED_METRICS,
    improvement_pct,
    metric_column,
    metric_columns,
)
from flagfall.functions.keys import has_source_month
from flagfall.models import selection
from flagfall.models.ensemble import SavedModel
from flagfall.operators.cleaning import with_target
from flagfall.operators.profiling import QUANTILE_ACCURACY
from flagfall.operators.training_data import TimeSplit, resolve_fare_input
from flagfall.operators.zones import with_boroughs
from flagfall.schemas import BOROUGH_PAIR, PICKUP_ZONE, SOURCE_MONTH, TARGET
from flagfall.sources.scratch import materialize

# The meter's initial charge. Tree models can predict less, but no real fare is lower.
MINIMUM_FARE = 3.0

NO_BOROUGH = "(none)"
ERROR_QUANTILES = {"p50_error": 0.5, "p90_error": 0.9, "p99_error": 0.99}

# Number of models scored per pass over the holdout set, which limits how many are in memory at once.
MODELS_PER_PASS = 12


def predict_fare(model: SavedModel | None, **input_overrides: Column) -> Column:
    """Build a model's prediction column, matching pre-trip features to its inputs by name."""
    if model is None:
        return lit(None).cast("double")
    return model.trees.prediction(
        lambda name: input_overrides.get(name, resolve_fare_input(name))
    )


def score(features: DataFrame, model: SavedModel | None) -> DataFrame:
    """Add the target, ``model_version`` and ``prediction``. Return no rows if ``model`` is None."""
    scored = with_target(features).withColumns(
        {
            "model_version": lit(model and model.version).cast("string"),
            "prediction": predict_fare(model),
        }
    )
    return scored.filter(lit(model is not None))


def _drop_null_targets(scored: DataFrame) -> DataFrame:
    return scored.filter(col(TARGET).isNotNull())


def compute_error_by_month(scored: DataFrame) -> DataFrame:
    """Compute the monitored metrics per source month. Also supports streaming DataFrames."""
    by_month = (
        _drop_null_targets(scored).filter(has_source_month()).groupBy(*SOURCE_MONTH)
    )
    return by_month.agg(
        count("*").alias("scored_rows"), *metric_columns(MONITORED_METRICS)
    )


def compute_error_by_segment(scored: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute accuracy and bias per borough pair, airport flag and rush-hour flag, keeping trips with no borough."""
    return (
        with_boroughs(_drop_null_targets(scored), zones)
        .fillna(NO_BOROUGH, list(BOROUGH_PAIR))
        .groupBy(*BOROUGH_PAIR, "is_airport_trip", "is_rush_hour")
        .agg(
            count("*").alias("trip_count"),
            avg(TARGET).alias("mean_target"),
            avg("prediction").alias("mean_prediction"),
            *metric_columns(["mae", "pct_within_2usd"]),
            count_if(col("prediction") < MINIMUM_FARE).alias("below_minimum"),
        )
    )


def compute_error_quantiles(scored: DataFrame) -> DataFrame:
    """Compute approximate absolute error quantiles per pickup zone by merging per-task sketches."""
    abs_error = F.abs(col("prediction") - col(TARGET))
    zone_errors = (
        _drop_null_targets(scored)
        .groupBy(PICKUP_ZONE)
        .agg(
            count("*").alias("trip_count"),
            percentile_approx(
                abs_error, list(ERROR_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max(abs_error).alias("max_error"),
        )
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(ERROR_QUANTILES)
    ]
    return zone_errors.selectExpr(
        PICKUP_ZONE, "trip_count", *quantile_exprs, "max_error"
    )


def compare_with_baseline(
    split: TimeSplit, predictions: Mapping[str, Column]
) -> DataFrame:
    """Compute test metrics for the baseline (model ``naive``) and each named prediction in one pass."""
    all_predictions = {"naive": col("naive_pred"), **predictions}
    return (
        split.baseline.predict(split.test)
        .select(
            TARGET,
            "naive_pred",
            *[prediction.alias(name) for name, prediction in all_predictions.items()],
        )
        .unpivot([TARGET, "naive_pred"], None, "model", "prediction")
        .groupBy("model")
        .agg(
            count("*").alias("test_rows"),
            *metric_columns(),
            improvement_pct(metric_column("mae"), metric_column("mae", "naive_pred")),
        )
    )


def compare_versions(split: TimeSplit, runs: DataFrame) -> DataFrame:
    """Evaluate all registered fare models on the same holdout set and rank them by mean absolute error."""
    registered = runs.filter(
        selection.is_fare_model() & col("model_version").isNotNull()
    )
    metric_dfs = []
    run_ids = [row.run_id for row in registered.select("run_id").collect()]
    for batch in list(batched(run_ids, MODELS_PER_PASS)) or [()]:
        models = SavedModel.all_of(
            registered.filter(col("run_id").isin(*batch)), len(batch)
        )
        predictions = {str(model.run_id): predict_fare(model) for model in models}
        metric_dfs.append(materialize(compare_with_baseline(split, predictions)))
    champion_id = runs.filter(selection.is_champion()).agg(F.max("run_id")).scalar()
    return (
        registered.join(
            reduce(DataFrame.unionByName, metric_dfs),
            col("run_id").cast("string") == col("model"),
            "left",
        )
        .fillna({"test_rows": 0})
        .select(
            "run_id",
            "model_version",
            col("run_id").eqNullSafe(champion_id).alias("is_champion"),
            "test_rows",
            *FARE_METRICS,
            "mae_improvement_pct",
            row_number()
            .over(Window.orderBy(asc_nulls_last("mae"), "run_id"))
            .alias("position"),
        )
    )
