"""Aggregate expressions for regression metrics.

All support partial aggregation, so they work in both a batch ``groupBy`` and a streaming aggregation.
Rows with a null prediction are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from flagfall.functions.numbers import percent
from flagfall.schemas import TARGET

# r2 is null when the target is constant. The 1e-9 tolerance includes errors of exactly 2 dollars or 10%,
# since doubles can't represent cents exactly. Relative error divides by the signed target, so a negative
# target always counts as within 10% and a zero target never does.
METRIC_FORMULAS = {
    "mae": "avg({error})",
    "rmse": "sqrt(avg({error} * {error}))",
    "r2": "IF(min({scored}) < max({scored}), 1 - try_divide(avg({error} * {error}), var_pop({scored})), NULL)",
    "pct_within_2usd": "avg(int({error} <= 2 + 1e-9)) * 100",
    "pct_within_10pct": "try_divide(count_if(try_divide({error}, {truth}) <= 0.10D + 1e-9), count({error})) * 100",
}

FARE_METRICS = tuple(METRIC_FORMULAS)
MONITORED_METRICS = ("mae", "rmse", "r2", "pct_within_2usd")


def metric_column(
    name: str, prediction: str = "prediction", truth: str = TARGET
) -> Column:
    """Build the named metric from ``METRIC_FORMULAS`` over the prediction and ground truth columns."""
    substitutions = {
        "truth": truth,
        "error": f"abs(double({prediction} - {truth}))",
        "scored": f"IF({prediction} IS NULL, NULL, {truth})",
    }
    return expr(METRIC_FORMULAS[name].format(**substitutions))


def metric_columns(
    names: Sequence[str] = FARE_METRICS,
    prediction: str = "prediction",
    truth: str = TARGET,
) -> list[Column]:
    """Build one aggregate column per metric, aliased to the metric name."""
    return [metric_column(name, prediction, truth).alias(name) for name in names]


def improvement_pct(error: Column, baseline_error: Column) -> Column:
    """Return the percentage reduction in error from the baseline, or null if the baseline error is 0."""
    return percent(baseline_error - error, baseline_error).alias("mae_improvement_pct")
