"""Walk-forward validation: each source month is scored by models fitted on all earlier months.

Both models are fitted from aggregates that are additive across months, so no fold rescans the trips.
The trips are read three times in total, regardless of the length of the history.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead

from flagfall.functions.accuracy import metric_column
from flagfall.functions.keys import has_source_month, source_month_label
from flagfall.models.ridge import RidgeModel, compute_gram_matrices
from flagfall.operators.baseline import BASELINE_LEVELS
from flagfall.operators.cleaning import with_target
from flagfall.operators.medians import compute_exact_medians, roll_up, value_counts
from flagfall.operators.relational import broadcast_if_small
from flagfall.operators.training_data import FARE_INPUTS, resolve_fare_input
from flagfall.schemas import SOURCE_MONTH, TARGET, ZONE_PAIR, Month
from flagfall.sources.scratch import materialize, create_small_df

FOLDS_SCHEMA = (
    "processed_year string, processing_month string, fold int, train_rows bigint, "
    "intercept double, weights array<double>"
)


def walk_forward(features: DataFrame) -> DataFrame:
    """Evaluate the pair-median baseline and the ridge model on every source month except the first."""
    trips = with_target(features).filter(has_source_month() & col(TARGET).isNotNull())
    gram_matrices = compute_gram_matrices(trips, source_month_label())
    months = sorted(gram_matrices)
    fold_records = [
        dict(zip(SOURCE_MONTH, Month.parse(month), strict=True), fold=fold)
        for fold, month in enumerate(months)
    ]
    for record, cumulative_gram in zip(
        fold_records[1:],
        accumulate(gram_matrices[month] for month in months[:-1]),
        strict=True,
    ):
        model = RidgeModel.solve(cumulative_gram)
        record.update(
            train_rows=model.train_rows,
            intercept=model.intercept,
            weights=model.weights,
        )
    trips_with_folds = trips.join(
        broadcast_if_small(
            create_small_df(trips.sparkSession, fold_records, FOLDS_SCHEMA)
        ),
        list(SOURCE_MONTH),
    )
    return (
        _compute_ridge_errors(trips_with_folds)
        .join(
            _compute_baseline_errors(trips_with_folds, last_fold=len(months) - 1),
            "fold",
        )
        .select(
            *SOURCE_MONTH,
            "train_rows",
            "test_rows",
            "naive_mae",
            "ridge_mae",
            "ridge_rmse"
        )
    )


def _compute_ridge_errors(trips_with_folds: DataFrame) -> DataFrame:
    weighted_features = (
        resolve_fare_input(name) * col("weights")[index]
        for index, name in enumerate(FARE_INPUTS)
    )
    return (
        trips_with_folds.withColumn(
            "prediction", sum(weighted_features, col("intercept"))
        )
        .groupBy(*SOURCE_MONTH, "fold", "train_rows")
        .agg(
            count("*").alias("test_rows"),
            metric_column("mae").alias("ridge_mae"),
            metric_column("rmse").alias("ridge_rmse"),
        )
    )


def _compute_baseline_errors(trips_with_folds: DataFrame, last_fold: int) -> DataFrame:
    counts = materialize(value_counts(trips_with_folds, ["fold", *ZONE_PAIR], TARGET))
    # Forward-fill each fare's cumulative count from the following fold through the fare's next occurrence.
    fare_window = Window.partitionBy(*ZONE_PAIR, "value").orderBy("fold")
    train_counts = (
        counts.filter(col("fold") < last_fold)
        .withColumns(
            {
                "n": F.sum("n").over(fare_window),
                "until": lead("fold", default=last_fold).over(fare_window),
            }
        )
        .withColumn("fold", expr("explode(sequence(fold + 1, until))"))
    )
    medians = compute_exact_medians(
        roll_up(train_counts, BASELINE_LEVELS, within=["fold"])
    )
    pair_medians = medians.filter("level = 'pair'").selectExpr(
        "fold", *ZONE_PAIR, "median AS pair_median"
    )
    global_medians = medians.filter("level = 'global'").selectExpr(
        "fold", "median AS global_median"
    )
    return (
        counts.join(broadcast_if_small(global_medians), "fold")
        .join(broadcast_if_small(pair_medians), ["fold", *ZONE_PAIR], "left")
        .groupBy("fold")
        .agg(
            expr(
                "sum(n * abs(coalesce(pair_median, global_median) - value)) / sum(n) AS naive_mae"
            )
        )
    )
