"""Fare model registration, promotion and monitoring.

A model is registered if it outperforms the baseline, and promoted to serving if it also outperforms the
champion. Both steps re-score the models on the same holdout set, because errors recorded in different months
aren't comparable. Decisions are separate from their side effects so that callers can persist them first.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from flagfall.errors import MissingModelError
from flagfall.functions.accuracy import (
    MONITORED_METRICS,
    improvement_pct,
    metric_column,
)
from flagfall.functions.keys import in_source_month
from flagfall.models import selection
from flagfall.operators.profiling import get_latest_month
from flagfall.operators.scoring import compute_error_by_month, predict_fare, score
from flagfall.operators.training_data import TimeSplit
from flagfall.schemas import PICKUP_TIME, SOURCE_MONTH, TARGET, ZONE_PAIR, Month
from flagfall.sources.scratch import create_small_df
from flagfall.sources.warehouse import Warehouse

# A model must reduce the baseline MAE by more than this percentage to justify its complexity.
MIN_IMPROVEMENT_PCT = 10.0

REGISTRATION_SCHEMA = (
    "run_id bigint, test_rows bigint, candidate_mae double, naive_mae double, mae_improvement_pct double, "
    "accepted boolean, registered_version string"
)
PROMOTION_SCHEMA = (
    "challenger_version string, champion_version string, test_rows bigint, challenger_mae double, "
    "champion_mae double, decision string, new_champion_version string"
)


@dataclass(frozen=True)
class Registration:
    run_id: int
    test_rows: int
    candidate_mae: float | None
    naive_mae: float | None
    mae_improvement_pct: float | None
    accepted: bool
    registered_version: str | None

    @classmethod
    def decide(
        cls, runs: DataFrame, split: TimeSplit, run_id: int | None = None
    ) -> "Registration":
        """Evaluate a run (by default the latest candidate) against the baseline, reusing any existing version."""
        candidate = (
            selection.candidate(runs)
            if run_id is None
            else selection.get_model_by_run_id(runs, run_id)
        )
        if candidate is None:
            raise MissingModelError(
                "The registry has no candidate fare model; train one first."
            )
        candidate_mae = metric_column("mae")
        naive_mae = metric_column("mae", "naive_pred")
        scored_df = split.baseline.predict(split.test).withColumn(
            "prediction", predict_fare(candidate)
        )
        metrics = scored_df.agg(
            count("*"),
            candidate_mae,
            naive_mae,
            improvement_pct(candidate_mae, naive_mae),
        ).first()
        accepted = (
            metrics.mae_improvement_pct is not None
            and metrics.mae_improvement_pct > MIN_IMPROVEMENT_PCT
        )
        version = (
            selection.get_next_version(runs)
            if candidate.version is None
            else candidate.version
        )
        return cls(candidate.run_id, *metrics, accepted, version if accepted else None)

    def carry_out(self, warehouse: Warehouse) -> DataFrame:
        """Assign the version if the model was accepted, then record and return the decision."""
        if self.accepted:
            warehouse.registry.assign_version(self.run_id, self.registered_version)
        decision_df = create_small_df(
            warehouse.spark, [asdict(self)], REGISTRATION_SCHEMA
        )
        return warehouse.record("registrations", self.run_id, decision_df)


@dataclass(frozen=True)
class Promotion:
    challenger_version: str
    champion_version: str | None
    test_rows: int
    challenger_mae: float | None
    champion_mae: float | None
    decision: str
    new_champion_version: str | None
    new_champion_run_id: int

    @classmethod
    def decide(cls, runs: DataFrame, split: TimeSplit) -> "Promotion":
        """Hold the highest version against the champion. It has to be strictly better to take over."""
        challenger = selection.challenger(runs)
        champion = selection.champion(runs)
        if challenger is None:
            raise MissingModelError(
                "The registry has no fare model with a version; register one first."
            )
        predictions = {
            "challenger": predict_fare(challenger),
            "champion": predict_fare(champion),
        }
        scored_df = split.test.withColumns(predictions)
        test_rows, challenger_mae, champion_mae = scored_df.agg(
            count("*"),
            metric_column("mae", "challenger"),
            metric_column("mae", "champion"),
        ).first()
        if champion is None:
            decision = "first_champion"
            winner = challenger
        elif champion.version == challenger.version:
            decision = "unchanged"
            winner = champion
        elif test_rows and challenger_mae < champion_mae:
            decision = "promoted"
            winner = challenger
        else:
            decision = "kept"
            winner = champion
        versions = challenger.version, champion and champion.version
        return cls(
            *versions,
            test_rows,
            challenger_mae,
            champion_mae,
            decision,
            winner.version,
            winner.run_id
        )

    def carry_out(self, warehouse: Warehouse) -> DataFrame:
        """Set the selected model as the only fare champion, then record and return the decision."""
        warehouse.registry.make_champion(self.new_champion_run_id)
        decision_df = create_small_df(warehouse.spark, [asdict(self)], PROMOTION_SCHEMA)
        return warehouse.record(
            "promotions", warehouse.registry.revision(), decision_df
        )


def register_candidate(warehouse: Warehouse, split: TimeSplit) -> DataFrame:
    """Register the latest candidate if it beats the baseline by the required margin. The champion is unchanged."""
    return Registration.decide(warehouse.registry.runs(), split).carry_out(warehouse)


def promote_champion(warehouse: Warehouse, split: TimeSplit) -> DataFrame:
    """Move the champion alias to the highest version if it has a lower MAE."""
    return Promotion.decide(warehouse.registry.runs(), split).carry_out(warehouse)


def evaluate_ground_truth(
    warehouse: Warehouse,
    features: DataFrame,
    runs: DataFrame,
    month: Month | None = None,
) -> DataFrame:
    """Evaluate the champion against the actual fares of a source month, by default the latest.

    When run before retraining, this measures performance on unseen trips. The two key metrics are
    written to ``model_metrics``. The result is empty if there is no champion or no fare to evaluate.
    """
    champion = selection.champion(runs)
    month = month or get_latest_month(features)
    version_col = (
        lit(champion and champion.version).cast("string").alias("model_version")
    )
    trips_df = features.filter(in_source_month(month) if month else lit(False))
    metrics_df = compute_error_by_month(score(trips_df, champion)).select(
        *SOURCE_MONTH, version_col, "scored_rows", *MONITORED_METRICS
    )
    if champion is None or month is None:
        return metrics_df
    recorded_df = warehouse.record("ground_truth", month, metrics_df)
    id_columns = [*SOURCE_MONTH, "model_version"]
    key_metrics_df = recorded_df.unpivot(
        id_columns, ["mae", "pct_within_2usd"], "metric_name", "metric_value"
    )
    warehouse.record("model_metrics", month, key_metrics_df)
    return recorded_df


def score_trips(
    warehouse: Warehouse, features: DataFrame, runs: DataFrame
) -> DataFrame:
    """Overwrite ``scored_trips`` with the champion's prediction for every trip, and return the stored table."""
    scored_df = score(features, selection.champion(runs))
    columns = (
        "source_key",
        PICKUP_TIME,
        *ZONE_PAIR,
        "trip_distance",
        TARGET,
        "model_version",
        "prediction",
    )
    return warehouse.publish("scored_trips", scored_df.select(*columns))
