"""Monthly retraining pipeline: ingest the new month, evaluate the champion, retrain, register and promote."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict
from datetime import datetime
from functools import cache
from typing import Any

from pyspark.sql import DataFrame

from flagfall.jobs import audits, governance, ingest, training
from flagfall.jobs.governance import Promotion, Registration
from flagfall.models.boosting import FARE_SETTINGS, BoostingSettings
from flagfall.operators.schema_drift import DOCUMENTED_GAPS
from flagfall.operators.training_data import (
    TimeSplit,
    hold_out_last_month,
    select_modelling_columns,
)
from flagfall.schemas import Month
from flagfall.sources import files
from flagfall.sources.landing import Landing
from flagfall.sources.scratch import create_small_df
from flagfall.sources.warehouse import Warehouse

CYCLE_SUMMARY_SCHEMA = (
    "year_month string, records_written bigint, ground_truth_mae double, naive_mae double, "
    "old_champion_mae double, candidate_mae double, registered_version string, decision string, "
    "new_champion_version string"
)


def run_monthly_cycle(
    warehouse: Warehouse,
    landing: Landing,
    month: Month,
    zone_csv: str,
    cutoff: datetime | str | None = None,
    sample_fraction: float = 1.0,
    settings: BoostingSettings = FARE_SETTINGS,
    attempt: int = 1,
    locations: Collection[str] = (),
    documented: Mapping[str, Collection[str]] = DOCUMENTED_GAPS,
) -> DataFrame:
    """Run the pipeline for one month, and return a single summary row. A failed step aborts the run.

    Training doesn't run if the backfilled months have missing columns not listed in ``documented``.

    Each step's result is checkpointed, and a restart resumes after the last completed step: no model is
    trained or registered twice, and the previous champion's metrics are preserved after it is replaced.
    To rerun a completed month, e.g. after a correction, increment ``attempt``.
    """
    spark = warehouse.spark
    registry = warehouse.registry
    features = warehouse.features

    def run_once(step: str, action: Callable[[], Any]) -> Any:
        checkpoint_path = warehouse.path("cycles", month, attempt, f"{step}.json")
        if not files.exists(spark, checkpoint_path):
            files.write_json(spark, checkpoint_path, action())
        return files.read_json(spark, checkpoint_path)

    @cache
    def get_split() -> TimeSplit:
        return hold_out_last_month(select_modelling_columns(features.read()), cutoff)

    def evaluate_champion() -> float | None:
        metrics = governance.evaluate_ground_truth(
            warehouse, features.read(), registry.runs()
        ).first()
        return metrics.mae if metrics else None

    row_count = run_once(
        "process",
        lambda: ingest.process_month(
            warehouse, landing, month, zone_csv, locations
        ).count(),
    )
    ground_truth_mae = run_once("ground_truth", evaluate_champion)
    run_once(
        "schema_gate",
        lambda: audits.validate_training_schemas(warehouse, landing, documented),
    )
    run_id = run_once("run_id", training.new_run_id)
    run_once(
        "train",
        lambda: training.train_fare_models(
            warehouse, get_split(), sample_fraction, settings, run_id
        ).count(),
    )
    registration = Registration(
        **run_once(
            "assess",
            lambda: asdict(Registration.decide(registry.runs(), get_split(), run_id)),
        )
    )
    run_once("register", lambda: registration.carry_out(warehouse).count())
    promotion = Promotion(
        **run_once(
            "challenge", lambda: asdict(Promotion.decide(registry.runs(), get_split()))
        )
    )
    run_once("promote", lambda: promotion.carry_out(warehouse).count())

    summary = {
        **asdict(registration),
        **asdict(promotion),
        "year_month": str(month),
        "records_written": row_count,
        "ground_truth_mae": ground_truth_mae,
        "old_champion_mae": promotion.champion_mae,
    }
    return warehouse.record(
        "retrain_cycles", month, create_small_df(spark, [summary], CYCLE_SUMMARY_SCHEMA)
    )
