from dataclasses import replace

import pytest

from flagfall.errors import MissingModelError
from flagfall.jobs import governance
from flagfall.models import selection
from flagfall.operators import scoring
from flagfall.operators.training_data import (
    hold_out_last_month,
    select_modelling_columns,
)
from flagfall.schemas import Month
from flagfall.sources import files
from tests.builders import (
    at,
    column,
    make_features_df,
    make_source_key,
    write_landing_files,
    make_model_run,
    rows,
    make_model_runs_df,
    trip,
)


@pytest.fixture(scope="module")
def split(spark):
    """Train/test split where the baseline predicts $20 for a $30 fare, so a constant $21 improves MAE by 10%."""
    records = [
        trip("2025-01-05", total_amount=20.0),
        trip("2025-03-05", total_amount=30.0),
    ]
    return hold_out_last_month(
        select_modelling_columns(make_features_df(spark, records))
    )


def store(warehouse, *runs):
    warehouse.registry.store(make_model_runs_df(warehouse.spark, *runs))


def get_registry_rows(warehouse):
    return rows(warehouse.registry.runs(), "run_id", "model_version", "model_alias")


def make_champion_run(run_id, base_score, version):
    return make_model_run(run_id, base_score, version, model_alias="champion")


def test_selects_runs_by_exact_name_then_numeric_version_then_highest_id(spark):
    runs_df = make_model_runs_df(
        spark,
        make_champion_run(1, 0.0, "9"),
        make_champion_run(2, 0.0, "010"),
        make_model_run(3, version="10"),
        make_model_run(4, version="11b", start_time=at("2020-01-01")),
        make_model_run(
            5,
            run_name="boosted_trial",
            start_time=at("2030-01-01"),
            model_alias="Champion",
        ),
        make_model_run(6, version="50", model_name="demand", model_alias="champion"),
    )
    selected_ids = [
        selector(runs_df).run_id
        for selector in (selection.champion, selection.challenger, selection.candidate)
    ]
    assert selected_ids == [2, 3, 3]
    assert selection.get_latest_demand_model(runs_df).run_id == 6
    assert selection.get_next_version(runs_df) == "11"


def test_rejects_exactly_ten_percent_improvement_without_updating_registry(
    warehouse, split
):
    store(warehouse, make_model_run(1, 21.0))
    assert rows(governance.register_candidate(warehouse, split)) == [
        (1, 1, 9.0, 10.0, 10.0, False, None)
    ]
    assert warehouse.registry.revision() == 1


def test_registration_is_idempotent_and_preserves_champion(warehouse, split):
    store(warehouse, make_champion_run(1, 0.0, "9"), make_model_run(2, 21.5))
    for _ in range(2):
        assert rows(
            governance.register_candidate(warehouse, split),
            "accepted",
            "registered_version",
        ) == [(True, "10")]
    assert get_registry_rows(warehouse) == [(1, "9", "champion"), (2, "10", None)]


@pytest.mark.parametrize(
    ("runs", "decision", "winner"),
    [
        (
            [make_model_run(1, 29.0, "9"), make_model_run(2, 0.0, "10")],
            "first_champion",
            "10",
        ),
        (
            [make_model_run(1, 30.0, "9"), make_champion_run(2, 0.0, "10")],
            "unchanged",
            "10",
        ),
        (
            [
                make_champion_run(0, 30.0, "8"),
                make_champion_run(1, 28.0, "9"),
                make_model_run(2, 29.0, "10"),
            ],
            "promoted",
            "10",
        ),
        (
            [
                make_champion_run(0, 0.0, "8"),
                make_champion_run(1, 29.0, "9"),
                make_model_run(2, 31.0, "10"),
            ],
            "kept",
            "9",
        ),
    ],
    ids=["first champion", "same version", "strictly better", "equally good"],
)
def test_promotion_is_idempotent_and_leaves_exactly_one_champion(
    warehouse, split, runs, decision, winner
):
    store(
        warehouse,
        *runs,
        make_model_run(9, version="1", model_name="demand", model_alias="champion")
    )
    promotion_df = governance.promote_champion(warehouse, split)
    assert rows(promotion_df, "decision", "new_champion_version") == [
        (decision, winner)
    ]
    governance.promote_champion(warehouse, split)
    champions_df = warehouse.registry.runs().filter("model_alias = 'champion'")
    assert rows(champions_df, "model_name", "model_version") == [
        ("demand", "1"),
        ("fare", winner),
    ]


def test_registration_requires_candidate_and_promotion_requires_version(
    warehouse, split
):
    store(warehouse, make_model_run(1, run_name="boosted_trial"))
    for job in (governance.register_candidate, governance.promote_champion):
        with pytest.raises(MissingModelError):
            job(warehouse, split)


def test_registry_ignores_partially_written_revision(spark, warehouse, configure):
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    store(warehouse, make_model_run(1))
    files.write_json(
        spark,
        warehouse.path("registry", "000002", "part-0.parquet"),
        "made up: cut short",
    )
    assert get_registry_rows(warehouse) == [(1, None, None)]
    warehouse.registry.assign_version(1, "1")
    assert get_registry_rows(warehouse) == [(1, "1", None)]


def test_ranks_versions_across_passes_and_breaks_ties_by_lowest_run_id(
    spark, split, monkeypatch
):
    monkeypatch.setattr(scoring, "MODELS_PER_PASS", 2)
    runs_df = make_model_runs_df(
        spark,
        make_champion_run(3, 29.0, "1"),
        make_model_run(1, 0.0, "2"),
        make_model_run(2, 31.0, "3"),
        make_model_run(4, 30.0),
    )
    assert rows(
        scoring.compare_versions(split, runs_df),
        "position",
        "run_id",
        "is_champion",
        "mae_improvement_pct",
    ) == [
        (1, 2, False, 90.0),
        (2, 3, True, 90.0),
        (3, 1, False, -200.0),
    ]
    assert scoring.compare_versions(
        split, make_model_runs_df(spark, make_model_run(1))
    ).isEmpty()


def test_ground_truth_uses_latest_source_month_including_late_arriving_rows(
    spark, warehouse
):
    latest_source_key = make_source_key("2025-02")
    records = [
        trip("2025-03-01", source_key=make_source_key("2025-01")),
        trip("2025-02-05", total_amount=12.0),
    ]
    records += [
        trip("2001-01-01", source_key=latest_source_key, total_amount=16.0),
        trip("2025-02-05", tip_amount=None),
    ]
    features_df = make_features_df(spark, records)
    evaluation_df = governance.evaluate_ground_truth(
        warehouse,
        features_df,
        make_model_runs_df(spark, make_champion_run(1, 10.0, "3")),
    )
    assert rows(
        evaluation_df, "processing_month", "model_version", "scored_rows", "mae"
    ) == [("02", "3", 2, 4.0)]
    published_metrics = dict(
        rows(warehouse.table("model_metrics"), "metric_name", "metric_value")
    )
    assert published_metrics == {"mae": 4, "pct_within_2usd": 50}
    assert governance.evaluate_ground_truth(
        warehouse, features_df, make_model_runs_df(spark)
    ).isEmpty()
