import json
import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from flagfall.models import ensemble
from flagfall.models.ensemble import SavedModel, TreeEnsemble
from flagfall.models.walk_forward import walk_forward
from flagfall.operators.cleaning import with_target
from flagfall.operators.scoring import ERROR_QUANTILES, score
from flagfall.operators.training_data import (
    FARE_INPUTS,
    hold_out_last_month,
    select_modelling_columns,
)
from flagfall.plans import champion
from flagfall.plans.common import load_features
from flagfall.schemas import MODEL_RUNS_SCHEMA, TARGET, ZONE_PAIR
from tests.builders import (
    make_arrow_table,
    column,
    make_features_df,
    make_source_key,
    make_metered_trips,
    make_model_run,
    rows,
    make_model_runs_df,
    make_stump,
    trip,
    reference_predict,
)


@pytest.fixture(scope="module")
def split(spark):
    return hold_out_last_month(
        select_modelling_columns(make_features_df(spark, make_metered_trips(2000)))
    )


def predict_reference_ridge(train_pdf, test_pdf):
    """Fit ridge regression as least squares with one extra row per penalized weight, then predict ``test_pdf``."""
    design_matrix = np.column_stack(
        [train_pdf[list(FARE_INPUTS)].to_numpy(float), np.ones(len(train_pdf))]
    )
    penalties = np.eye(len(FARE_INPUTS), len(FARE_INPUTS) + 1)
    weights = np.linalg.lstsq(
        np.vstack([design_matrix, penalties]),
        np.append(train_pdf[TARGET], np.zeros(len(FARE_INPUTS))),
    )[0]
    return test_pdf[list(FARE_INPUTS)].to_numpy(float) @ weights[:-1] + weights[-1]


def make_random_tree(rng, tree_no, num_features):
    """Build a random unbalanced tree with shuffled node IDs."""
    node_ids = rng.sample(range(1, 1000), 60)
    stack = [0]
    nodes = []
    while stack:
        node = {"tree_no": tree_no, "node_no": stack.pop()}
        if node_ids and rng.random() < 0.65:
            node |= {
                "feature_index": rng.randrange(num_features),
                "threshold": float(rng.randint(0, 5)),
            }
            node |= {"left_node": node_ids.pop(), "right_node": node_ids.pop()}
            stack += [node["left_node"], node["right_node"]]
        else:
            node["leaf_value"] = rng.randint(-64, 64) / 8
        nodes.append(node)
    return nodes


@pytest.mark.parametrize("tree_count", [0, 1, 40])
def test_ensemble_predictions_match_reference_tree_traversal(spark, tree_count):
    rng = random.Random(tree_count)
    feature_names = ["a", "b", "c", "d"]
    nodes = [
        node
        for tree_no in rng.sample(range(-50, 50), tree_count)
        for node in make_random_tree(rng, tree_no, 4)
    ]
    run = make_model_run(
        1, 0.5, feature_names=feature_names, nodes=rng.sample(nodes, len(nodes))
    )
    features = np.random.default_rng(0).integers(0, 11, (1500, 4)) / 2
    expected = [
        reference_predict(run, dict(zip(feature_names, row, strict=True)))
        for row in features
    ]
    assert (
        TreeEnsemble.from_arrow(make_arrow_table([run], MODEL_RUNS_SCHEMA))
        .predict(features)
        .tolist()
        == expected
    )


def test_matches_features_by_exact_name_and_defaults_unknown_to_zero(spark):
    feature_names = [
        "fare_amount",
        "Trip_Distance",
        "season_winter",
        "season_fall",
        "trip_distance",
    ]
    nodes = [
        node
        for index in range(5)
        for node in make_stump(index, 1.0, 0.0, 10.0**index, tree_no=index)
    ]
    model = SavedModel.first_of(
        make_model_runs_df(
            spark, make_model_run(1, 0.0, feature_names=feature_names, nodes=nodes)
        )
    )
    assert column(
        score(make_features_df(spark, [trip(trip_distance=1.0)]), model), "prediction"
    ) == [10_100.0]


def test_rejects_cyclic_or_oversized_model(spark, monkeypatch):
    cyclic_nodes = [
        {
            "tree_no": 0,
            "node_no": 0,
            "feature_index": 0,
            "threshold": 1.0,
            "left_node": 0,
            "right_node": 0,
        }
    ]
    with pytest.raises(ValueError, match="cycle"):
        SavedModel.first_of(
            make_model_runs_df(spark, make_model_run(1, nodes=cyclic_nodes))
        )
    monkeypatch.setattr(ensemble, "MAX_NODES", 2)
    with pytest.raises(PySparkException, match="more than 2 nodes"):
        SavedModel.first_of(
            make_model_runs_df(
                spark, make_model_run(1, nodes=make_stump(0, 1.0, 0.0, 1.0))
            )
        )


def test_error_quantiles_use_nearest_rank(spark, odd_dir):
    scored_pdf = (
        champion.score_trips(spark, odd_dir).toArrow().to_pandas().dropna(subset=TARGET)
    )
    errors_by_zone = (
        (scored_pdf.prediction - scored_pdf[TARGET])
        .abs()
        .groupby(scored_pdf.pulocationid)
        .agg(sorted)
    )
    assert rows(champion.champion_error_quantiles(spark, odd_dir)) == [
        (
            zone,
            len(errors),
            *(errors[math.ceil(q * len(errors)) - 1] for q in ERROR_QUANTILES.values()),
            errors[-1],
        )
        for zone, errors in errors_by_zone.items()
    ]


def assert_walk_forward_matches_reference(features_df):
    """Assert that walk-forward metrics match refitting the baseline and ridge models from scratch each month."""
    trips_pdf = (
        with_target(features_df)
        .toArrow()
        .to_pandas()
        .dropna(subset=["processed_year", TARGET])
    )
    trips_pdf = trips_pdf.assign(
        **{
            name: trips_pdf.season == name.removeprefix("season_")
            for name in FARE_INPUTS[-4:]
        }
    )
    months = trips_pdf.processed_year + trips_pdf.processing_month
    expected = []
    for test_month in sorted(set(months))[1:]:
        train_pdf = trips_pdf[months < test_month]
        test_pdf = trips_pdf[months == test_month]
        medians = train_pdf.groupby(list(ZONE_PAIR))[TARGET].median().rename("naive")
        baseline_errors = (
            test_pdf.join(medians, on=list(ZONE_PAIR)).naive.fillna(
                train_pdf[TARGET].median()
            )
            - test_pdf[TARGET]
        )
        ridge_errors = predict_reference_ridge(train_pdf, test_pdf) - test_pdf[TARGET]
        metrics = (
            baseline_errors.abs().mean(),
            ridge_errors.abs().mean(),
            (ridge_errors**2).mean() ** 0.5,
        )
        expected.append(
            pytest.approx(
                (
                    test_month[:4],
                    test_month[4:],
                    len(train_pdf),
                    len(test_pdf),
                    *metrics,
                )
            )
        )
    assert rows(walk_forward(features_df)) == expected


def test_walk_forward_matches_refitting_on_prior_months(spark):
    edge_case_rows = [
        *[trip("2025-02-03", total_amount=40.0)] * 100,
        trip("2025-09-03", route=(999, 0), tip_amount=20.0),
        trip("2091-07-01", source_key=make_source_key("2025-01")),
        trip("2025-06-03", tip_amount=None),
        trip(source_key="legacy/a.parquet", total_amount=900.0),
    ]
    assert_walk_forward_matches_reference(
        make_features_df(spark, make_metered_trips(300) + edge_case_rows)
    )


def test_walk_forward_matches_refitting_on_input_tables(spark, small_dir):
    assert_walk_forward_matches_reference(
        load_features(spark, small_dir, by_month=True)
    )


@pytest.mark.parametrize("records", [[], [trip()]], ids=["no month", "one month"])
def test_walk_forward_requires_two_months(spark, records):
    assert walk_forward(make_features_df(spark, records)).isEmpty()


def predict_reference_tree(features, labels, depth, min_rows):
    """Fit a regression tree by exhaustive split search and return each row's leaf mean."""
    split_masks = [
        features[:, index] < threshold
        for index in range(features.shape[1])
        for threshold in np.unique(features[:, index])
    ]
    split_masks = [
        left
        for left in split_masks
        if depth and min(left.sum(), (~left).sum()) >= min_rows
    ]
    predictions = np.full(len(labels), labels.mean())
    if split_masks:
        best_split = min(
            split_masks,
            key=lambda left: labels[left].var() * left.sum()
            + labels[~left].var() * (~left).sum(),
        )
        for mask in (best_split, ~best_split):
            predictions[mask] = predict_reference_tree(
                features[mask], labels[mask], depth - 1, min_rows
            )
    return predictions
