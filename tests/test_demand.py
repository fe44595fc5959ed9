import math
import os
import random
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from flagfall.jobs import forecasting as jobs
from flagfall.models.ensemble import SavedModel
from flagfall.models.recursion import recursive_forecast
from flagfall.operators import forecasting
from flagfall.operators.demand import DEMAND_INPUTS, DemandHistory, hourly_demand
from flagfall.operators.outages import detect_outages
from flagfall.plans import demand as plans
from flagfall.plans.common import END_OF_HISTORY
from flagfall.sources.scratch import create_small_df
from tests.builders import (
    at,
    make_clean_df,
    make_model_run,
    rows,
    make_model_runs_df,
    make_stump,
    trip,
    reference_predict,
)
from tests.comparing import assert_same_rows

START = at("2025-02-20")
HOUR = timedelta(hours=1)


def make_demand_history(spark, series_by_zone, **bounds):
    records = [
        {"pulocationid": zone, "ts": START + index * HOUR, "trips": trips}
        for zone, series in series_by_zone.items()
        for index, trips in enumerate(series)
        if trips
    ]
    hourly_df = create_small_df(
        spark, records, "pulocationid bigint, ts timestamp_ntz, trips bigint"
    )
    return DemandHistory.of(hourly_df, **bounds)


def expected_demand_inputs(zone, series, index):
    ts = START + index * HOUR
    prior_week = series[index - 168 : index]
    calendar_features = ts.hour, ts.weekday(), ts.month, int(ts.weekday() >= 5)
    values = (
        zone,
        *calendar_features,
        prior_week[-1],
        prior_week[-24],
        prior_week[0],
        sum(prior_week) / 168,
    )
    return dict(zip(DEMAND_INPUTS, values, strict=True))


@pytest.fixture(scope="module")
def series():
    """Trip counts for 500 hours spanning the start of DST: one busy zone and two with a single early or late trip."""
    rng = random.Random(5)
    busy_zone_counts = [1, *(rng.choice([0, 0, 1, 4, 9]) for _ in range(498)), 1]
    return {1: busy_zone_counts, 2: [0, 3] + [0] * 498, 3: [0] * 450 + [2] + [0] * 49}


@pytest.fixture(scope="module")
def history(spark, series):
    return make_demand_history(spark, series)


def test_aggregates_trips_by_wall_clock_hour(spark):
    pickup_times = [
        "2025-03-09 02:00",
        "2025-03-09 02:59:59.9",
        "2025-03-09 03:00",
        "1969-12-31 22:59:59.5",
    ]
    assert rows(
        hourly_demand(make_clean_df(spark, map(trip, pickup_times))), "ts", "trips"
    ) == [
        (at("1969-12-31 22:00"), 1),
        (at("2025-03-09 02:00"), 2),
        (at("2025-03-09 03:00"), 1),
    ]


def test_out_of_range_timestamps_do_not_extend_series_or_add_zones(spark):
    counts = {1: [0, 5] + [0] * 23 + [7], 2: [9], 3: [0] * 26 + [1]}
    actual = rows(
        make_demand_history(spark, counts, before=START + 26 * HOUR, days=1).series()
    )
    assert actual == [
        (1, START + index * HOUR, counts[1][index]) for index in range(1, 26)
    ]


def test_features_match_reference_and_hold_out_169_hours(series, history):
    assert rows(
        history.features(), "pulocationid", "ts", "trips", *DEMAND_INPUTS[1:], "split"
    ) == [
        (
            zone,
            START + index * HOUR,
            trips[index],
            *list(expected_demand_inputs(zone, trips, index).values())[1:],
            split,
        )
        for zone, trips in series.items()
        for index, split in enumerate(["train"] * 163 + ["test"] * 169, start=168)
    ]


def test_holdout_features_match_test_split_of_full_features(history):
    assert_same_rows(history.test(), history.features().where("split = 'test'"))


def test_detects_sustained_outage_and_ignores_normal_overnight_lows(spark):
    counts = [0 if index % 24 == 3 else 10 for index in range(3 * 168)]
    counts[200:204] = [1, 0, 0, 2]
    counts[300] = 0
    assert rows(detect_outages(make_demand_history(spark, {1: counts}))) == [
        (START + 200 * HOUR, START + 203 * HOUR, 3, 40.0)
    ]
    assert detect_outages(make_demand_history(spark, {})).isEmpty()


def test_gap_between_early_outliers_and_data_start_is_not_an_outage(spark):
    assert detect_outages(
        make_demand_history(spark, {1: [1, *[0] * 20, 4, *[0] * 30, *[10] * 4 * 168]})
    ).isEmpty()


def test_detects_single_outage_in_large_dataset(spark):
    (outage,) = plans.demand_outages(
        spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    ).collect()
    assert (outage.first_ts.year, outage.first_ts.month) == (2025, 2)


def test_forecast_reuses_prior_week_features_and_is_non_negative(
    spark, warehouse, series, history
):
    nodes = make_stump(1, 4.0, -2.0, 6.5) + make_stump(0, 0.5, 0.0, 99.0, tree_no=1)
    run = make_model_run(1, 0.0, feature_names=["trips", "lag_1h"], nodes=nodes)
    predict = forecasting.build_saved_predictor(
        SavedModel.first_of(make_model_runs_df(spark, run))
    )
    assert rows(jobs.publish_forecast(warehouse, history, predict)) == [
        (zone, START + (index + 168) * HOUR, 6.5 * (trips[index - 1] >= 4))
        for zone, trips in series.items()
        for index in range(332, 500)
    ]
    assert jobs.publish_forecast(
        warehouse, history, forecasting.build_saved_predictor(None)
    ).isEmpty()


def test_recursive_forecast_matches_per_zone_reference(spark, series, history):
    thresholds = [2.0, 12.0, 3.0, 3.0, 1.0, 1.5, 0.5, 4.0, 2.7, 0.5]
    nodes = [
        node
        for index, threshold in enumerate(thresholds)
        for node in make_stump(index, threshold, -0.25, index / 8, index)
    ]
    run = make_model_run(
        1, 0.5, feature_names=[*DEMAND_INPUTS, "is_holiday"], nodes=nodes
    )
    expected = []
    for zone, trips in series.items():
        extended_series = list(trips)
        for step in range(1, 169):
            extended_series.append(
                max(
                    0.0,
                    reference_predict(
                        run,
                        expected_demand_inputs(
                            zone, extended_series, len(extended_series)
                        ),
                    ),
                )
            )
            expected.append(
                (zone, START + (499 + step) * HOUR, step, extended_series[-1])
            )
    assert (
        rows(
            recursive_forecast(
                history, SavedModel.first_of(make_model_runs_df(spark, run))
            )
        )
        == expected
    )


@pytest.mark.parametrize(("hours", "forecasts"), [(167, 0), (168, 168)])
def test_recursive_forecast_requires_full_week_of_history(spark, hours, forecasts):
    model = SavedModel.first_of(make_model_runs_df(spark, make_model_run(1)))
    assert (
        recursive_forecast(make_demand_history(spark, {1: [1] * hours}), model).count()
        == forecasts
    )


def test_boosted_trees_outperform_weekly_baseline_on_input_tables(spark, medium_dir):
    scored_pdf = plans.demand_boosted_trees(spark, medium_dir).toArrow().to_pandas()
    assert scored_pdf.prediction.min() >= 0
    assert ((scored_pdf.prediction - scored_pdf.trips) ** 2).mean() < (
        (scored_pdf.lag_168h - scored_pdf.trips) ** 2
    ).mean()
    assert scored_pdf.prediction.sum() == pytest.approx(scored_pdf.trips.sum(), rel=0.3)


def test_recursive_plan_forecasts_one_week_with_latest_saved_model(spark, small_dir):
    runs = pq.read_table(f"{small_dir}/model_runs.parquet").to_pylist()
    latest_run = max(
        runs,
        key=lambda run: (
            run["model_name"] == "demand",
            run["start_time"],
            run["run_id"],
        ),
    )
    series_pdf = (
        plans.load_demand_history(spark, small_dir, END_OF_HISTORY)
        .series(last_hours=168)
        .toArrow()
        .to_pandas()
    )
    zone = series_pdf.groupby("pulocationid").trips.sum().idxmax()
    zone_pdf = series_pdf[series_pdf.pulocationid == zone].sort_values("ts")
    extended_series = [0] * (
        (zone_pdf.ts.min() - START) // HOUR
    ) + zone_pdf.trips.tolist()
    for _ in range(168):
        extended_series.append(
            max(
                0.0,
                reference_predict(
                    latest_run,
                    expected_demand_inputs(zone, extended_series, len(extended_series)),
                ),
            )
        )
    forecast_pdf = (
        plans.demand_recursive_forecast(spark, small_dir)
        .toArrow()
        .to_pandas()
        .sort_values("step")
    )
    assert len(forecast_pdf) == len(series_pdf)
    assert forecast_pdf[
        forecast_pdf.pulocationid == zone
    ].forecast_trips.tolist() == pytest.approx(extended_series[-168:])
