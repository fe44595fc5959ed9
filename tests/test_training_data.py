import math

import pytest
from flagfall.functions.accuracy import metric_columns
from flagfall.operators.training_data import (
    ROW_ID_COLUMNS,
    hold_out_last_month,
    sample_by_hash,
)
from flagfall.sources import files
from flagfall.sources.scratch import create_small_df
from tests.builders import at, make_clean_df, rows, trip, write_parquet


def compute_metrics(spark, *pairs):
    records = [
        {"prediction": prediction, "target_fare_total": target}
        for prediction, target in pairs
    ]
    return (
        create_small_df(spark, records, "prediction double, target_fare_total double")
        .agg(*metric_columns())
        .first()
    )


def test_cutoff_preserves_time_of_day_and_boundary_row_is_in_test_set(spark):
    times = [
        "2001-01-01",
        "2025-02-28 23:09:59",
        "2025-02-28 23:10",
        "2025-03-31 23:10",
        "2025-04-01",
        "2091-01-01",
    ]
    records = [*map(trip, times), trip("2025-03-31 23:50", tip_amount=None)]
    split = hold_out_last_month(make_clean_df(spark, records), before=at("2025-04-01"))
    assert rows(split.labelled(), "tpep_pickup_datetime", "split") == list(
        zip(map(at, times[:4]), ["train", "train", "test", "test"], strict=True)
    )
    assert (split.train.count(), split.test.count()) == (2, 2)


def test_stored_duplicate_trips_are_sampled_independently(spark, tmp_path):
    write_parquet(tmp_path / "copies.parquet", [trip()] * 2500)
    assert (
        430
        < sample_by_hash(
            spark.read.parquet(str(tmp_path)), 0.2, identity=ROW_ID_COLUMNS
        ).count()
        < 570
    )


def test_baseline_learns_zone_pair_from_single_trip_but_not_its_reverse(spark):
    train = [trip("2025-01-05", total_amount=total) for total in (1.0, 2.0, 3.0, 4.0)]
    train.append(trip("2025-01-05", route=(3, 4), total_amount=50.0))
    test = [
        trip("2025-03-05", route=route, total_amount=999.0)
        for route in [(1, 2), (2, 1), (3, 4)]
    ]
    split = hold_out_last_month(make_clean_df(spark, train + test))
    assert rows(
        split.baseline.predict(split.test), "pulocationid", "pair_seen", "naive_pred"
    ) == [
        (1, True, 2.5),
        (2, False, 3.0),
        (3, True, 50.0),
    ]


def test_metrics_match_hand_computed_values(spark):
    actual = compute_metrics(
        spark, (4.4, 2.4), (11.0, 10.0), (20.0, 23.6), (None, 500.0)
    )
    sse = 4 + 1 + 3.6**2
    expected = (
        6.6 / 3,
        math.sqrt(sse / 3),
        1 - sse / (9.6**2 + 2**2 + 11.6**2),
        200 / 3,
        100 / 3,
    )
    assert tuple(actual) == pytest.approx(expected)


def test_within_10pct_always_counts_negative_targets_and_never_zero_targets(spark):
    assert compute_metrics(spark, (90.0, -1.0), (0.0, 0.0)).pct_within_10pct == 50


def test_undefined_metrics_are_null(spark):
    assert compute_metrics(spark, *[(1.0, 0.1)] * 7).r2 is None
    assert set(compute_metrics(spark, (None, 5.0))) == {None}
