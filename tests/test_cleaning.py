import math

import pytest

from flagfall.operators.cleaning import (
    QualityRules,
    clean,
    get_rejected_records,
    with_source_month,
)
from tests.builders import column, make_raw_df, rows, trip
from tests.comparing import get_physical_plan

VALID_CASES = [
    {"fare_amount": 0.01},
    {"fare_amount": 999.99},
    {"passenger_count": 6},
    {"seconds": 0.001},
    {"seconds": 86_399},
    {"pickup": "2025-01-15 12:00:00", "seconds": 86_399.9},
    {"pickup": "2025-11-01 12:00:00", "seconds": 86_000},
    {"tip_amount": None},
    {"route": (999, -1)},
]

REJECTED_CASES = [
    ({"pulocationid": None}, "pickup_zone"),
    ({"dolocationid": None}, "dropoff_zone"),
    ({"trip_distance": 0.0}, "distance"),
    ({"trip_distance": math.nan}, "distance"),
    ({"trip_distance": math.inf}, "distance"),
    ({"fare_amount": 0.0}, "fare_min"),
    ({"fare_amount": 1000.0}, "fare_max"),
    ({"fare_amount": math.nan}, "fare_min,fare_max"),
    ({"fare_amount": -math.inf}, "fare_min,fare_max"),
    ({"total_amount": -3.0, "fare_amount": -2.0}, "fare_min,total"),
    ({"passenger_count": 0}, "passengers_min"),
    ({"passenger_count": 7}, "passengers_max"),
    ({"passenger_count": None}, "passengers_min,passengers_max"),
    ({"tpep_pickup_datetime": None}, "pickup_time,time_order,duration"),
    ({"tpep_dropoff_datetime": None}, "dropoff_time,time_order,duration"),
    ({"seconds": 0}, "time_order"),
    ({"seconds": 86_400}, "duration"),
    ({"pickup": "2025-01-15 12:00:00.9", "seconds": 86_399.2}, "duration"),
    ({"pickup": "2025-03-08 12:00:00", "seconds": 86_400}, "duration"),
]


@pytest.fixture(scope="module")
def raw(spark):
    cases = VALID_CASES + [overrides for overrides, _ in REJECTED_CASES]
    return make_raw_df(
        spark,
        [
            trip(**overrides, vendorid=case_id)
            for case_id, overrides in enumerate(cases)
        ],
    )


def test_keeps_valid_boundary_records(raw):
    assert column(clean(raw), "vendorid") == list(range(len(VALID_CASES)))


def test_rejected_records_list_all_failed_rules(raw):
    assert rows(get_rejected_records(raw), "vendorid", "failed_rules") == list(
        enumerate(
            (failed_rules for _, failed_rules in REJECTED_CASES), len(VALID_CASES)
        )
    )


def test_keeps_duplicates_and_replaces_non_finite_values_with_null(spark):
    records = [trip(tip_amount=math.nan, tolls_amount=math.inf)] * 2 + [
        trip(tip_amount=2.5)
    ]
    assert rows(
        clean(make_raw_df(spark, records)),
        "tip_amount",
        "tolls_amount",
        "target_fare_total",
    ) == [
        (None, None, None),
        (None, None, None),
        (2.5, 0.0, 9.5),
    ]


def test_quality_thresholds_are_configurable(spark):
    assert (
        clean(
            make_raw_df(spark, [trip(passenger_count=8)]),
            QualityRules(max_passengers=8),
        ).count()
        == 1
    )


def test_source_month_uses_first_year_and_month_in_key(spark):
    expected = {
        "raw/year=2024/month=01/a.parquet": ("2024", "01"),
        "month=13/year=25/year=20251/month=02": ("2025", "13"),
        "raw/year=2024/month=1/a.parquet": (None, None),
        "raw/Year=2024/month=01/a.parquet": (None, None),
        "raw/year=２０２４/month=01/a.parquet": (None, None),
        "": (None, None),
    }
    result_df = with_source_month(
        make_raw_df(spark, [trip(source_key=key) for key in expected])
    )
    assert {
        row.source_key: (row.processed_year, row.processing_month)
        for row in result_df.collect()
    } == expected


def test_pushes_down_predicates_and_prunes_unused_columns(spark, small_dir):
    trips_df = clean(
        with_source_month(spark.read.parquet(f"{small_dir}/raw_trips.parquet"))
    )
    plan = get_physical_plan(
        trips_df.filter("processing_month = '02'").select("processed_year")
    )
    assert "GreaterThan(trip_distance,0.0)" in plan
    assert "store_and_fwd_flag" not in plan
    assert plan.count("regexp_extract") == 2
