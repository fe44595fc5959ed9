"""Check reports on small synthetic datasets against hand-computed results."""

from datetime import timedelta

import pytest

from flagfall import schemas
from flagfall.jobs import audits, ingest
from flagfall.operators import profiling
from flagfall.plans import champion, demand, quotes, trips
from flagfall.sources.inputs import INPUT_SCHEMAS
from tests.builders import (
    NOON,
    ZONES,
    at,
    make_source_key,
    make_model_run,
    quote_requests,
    request_body,
    rows,
    make_stump,
    trip,
    write_parquet,
)

MONDAY = at("2025-01-06")
HOUR = timedelta(hours=1)

# Predicts $2 for trips under 3 miles and $14 otherwise.
CHAMPION = make_model_run(
    1, 0.0, "4", model_alias="champion", nodes=make_stump(0, 3.0, 2.0, 14.0)
)
# Predicts 3 trips if the previous hour had any, and 0 otherwise.
DEMAND_MODEL = make_model_run(
    2,
    0.0,
    model_name="demand",
    feature_names=["lag_1h"],
    nodes=make_stump(0, 1.0, -1.0, 3.0),
)


@pytest.fixture
def tables(tmp_path):
    """Write a directory of input tables, defaulting to the standard zones and the two models above."""

    def write_tables(**overrides) -> str:
        for name, schema in INPUT_SCHEMAS.items():
            records = {
                "zone_lookup": ZONES,
                "model_runs": [CHAMPION, DEMAND_MODEL],
                **overrides,
            }.get(name, [])
            write_parquet(tmp_path / f"{name}.parquet", records, schema)
        return str(tmp_path)

    return write_tables


def pickups(*zones_and_hours: tuple[int, int]) -> list[dict]:
    return [
        trip(MONDAY + hour * HOUR, route=(zone, 1)) for zone, hour in zones_and_hours
    ]


def test_misdated_trips_uses_calendar_month_offsets_and_excludes_unpartitioned_and_invalid_trips(
    spark, tables
):
    times = ["2024-12-31 23:59:59", "2025-01-01", "2025-01-31 23:00", "2026-02-01"]
    records = [trip(time, source_key=make_source_key("2025-01")) for time in times]
    records += [trip(source_key="legacy/a.parquet"), trip(seconds=0)]
    assert rows(trips.misdated_trips(spark, tables(raw_trips=records))) == [
        ("2025", "01", -1, 1, 25.0, at(times[0]), at(times[0])),
        ("2025", "01", 0, 2, 50.0, at(times[1]), at(times[2])),
        ("2025", "01", 13, 1, 25.0, at(times[3]), at(times[3])),
    ]


def test_quote_backtest_estimates_from_training_set_and_applies_minimum_fare_to_both_quotes(
    spark, tables
):
    train = [
        *[trip(trip_distance=2.0)] * 10,
        *[trip(route=(3, 4), trip_distance=6.0)] * 9,
    ]
    test = [
        trip("2025-03-01", trip_distance=5.0),
        trip("2025-03-02", trip_distance=1.0),
        trip("2025-03-03", route=(3, 4), trip_distance=2.5),
        trip("2025-03-04", route=(5, 1), trip_distance=9.0),
        trip("2025-03-05", tip_amount=None),
    ]
    assert rows(quotes.quote_backtest(spark, tables(raw_trips=train + test))) == [
        ("borough", 1, 3.5, 9.0, 2.0, 0),
        ("global", 1, 7.0, 2.0, 9.0, 1),
        ("pair", 2, 2.0, 5.5, 9.0, 2),
    ]


def test_coverage_gaps_reports_routes_below_ten_trips_and_counts_distinct_valid_requests(
    spark, tables
):
    history = [*[trip()] * 10, *[trip(route=(3, 4), trip_distance=6.0)] * 9]
    sparse_route_body = request_body(pickup_zone=3, dropoff_zone=4)
    unseen_route_body = request_body(pickup_zone=5)
    requests = (
        quote_requests(
            [
                request_body(),
                sparse_route_body,
                unseen_route_body,
                sparse_route_body,
                "{",
            ]
        )
        * 2
    )
    assert rows(
        quotes.quote_coverage_gaps(
            spark, tables(raw_trips=history, quote_requests=requests)
        )
    ) == [
        (3, 4, 2, 50.0, NOON + timedelta(minutes=3), 9, "borough", 6.0),
        (5, 2, 1, 25.0, NOON + timedelta(minutes=2), 0, "global", 2.0),
    ]


def test_quotes_join_all_paid_fares_in_same_slot_after_redeliveries(spark, tables):
    def make_redelivered_trip(time, total, **overrides):
        return trip(time, total_amount=total, delivered_at=NOON, **overrides)

    history = [
        *[trip(trip_distance=4.0)] * 10,
        trip("2025-02-03 12:00", trip_distance=4.0, total_amount=99.0),
    ]
    matching_trips = [
        make_redelivered_trip("2025-02-04 11:00", total)
        for total in (11.999, 12.0, 16.0, 16.0, 900.0)
    ]
    matching_trips += [
        make_redelivered_trip("2025-02-05 22:00", 1.0, tip_amount=2.0),
        make_redelivered_trip("2025-02-05", 9.0, tip_amount=None),
    ]
    unmatched_trips = [
        make_redelivered_trip("2025-02-04 08:00", 50.0),
        make_redelivered_trip("2025-02-08 12:00", 50.0),
        make_redelivered_trip("2025-02-04", 50.0, route=(2, 1)),
    ]
    request_bodies = [
        request_body(pickup_datetime=time)
        for time in ("2025-02-03 12:00", "2026-02-03 12:00", "never")
    ]
    input_dir = tables(
        raw_trips=history,
        redelivered_trips=matching_trips + unmatched_trips,
        quote_requests=quote_requests(request_bodies) * 2,
    )
    first, second = rows(
        quotes.quotes_vs_paid_fares(spark, input_dir).drop("pickup_datetime")
    )
    assert first == pytest.approx(
        (0, 1, 2, 14.0, 6, 954.999 / 6, (2.001 + 2 + 2 + 2 + 886 + 15) / 6, 50.0)
    )
    assert second == (1, 1, 2, 14.0, 0, None, None, None)


def test_error_by_segment_labels_missing_boroughs_and_uses_inclusive_two_dollar_tolerance(
    spark, tables
):
    records = [
        trip(trip_distance=3.0),
        trip(total_amount=6.0),
        trip(tip_amount=None),
        trip("2025-01-15 07:00", route=(5, 3)),
        trip("2025-01-15 19:59", route=(200, 3)),
    ]
    assert rows(
        champion.champion_error_by_segment(spark, tables(raw_trips=records))
    ) == [
        ("(none)", "Eastside", 1, 1, 2, 12.0, 2.0, 10.0, 0.0, 2),
        ("Manhattan", "Manhattan", 0, 0, 2, 9.0, 8.0, 3.0, 50.0, 1),
    ]


def test_serving_bundle_has_exact_match_flags_and_per_zone_history(spark, tables):
    history = [
        *[trip()] * 10,
        *[trip(route=(1, 3))] * 9,
        trip(route=(3, 200)),
        trip(route=(200, 3)),
    ]
    assert rows(quotes.export_serving_bundle(spark, tables(raw_trips=history))) == [
        (1, "4", "Manhattan", True, False, 2, 1, 19),
        (2, "4", "Manhattan", True, False, 0, 0, 0),
        (3, "4", "Eastside", False, True, 1, 0, 1),
        (4, "4", "Eastside", False, False, 0, 0, 0),
        (5, "4", None, False, False, 0, 0, 0),
        (6, "4", "manhattan", False, False, 0, 0, 0),
        (264, "4", "Nowhere", False, False, 0, 0, 0),
    ]


def test_peak_zones_returns_top_ten_per_hour_and_breaks_ties_by_id(spark, tables):
    records = pickups(*[(zone, 0) for zone in range(1, 13)], (12, 167), (1, 168))
    peaks_df = demand.peak_forecast_zones(spark, tables(raw_trips=records))
    assert rows(peaks_df, "position", "pulocationid") == list(
        enumerate([12, *range(1, 10)], start=1)
    )
    assert rows(peaks_df)[:2] == [
        (MONDAY + 336 * HOUR, 1, 12, None, None, 3.0),
        (MONDAY + 336 * HOUR, 2, 1, "Harbor North", "Manhattan", 0.0),
    ]


def test_weekly_baseline_is_evaluated_on_169_hours_with_gaps_zero_filled(spark, tables):
    records = pickups((1, 0), (1, 231), *[(1, 232)] * 3, (1, 400))
    first_hour, last_hour, *metrics = demand.demand_naive_mae(
        spark, tables(raw_trips=records)
    ).first()
    assert (first_hour, last_hour) == (MONDAY + 232 * HOUR, MONDAY + 400 * HOUR)
    assert metrics == pytest.approx(
        [169, 4, (3 + 1 + 2) / 169, ((9 + 1 + 4) / 169) ** 0.5]
    )


def test_forecast_backtest_counts_weeks_back_from_last_hour(spark, tables):
    records = pickups((1, 0), (1, 167), (1, 336), *[(1, 400)] * 2, (1, 505))
    assert rows(demand.demand_forecast_backtest(spark, tables(raw_trips=records))) == [
        pytest.approx((0, 168, 3, (2 + 2) / 168, (2 + 3 + 1) / 168, (2 + 1 + 1) / 168)),
        pytest.approx((1, 2, 1, 2 / 2, (1 + 3) / 2, 1 / 2)),
    ]


def test_fee_missing_from_month_has_null_total_instead_of_zero(
    warehouse, landing, bucket
):
    old_schema = schemas.TRIP_FILE_SCHEMA.replace(
        ", cbd_congestion_fee double", ""
    ).replace("count bigint", "count double")
    write_parquet(
        bucket / make_source_key("2024-12"),
        [trip(passenger_count=2.0, airport_fee=1.75), trip(seconds=0)],
        old_schema,
    )
    write_parquet(
        bucket / make_source_key("2025-01"),
        [trip(cbd_congestion_fee=fee) for fee in (0.75, 0.0, None, float("nan"))],
    )
    table = warehouse.month_table("trips")
    for month in landing.month_folders("raw"):
        ingest.store_clean_months(table, landing, "raw", [month])
    assert rows(profiling.compute_fee_coverage(table.read())) == [
        ("2024", "12", 1, 2, 0, 1, 0, None, 1.75, None),
        ("2025", "01", 4, 4, 0, 0, 2, None, None, 0.75),
    ]


def test_schema_scan_reports_every_column_for_every_month(landing, bucket):
    write_parquet(
        bucket / make_source_key("2025-01", "historical"),
        [],
        "vendorid bigint, tip_amount double",
    )
    write_parquet(
        bucket / make_source_key("2025-02", "historical"), [trip()], "vendorid bigint"
    )
    write_parquet(bucket / make_source_key("2025-03"), [trip()], "fare_amount double")
    assert rows(audits.scan_month_schemas(landing)) == [
        ("2025-01", "tip_amount", True, "double"),
        ("2025-01", "vendorid", True, "bigint"),
        ("2025-02", "tip_amount", False, None),
        ("2025-02", "vendorid", True, "bigint"),
    ]
