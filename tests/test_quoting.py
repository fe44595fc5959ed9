import json
import random
import shutil
from collections import Counter
from pathlib import Path

import pytest

from flagfall import schemas
from flagfall.errors import JobError, MissingModelError
from flagfall.jobs import serving, statistics
from flagfall.models.ensemble import SavedModel
from flagfall.operators import places
from flagfall.operators.quoting import Quoter, compute_price_impact
from flagfall.operators.requests import filter_valid_requests, validate
from flagfall.operators.routes import RouteStatistics
from flagfall.operators.zones import zone_flags
from flagfall.sources.bundle import load_bundle
from flagfall.sources.scratch import create_small_df
from tests.builders import (
    NOON,
    ZONES,
    make_clean_df,
    make_features_df,
    make_model_run,
    quote_requests,
    request_body,
    rows,
    make_model_runs_df,
    make_stump,
    trip,
)

HISTORICAL_TRIPS = [
    *[trip(route=(3, 1), trip_distance=17.605, tolls_amount=6.94)] * 10,
    *[trip(route=(1, 2), trip_distance=0.2)] * 9,
    *[trip(route=(2, 1), trip_distance=1.234, tolls_amount=None, tip_amount=None)] * 12,
    trip(route=(5, 1), trip_distance=30.0),
    trip(route=(200, 1), trip_distance=40.0),
]


@pytest.fixture(scope="module")
def history(spark, zones):
    return RouteStatistics.of(make_clean_df(spark, HISTORICAL_TRIPS), zones)


def make_quote_requests_df(spark, *bodies):
    return create_small_df(spark, quote_requests(bodies), schemas.QUOTE_REQUESTS_SCHEMA)


def collect_quote_responses(quoter, requests_df):
    quotes_df = quoter.quote(validate(requests_df))
    return [row[1:] for row in rows(quotes_df, "request_id", *serving.RESPONSE_COLUMNS)]


def make_place_questions_df(spark, *question_specs):
    records = [
        {
            "question_id": question_id,
            "from_place": from_place,
            "to_place": to_place,
            "pickup_datetime": NOON,
            **overrides,
        }
        for question_id, (from_place, to_place, overrides) in enumerate(question_specs)
    ]
    return create_small_df(spark, records, schemas.PLACE_QUESTIONS_SCHEMA)


def test_zone_pair_stats_round_only_distance_and_require_ten_trips_for_reliability(
    history,
):
    assert rows(history.zone_pair_stats.filter("pulocationid < 5")) == [
        (1, 2, 0.2, 0.0, 12.0, 9, False),
        (2, 1, 1.23, None, None, 12, True),
        (3, 1, 17.61, 6.94, 12.0, 10, True),
    ]


def test_borough_stats_keep_null_borough_and_drop_unmatched_zones(history):
    assert rows(history.borough_pair_stats) == [
        (None, "Manhattan", 30.0, 0.0, 1),
        ("Eastside", "Manhattan", 17.61, 6.94, 10),
        ("Manhattan", "Manhattan", 1.23, 0.0, 21),
    ]
    assert rows(history.global_stats) == [(1.234, 0.0, 33)]


def test_publishing_statistics_overwrites_all_three_tables(spark, warehouse, zones):
    statistics.publish_route_statistics(
        warehouse, make_clean_df(spark, HISTORICAL_TRIPS), zones
    )
    published_stats = statistics.publish_route_statistics(
        warehouse, make_clean_df(spark, [trip()]), zones
    )
    for name in published_stats.tables():
        assert rows(spark.table(warehouse.catalog_name(name)), "trip_count") == [(1,)]


def test_distance_estimate_falls_back_from_pair_to_borough_to_global(
    spark, zones, history
):
    routes = [(1, 2), (1, 3), (3, 1), (4, 2), (5, 1), (999, 998)]
    routes_df = make_clean_df(spark, [trip(route=route) for route in routes]).select(
        *schemas.ZONE_PAIR
    )
    assert rows(history.estimate_distance(routes_df, zones)) == [
        (1, 2, 9, "borough", 1.23),
        (1, 3, 0, "global", 1.234),
        (3, 1, 10, "pair", 17.61),
        (4, 2, 0, "borough", 17.61),
        (5, 1, 1, "global", 1.234),
        (999, 998, 0, "global", 1.234),
    ]


def test_request_features_match_equivalent_trip_features(spark, zones, history):
    request_df = make_quote_requests_df(
        spark,
        request_body(pickup_zone=3, dropoff_zone=1, pickup_datetime="2026-03-08T02:30"),
    )
    features_df = Quoter(None, zone_flags(zones), history).features(
        validate(request_df)
    )
    expected_df = make_features_df(
        spark, [trip("2026-03-08 02:30", route=(3, 1), trip_distance=17.61)]
    )
    assert rows(features_df, *schemas.PRETRIP_FEATURES) == rows(
        expected_df, *schemas.PRETRIP_FEATURES
    )


@pytest.mark.parametrize(
    ("prediction", "fare"),
    [(58.334, 58.33), (-7.84, 3.0), (10.125, 10.12), (10.375, 10.38)],
)
def test_fare_is_clamped_to_minimum_and_rounded_half_even_to_cents(
    spark, zones, history, prediction, fare
):
    quoter = Quoter(
        SavedModel.first_of(make_model_runs_df(spark, make_model_run(1, prediction))),
        zone_flags(zones),
        history,
    )
    requests_df = make_quote_requests_df(spark, request_body(), "{")
    assert collect_quote_responses(quoter, requests_df) == [
        (None, fare, "USD"),
        ("invalid_json", None, None),
    ]


def test_fare_is_null_without_model_or_history(spark, zones, history):
    model = SavedModel.first_of(make_model_runs_df(spark, make_model_run(1)))
    for quoter in (
        Quoter(None, zone_flags(zones), history),
        Quoter.from_history(model, make_clean_df(spark, []), zones),
    ):
        requests_df = make_quote_requests_df(spark, request_body(), "{")
        assert collect_quote_responses(quoter, requests_df) == [
            ("no_model", None, None),
            ("invalid_json", None, None),
        ]


def test_price_impact_compares_final_quoted_fares(spark, zones, history):
    champion = SavedModel.first_of(make_model_runs_df(spark, make_model_run(1, 5.0)))
    challenger = SavedModel.first_of(
        make_model_runs_df(
            spark, make_model_run(2, 0.0, nodes=make_stump(0, 10.0, -1.0, 50.0))
        )
    )
    valid_df = filter_valid_requests(
        validate(
            make_quote_requests_df(
                spark, request_body(), request_body(), request_body(pickup_zone=3), "{"
            )
        )
    )
    quoter = Quoter(champion, zone_flags(zones), history)
    assert rows(compute_price_impact(valid_df, quoter, challenger)) == [
        ("borough", 3, 5.0, 41 / 3, -2.0, 45.0, 1)
    ]
    assert compute_price_impact(valid_df, quoter, None).isEmpty()


def test_bundle_is_self_contained_and_only_borough_table_is_optional(
    spark, warehouse, zones, history, tmp_path
):
    champion = make_model_run(
        1, 0.0, "../7", model_alias="champion", nodes=make_stump(0, 10.0, 8.0, 50.0)
    )
    bundle_dir = Path(
        serving.export_bundle(
            warehouse, history, zones, make_model_runs_df(spark, champion)
        )
    )
    assert bundle_dir.parent.name == "bundles"

    requests_df = make_quote_requests_df(
        spark, request_body(pickup_zone=4, dropoff_zone=2)
    )
    serving.quote_requests(
        requests_df, load_bundle(spark, str(bundle_dir)), str(tmp_path / "responses")
    )
    lines = [
        line
        for part_file in (tmp_path / "responses").glob("part-*")
        for line in part_file.read_text().splitlines()
    ]
    assert [json.loads(line) for line in lines] == [
        {"request_id": 0, "estimated_fare_total": 50.0, "currency": "USD"}
    ]

    def copy_bundle_without(table_name):
        return str(
            shutil.copytree(
                bundle_dir,
                tmp_path / table_name,
                ignore=shutil.ignore_patterns(table_name),
            )
        )

    assert collect_quote_responses(
        load_bundle(spark, copy_bundle_without("borough_pair_stats")), requests_df
    ) == [(None, 8.0, "USD")]
    with pytest.raises(JobError, match="lacks its zone_flags"):
        load_bundle(spark, copy_bundle_without("zone_flags"))


def test_export_bundle_requires_champion_model(spark, warehouse, zones, history):
    with pytest.raises(MissingModelError):
        serving.export_bundle(
            warehouse,
            history,
            zones,
            make_model_runs_df(spark, make_model_run(1, 9.0, "1")),
        )


def test_resolve_places_returns_all_zone_name_substring_matches(spark, zones):
    expected = {
        "  HARBOR ": [1, 2, 264],
        "arbor nort": [1],
        "harbor nortx": [],
        "Harbor North, gate 5": [],
        "öSTER (": [4],
        "öster": [],
        "%": [6],
        "k_s": [6],
        "y": [3],
        ".*": [],
        "\tskyport": [],
        " ": [],
        None: [],
    }
    matches_df = places.resolve_places(
        make_place_questions_df(spark, *[(place, None, {}) for place in expected]),
        zones,
    )
    assert rows(
        matches_df.filter("side = 'from'"),
        "question_id",
        "match_no",
        "match_count",
        "locationid",
    ) == [
        (question_id, match_no, len(zone_ids), zone_id)
        for question_id, zone_ids in enumerate(expected.values())
        for match_no, zone_id in list(enumerate(zone_ids, 1)) or [(0, None)]
    ]


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        previous_costs = costs
        costs = [row]
        for index, target_char in enumerate(target):
            costs.append(
                min(
                    previous_costs[index] + (source_char != target_char),
                    previous_costs[index + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_suggestions_for_unmatched_places_match_brute_force(spark):
    short_name_zones = [
        {"locationid": 10 + index, "zone_name": name}
        for index, name in enumerate(["SoHo", "Ab Cd", "Ox"])
    ]
    zones_df = create_small_df(
        spark, ZONES + short_name_zones, schemas.ZONE_LOOKUP_SCHEMA
    )
    names_by_id = {
        zone["locationid"]: zone["zone_name"].lower()
        for zone in ZONES + short_name_zones
        if zone["zone_name"]
    }
    rng = random.Random(4)
    input_places = ["soko", "xy cd", "q", "sh", " "]
    for _ in range(600):
        place = rng.choice(list(names_by_id.values()))
        for _ in range(rng.randint(0, 3)):
            edit_pos = rng.randint(0, len(place))
            place = (
                place[:edit_pos]
                + rng.choice(["", "s", "ö", " "])
                + place[edit_pos + rng.randint(0, 1) :]
            )
        input_places.append(place)
    questions_df = make_place_questions_df(
        spark, *[(place, None, {}) for place in input_places]
    )
    assert rows(
        places.suggest_corrections(questions_df, zones_df).drop("zone_name")
    ) == sorted(
        (place, mentions, zone_id, edit_distance(place, name))
        for place, mentions in Counter(
            place.strip(" ") for place in input_places
        ).items()
        for zone_id, name in names_by_id.items()
        if edit_distance(place, name) <= 2
        and not any(place in zone_name for zone_name in names_by_id.values())
    )


def test_question_places_resolve_to_busiest_quotable_zone(spark, zones):
    questions_df = make_place_questions_df(
        spark,
        ("harbor", "s", {}),
        ("unknown", "nowhere", {}),
        ("p", "nowhere", {}),
        ("north", "town", {"pickup_datetime": None, "passenger_count": 9}),
        ("north", "town", {"passenger_count": 5}),
    )
    trips_df = make_clean_df(spark, [trip(route=(2, 1)), *[trip(route=(264, 1))] * 2])
    requests_df = places.convert_questions_to_requests(questions_df, zones, trips_df)
    assert rows(
        requests_df, "question_id", *schemas.ZONE_PAIR, "passenger_count", "error_code"
    ) == [
        (0, 2, 2, 1, None),
        (1, None, None, 1, "unknown_from_place"),
        (2, 3, None, 1, "unknown_to_place"),
        (3, 1, 4, 9, "missing_pickup_datetime"),
        (4, 1, 4, 5, "bad_passenger_count"),
    ]
