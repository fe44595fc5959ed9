import pytest

from flagfall import schemas
from flagfall.operators.requests import validate
from flagfall.sources.scratch import create_small_df
from tests.builders import at, quote_requests, request_body

VALID_BODY = request_body()

# Synthetic request bodies, most of them intentionally invalid, keyed by expected error code.
BODIES_BY_ERROR = {
    None: [
        VALID_BODY,
        f" \n{VALID_BODY}\t",
        request_body(pickup_zone=263, passenger_count=4),
        request_body(pickup_datetime="2024-02-29T23:59"),
        request_body(notes="x" * 20_000, previous={"pickup_zone": 999}),
        '{"pickup_zone": 999, "extra": {"a": 1, "a": 2}, ' + VALID_BODY[1:],
        '{"pickup_zone": {"a": 1, "a": 2}, ' + VALID_BODY[1:],
        request_body(notes='a "null": null \\', seal=None),
        VALID_BODY.replace("pickup_zone", "\\u0070ickup_zone"),
    ],
    "invalid_json": [
        "  ",
        "{not valid json",
        "null",
        "7",
        '"text"',
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        VALID_BODY + VALID_BODY,
        f"{VALID_BODY},{VALID_BODY}",
        VALID_BODY + "]",
        VALID_BODY + ',{"seal": "0"}]',
        "{null: 1, " + VALID_BODY[1:],
        VALID_BODY[:-1] + ', "notes": "\\null}',
        VALID_BODY[:-1] + ', "passenger_count": [1,,2]}',
        VALID_BODY[:-1] + ', "passenger_count": [tru]}',
        '{}],"items":[{},' + VALID_BODY,
        VALID_BODY.replace('"', "'"),
        VALID_BODY[:-1] + ",}",
        VALID_BODY.replace(": 1,", ": 01,"),
        VALID_BODY.replace(": 1,", ": NaN,"),
    ],
    "missing_pickup_zone": [
        None,
        "",
        "{}",
        VALID_BODY.upper(),
        f'{{"request": {VALID_BODY}}}',
    ],
    "missing_dropoff_zone": [
        request_body(dropoff_zone=..., pickup_datetime=..., pickup_zone=0)
    ],
    "missing_pickup_datetime": [request_body(pickup_datetime=..., passenger_count=9)],
    "bad_pickup_zone": [
        *(
            request_body(pickup_zone=zone)
            for zone in (0, 264, -3, 10**40, "7", 41.0, True, None, [7], {"id": 7})
        ),
        VALID_BODY.replace(": 1,", ": 1e1,"),
        VALID_BODY[:-1] + ', "pickup_zone": null}',
    ],
    "bad_dropoff_zone": [request_body(dropoff_zone="230", passenger_count=9)],
    "bad_passenger_count": [
        *(
            request_body(passenger_count=count, pickup_datetime="")
            for count in (0, 5, 1.5, "2", None)
        ),
        VALID_BODY[:-1] + ', "passenger_count": {"a": 1, "a": 2}}',
    ],
    "bad_pickup_datetime": [
        request_body(pickup_datetime=timestamp)
        for timestamp in (
            None,
            20260814,
            "2026-08-14",
            "2026-02-29 10:00",
            "2026-08-14 24:00:00",
            "2026-08-14 23:59:60",
            "2026-8-14 18:00:00",
            "2026-08-14 18:00:00Z",
            "2026-08-14 18:00:00.5",
            "2026-08-14 18:00:00\n",
            "0000-01-01 00:00",
        )
    ],
}
CASES = [
    (body, error_code)
    for error_code, bodies in BODIES_BY_ERROR.items()
    for body in bodies
]


@pytest.fixture(scope="module")
def validated(spark):
    requests_df = create_small_df(
        spark,
        quote_requests([body for body, _ in CASES]) * 2,
        schemas.QUOTE_REQUESTS_SCHEMA,
    )
    return validate(requests_df).drop("received_at").orderBy("request_id").collect()


def test_validate_deduplicates_requests(validated):
    assert [row.request_id for row in validated] == list(range(len(CASES)))


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=lambda number: f"{CASES[number][1]}-{number}"
)
def test_validate_returns_either_first_error_or_parsed_fields(validated, number):
    _, error_code, *fields = validated[number]
    assert error_code == CASES[number][1]
    assert [field is None for field in fields] == [error_code is not None] * 4


def test_validate_casts_fields_and_defaults_passenger_count_to_one(validated):
    assert tuple(validated[0]) == (0, None, 1, 2, at("2026-08-14 18:00"), 1)
    assert validated[3].pickup_datetime == at("2024-02-29 23:59")
