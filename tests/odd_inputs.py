"""Input tables extended with synthetic edge-case rows, many of them intentionally invalid."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flagfall.sources.inputs import INPUT_SCHEMAS
from tests import builders
from tests.builders import (
    NOON,
    at,
    make_source_key,
    lake_file,
    make_model_run,
    payload,
    request_body,
    make_stump,
    trip,
)

EDGE_CASE_TRIPS = [
    {"source_key": make_source_key("2025-03")},
    trip("2025-03-09 02:30:00"),
    trip("2025-03-09 01:55:00", seconds=4200),
    trip("1969-12-31 23:59:59.5", seconds=0.75, source_key=make_source_key("2025-01")),
    trip("2025-09-02 08:00:00.1", seconds=0.5),
    trip("2025-09-03 08:00:00.9", seconds=86_399.2),
    trip("2025-09-04", trip_distance=math.inf),
    trip("2025-09-04", fare_amount=-math.inf, total_amount=math.nan),
    trip(
        "2025-09-04", tip_amount=math.inf, tolls_amount=math.nan, airport_fee=-math.inf
    ),
    trip("2025-09-05", tip_amount=12.0),
    trip("2025-09-05", tip_amount=14.5),
    trip("2025-09-06", route=(-1, 2**40)),
    *[trip("2025-06-06", route=(262, 263), trip_distance=1.005)] * 11,
    trip(
        "2025-09-07",
        source_key="raw/month=09/x/year=2025/yellow_tripdata [1] a+b 100% ó.parquet",
    ),
    trip(
        "2025-09-07",
        source_key="raw/year=25/month=08/retry/year=2025/month=09/yellow_tripdata.parquet",
    ),
    trip(
        "2025-09-07",
        source_key="raw/year=2025/month=09/yellow_tripdata_2025-09.PARQUET",
    ),
    trip("2025-09-07", source_key="staging/year=2025/month=09/shuttle_rides.parquet"),
    trip("2025-09-07", source_key="raw/YEAR=2025/month=09/yellow_tripdata.parquet"),
    trip(
        "2024-11-07", source_key="historical/year=2023/month=13/yellow_tripdata.parquet"
    ),
    trip(
        "2024-09-07",
        passenger_count=0,
        source_key=make_source_key("2024-09", "historical"),
    ),
]

EDGE_CASE_ROWS = {
    "raw_trips": EDGE_CASE_TRIPS,
    "redelivered_trips": [
        trip(source_key="legacy/resent.parquet", delivered_at=at("2025-12-01")),
        trip("2025-11-02", passenger_count=None, delivered_at=at("2025-12-01")),
        trip("2025-04-02", delivered_at=at("2026-03-08 02:30:00.000001")),
        trip(
            "2025-04-03",
            delivered_at=at("2026-03-08 02:30:00.000001"),
            source_key=make_source_key("2025-04", suffix="_b"),
        ),
        trip("2025-04-04", delivered_at=at("2026-03-08 02:30:00")),
    ],
    "zone_lookup": [
        {"locationid": -1, "borough": "", "zone_name": "", "service_zone": " Airports"},
        {
            "locationid": 999,
            "borough": 'Ça "va"',
            "zone_name": ' two\r\nlines,\n\\ "quoted" ',
            "service_zone": "null",
        },
    ],
    "lake_files": [
        lake_file("historical/year=2023/month=13/a.parquet", []),
        lake_file(
            make_source_key("2025-01", "historical", "_twice"),
            [("x", "int"), ("x", "int"), ("X", None), (None, "int")],
        ),
        lake_file("/year=2025/month=01/no_area.parquet", [("x", "double")]),
        lake_file("raw/year=2025/month=01"),
        lake_file("other/year=2025/month=01/", size=2**40),
    ],
    "arrival_events": builders.arrival_events(
        [
            payload(7),
            payload(make_source_key("2025-13"), ["trip-lake"]),
            payload(make_source_key("2025-01")) + "}",
            "[]",
            "null",
            "",
        ]
    ),
    "quote_requests": builders.quote_requests(
        [
            request_body(pickup_datetime="2026-03-08 02:30"),
            request_body(pickup_datetime="2026-02-29 10:00"),
            request_body(pickup_zone=262, dropoff_zone=263),
            request_body(pickup_zone=10**30),
            request_body() + " trailing",
            "null",
        ],
        first_id=-10,
    ),
    "place_questions": [
        {
            "question_id": -1,
            "asked_at": NOON,
            "from_place": "e",
            "to_place": "LINES,\n",
            "pickup_datetime": NOON,
        },
        {
            "question_id": -2,
            "asked_at": NOON,
            "from_place": "\tpark",
            "to_place": " PARK ",
            "passenger_count": 0,
        },
    ],
    "model_runs": [
        make_model_run(
            -1,
            version="beta",
            feature_names=["", "season_"],
            nodes=make_stump(1, 0.5, 1.0, 2.0, tree_no=-3),
        ),
        make_model_run(
            -2,
            version="0008",
            feature_names=["season_fall"],
            nodes=make_stump(0, 1.0, 1.0, 9.0),
        ),
        make_model_run(-3, version="99", model_name="Fare", model_alias="champion"),
    ],
}


def write_edge_case_inputs(data_dir: str, folder: Path) -> None:
    """Copy the input tables from ``data_dir`` to ``folder``, appending ``EDGE_CASE_ROWS``."""
    for name, schema in INPUT_SCHEMAS.items():
        edge_case_table = builders.make_arrow_table(EDGE_CASE_ROWS[name], schema)
        source_table = pq.read_table(f"{data_dir}/{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            folder / f"{name}.parquet",
        )
