"""Builders for small test inputs. All data is synthetic, including the intentionally invalid values."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall import schemas
from flagfall.operators.cleaning import clean, with_source_month
from flagfall.operators.features import trip_features
from flagfall.sources.scratch import create_small_df

NOON = datetime(2025, 1, 15, 12)

ZONES = [
    {
        "locationid": 1,
        "borough": "Manhattan",
        "zone_name": "Harbor North",
        "service_zone": "Core",
    },
    {
        "locationid": 2,
        "borough": "Manhattan",
        "zone_name": "Harbor South",
        "service_zone": "Core",
    },
    {
        "locationid": 3,
        "borough": "Eastside",
        "zone_name": "Skyport",
        "service_zone": "Airports",
    },
    {
        "locationid": 4,
        "borough": "Eastside",
        "zone_name": "Öster (Old Town)",
        "service_zone": "Outer",
    },
    {"locationid": 5, "borough": None, "zone_name": None, "service_zone": None},
    {
        "locationid": 6,
        "borough": "manhattan",
        "zone_name": "100% Park_Side",
        "service_zone": "airports",
    },
    {
        "locationid": 264,
        "borough": "Nowhere",
        "zone_name": "Harbor Unknown",
        "service_zone": None,
    },
]


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_source_key(year_month: str, area: str = "raw", suffix: str = "") -> str:
    year, month = year_month.split("-")
    return (
        f"{area}/year={year}/month={month}/yellow_tripdata_{year_month}{suffix}.parquet"
    )


def trip(
    pickup: datetime | str = NOON,
    seconds: float = 600,
    route: tuple[int, int] = (1, 2),
    **changes,
) -> dict:
    """Build a trip record that passes cleaning, with a $12 target and the source key of its pickup month."""
    pickup = at(pickup) if isinstance(pickup, str) else pickup
    return {
        "source_key": make_source_key(f"{pickup:%Y-%m}"),
        "vendorid": 11,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "store_and_fwd_flag": "N",
        "pulocationid": route[0],
        "dolocationid": route[1],
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 0.0,
        "tolls_amount": 0.0,
        "total_amount": 12.0,
        **changes,
    }


def make_metered_trips(
    count: int, start_date: str = "2025-01-01", days: int = 120, seed: int = 1
) -> list[dict]:
    """Generate random trips priced from a base fare, a per-mile rate, an airport fee and Gaussian noise."""
    rng = random.Random(seed)
    trips = []
    for _ in range(count):
        miles = round(rng.uniform(0.3, 12), 2)
        route = (rng.randint(1, 4), rng.randint(1, 7))
        total = round(3 + 2.5 * miles + 6 * (3 in route) + rng.gauss(0, 0.4), 2)
        pickup = at(start_date) + timedelta(seconds=rng.randrange(days * 86_400))
        passengers = rng.randint(1, 4)
        trips.append(
            trip(
                pickup,
                route=route,
                trip_distance=miles,
                total_amount=total,
                passenger_count=passengers,
            )
        )
    return trips


def make_raw_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return create_small_df(spark, records, schemas.RAW_TRIPS_SCHEMA)


def make_clean_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return clean(with_source_month(make_raw_df(spark, records)))


def make_zones_df(spark: SparkSession) -> DataFrame:
    return create_small_df(spark, ZONES, schemas.ZONE_LOOKUP_SCHEMA)


def make_features_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return trip_features(make_clean_df(spark, records), make_zones_df(spark))


def make_stump(
    feature_index: int,
    threshold: float,
    left_value: float,
    right_value: float,
    tree_no: int = 0,
) -> list[dict]:
    split = {
        "feature_index": feature_index,
        "threshold": threshold,
        "left_node": 1,
        "right_node": 2,
    }
    nodes = [split, {"leaf_value": left_value}, {"leaf_value": right_value}]
    return [
        {"tree_no": tree_no, "node_no": node_no, **node}
        for node_no, node in enumerate(nodes)
    ]


def make_model_run(
    run_id: int, base_score: float = 10.0, version: str | None = None, **changes
) -> dict:
    """Build a fare model run. Without ``nodes``, the model predicts its base score."""
    return {
        "run_id": run_id,
        "model_name": "fare",
        "run_name": "boosted_default",
        "start_time": NOON,
        "model_version": version,
        "feature_names": ["trip_distance"],
        "base_score": base_score,
        "nodes": [],
        **changes,
    }


def make_model_runs_df(spark: SparkSession, *runs: dict) -> DataFrame:
    return create_small_df(spark, runs, schemas.MODEL_RUNS_SCHEMA)


def reference_predict(run: dict, features: dict) -> float:
    """Compute the expected prediction for one row by traversing the run's trees in plain Python."""
    nodes = {(node["tree_no"], node["node_no"]): node for node in run["nodes"]}
    prediction = run["base_score"]
    for tree_no in {tree_no for tree_no, _ in nodes}:
        node = nodes[tree_no, 0]
        while node.get("leaf_value") is None:
            value = features.get(run["feature_names"][node["feature_index"]], 0)
            node = nodes[
                tree_no,
                node["left_node" if value < node["threshold"] else "right_node"],
            ]
        prediction += node["leaf_value"]
    return prediction


def request_body(**changes) -> str:
    """Build a valid quote request body. Set a field to ``...`` to omit it."""
    fields = {
        "pickup_zone": 1,
        "dropoff_zone": 2,
        "pickup_datetime": "2026-08-14 18:00:00",
        **changes,
    }
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ...}
    )


def quote_requests(bodies: Sequence[str | None], first_id: int = 0) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "received_at": NOON + timedelta(minutes=request_id),
            "request_body": body,
        }
        for request_id, body in enumerate(bodies, first_id)
    ]


def payload(
    key: object, bucket: object = "trip-lake", kind: str = "Object Created"
) -> str:
    return json.dumps(
        {
            "detail-type": kind,
            "detail": {"bucket": {"name": bucket}, "object": {"key": key}},
        }
    )


def arrival_events(payloads: Sequence[str | None], first_id: int = 0) -> list[dict]:
    return [
        {
            "event_id": f"event-{index:03d}",
            "received_at": NOON + timedelta(minutes=index),
            "payload": text,
        }
        for index, text in enumerate(payloads, first_id)
    ]


def lake_file(
    key: str, columns: Sequence[tuple] | None = None, size: int = 100
) -> dict:
    return {
        "object_key": key,
        "size_bytes": size,
        "modified_at": NOON,
        "footer_columns": columns,
    }


def make_arrow_table(records: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def write_parquet(
    path: Path, records: Iterable[dict], schema: str = schemas.TRIP_FILE_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, schema), path)


def write_landing_files(bucket: Path, records: Sequence[dict]) -> None:
    """Write the records to ``bucket``, one Parquet file per ``source_key``."""
    for key in {record["source_key"] for record in records}:
        write_parquet(
            bucket / key, [record for record in records if record["source_key"] == key]
        )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    collected_rows = [
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    ]
    return sorted(
        collected_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in rows(df, name)]
