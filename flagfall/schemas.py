"""Column names and table schemas shared across the library."""

from typing import NamedTuple

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
PICKUP_ZONE = "pulocationid"
DROPOFF_ZONE = "dolocationid"
TARGET = "target_fare_total"

ZONE_PAIR = (PICKUP_ZONE, DROPOFF_ZONE)
BOROUGH_PAIR = ("puborough", "doborough")

# The month of a trip's source file, which may differ from its pickup month.
SOURCE_MONTH = ("processed_year", "processing_month")

# The columns of a monthly trip file.
TRIP_FILE_TYPES = {
    "vendorid": "bigint",
    PICKUP_TIME: "timestamp_ntz",
    DROPOFF_TIME: "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "store_and_fwd_flag": "string",
    PICKUP_ZONE: "bigint",
    DROPOFF_ZONE: "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
}

# Features known before a trip starts. Fare models must use only these to avoid data leakage.
PRETRIP_FEATURES = (
    PICKUP_ZONE,
    DROPOFF_ZONE,
    "trip_distance",
    "passenger_count",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
    "is_weekend",
    "is_rush_hour",
    "season",
    "pickup_manhattan",
    "dropoff_manhattan",
    "manhattan_trip",
    "is_airport_trip",
)

TRIP_FILE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TRIP_FILE_TYPES.items()
)
RAW_TRIPS_SCHEMA = f"source_key string, {TRIP_FILE_SCHEMA}"
REDELIVERED_TRIPS_SCHEMA = f"{RAW_TRIPS_SCHEMA}, delivered_at timestamp_ntz"
ZONE_LOOKUP_SCHEMA = (
    "locationid bigint, borough string, zone_name string, service_zone string"
)
LAKE_FILES_SCHEMA = (
    "object_key string, size_bytes bigint, modified_at timestamp_ntz, "
    "footer_columns array<struct<column_name: string, data_type: string>>"
)
ARRIVAL_EVENTS_SCHEMA = "event_id string, received_at timestamp_ntz, payload string"
QUOTE_REQUESTS_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, request_body string"
)
PLACE_QUESTIONS_SCHEMA = (
    "question_id bigint, asked_at timestamp_ntz, from_place string, to_place string, "
    "pickup_datetime timestamp_ntz, passenger_count bigint"
)
TREE_ENSEMBLE_SCHEMA = (
    "feature_names array<string>, base_score double, "
    "nodes array<struct<tree_no: int, node_no: int, feature_index: int, threshold: double, "
    "left_node: int, right_node: int, leaf_value: double>>"
)
MODEL_RUNS_SCHEMA = (
    "run_id bigint, model_name string, run_name string, start_time timestamp_ntz, "
    f"model_version string, model_alias string, {TREE_ENSEMBLE_SCHEMA}"
)


class Month(NamedTuple):
    """A source month, stored as the zero-padded strings used in partition paths."""

    year: str
    month: str

    @classmethod
    def of(cls, year: int | str, month: int | str) -> "Month":
        return cls(f"{int(year):04d}", f"{int(month):02d}")

    @classmethod
    def parse(cls, year_month: str) -> "Month":
        """Parse a ``YYYY-MM`` string."""
        return cls.of(*year_month.split("-"))

    def __str__(self) -> str:
        return f"{self.year}-{self.month}"
