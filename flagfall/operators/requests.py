"""Parse and validate fare quote requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, when

from flagfall.functions.json_fields import json_integer, json_object, json_string
from flagfall.operators.routes import MAX_ZONE_ID
from flagfall.schemas import DROPOFF_ZONE, PICKUP_ZONE, ZONE_PAIR

REQUIRED_KEYS = ("pickup_zone", "dropoff_zone", "pickup_datetime")
REQUEST_FIELDS = (*ZONE_PAIR, "pickup_datetime", "passenger_count")

# Quotes are for a standard cab, although the trip data also includes vans with more seats.
DEFAULT_PASSENGERS = 1
MAX_PASSENGERS = 4

# Matches YYYY-MM-DD HH:MM:SS from year 0001 onward. The separator may be a space or T; seconds are optional.
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"
)


def first_error_sql(checks: dict[str, str]) -> str:
    """Build a SQL expression that returns the error code of the first false or null check, or null if all pass."""
    when_clauses = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN '{code}'" for code, check in checks.items()
    )
    return f"CASE {when_clauses} END"


def validate(requests: DataFrame, max_passengers: int = MAX_PASSENGERS) -> DataFrame:
    """Return one row per request, with either its typed ``REQUEST_FIELDS`` or its first ``error_code``.

    Malformed bodies never fail the job. Requests are deduplicated after parsing to avoid shuffling bodies.
    When streaming, request IDs are kept in state without a watermark because duplicates can arrive at any time.
    """
    body = coalesce(nullif("request_body", lit("")), lit("{}"))
    timestamp_str = json_string(col("body.pickup_datetime"))
    passengers = col("body.passenger_count")
    parsed = requests.withColumn(
        "body", json_object(body, [*REQUIRED_KEYS, "passenger_count"])
    ).withColumns(
        {
            PICKUP_ZONE: json_integer(col("body.pickup_zone")),
            DROPOFF_ZONE: json_integer(col("body.dropoff_zone")),
            "pickup_datetime": when(
                timestamp_str.rlike(TIME_PATTERN),
                timestamp_str.try_cast("timestamp_ntz"),
            ),
            "passenger_count": when(passengers.isNull(), DEFAULT_PASSENGERS).otherwise(
                json_integer(passengers)
            ),
        }
    )
    checks = {
        "invalid_json": "body IS NOT NULL",
        **{f"missing_{key}": f"body.{key} IS NOT NULL" for key in REQUIRED_KEYS},
        "bad_pickup_zone": f"{PICKUP_ZONE} BETWEEN 1 AND {MAX_ZONE_ID}",
        "bad_dropoff_zone": f"{DROPOFF_ZONE} BETWEEN 1 AND {MAX_ZONE_ID}",
        "bad_passenger_count": f"passenger_count BETWEEN 1 AND {max_passengers}",
        "bad_pickup_datetime": "pickup_datetime IS NOT NULL",
    }
    field_exprs = [
        f"IF(error_code IS NULL, {name}, NULL) AS {name}" for name in REQUEST_FIELDS
    ]
    return (
        parsed.withColumn("error_code", expr(first_error_sql(checks)))
        .selectExpr("request_id", "received_at", "error_code", *field_exprs)
        .dropDuplicates(["request_id"])
    )


def filter_valid_requests(validated_requests: DataFrame) -> DataFrame:
    return validated_requests.filter(col("error_code").isNull()).drop("error_code")
