"""Trip feature engineering. Training and fare quoting share these expressions to avoid training-serving skew."""

from pyspark.sql import DataFrame

from flagfall.operators.cleaning import DURATION_SECONDS_SQL
from flagfall.operators.zones import with_zone_features, zone_flags
from flagfall.schemas import PICKUP_TIME, TARGET

KM_PER_MILE = 1.60934

# Days of the week start at Sunday = 1. Rush hours apply on any day of the week.
WEEKEND_DAYS = (1, 7)
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "fall": (9, 10, 11),
}


def with_duration(trips: DataFrame) -> DataFrame:
    return trips.selectExpr("*", f"{DURATION_SECONDS_SQL} / 60 AS duration_minutes")


def with_calendar_features(rows: DataFrame, time: str = PICKUP_TIME) -> DataFrame:
    """Add calendar features that capture traffic and tariff patterns, using the pickup timestamp column ``time``."""
    season_cases = " ".join(
        f"WHEN month({time}) IN {months} THEN '{name}'"
        for name, months in SEASON_MONTHS.items()
    )
    return rows.selectExpr(
        "*",
        f"hour({time}) AS pickup_hour",
        f"dayofweek({time}) AS pickup_day_of_week",
        f"month({time}) AS pickup_month",
        f"year({time}) AS pickup_year",
        f"int(dayofweek({time}) IN {WEEKEND_DAYS}) AS is_weekend",
        f"int(hour({time}) IN {RUSH_HOURS}) AS is_rush_hour",
        f"CASE {season_cases} END AS season",
    )


def with_rates(trips: DataFrame) -> DataFrame:
    """Add the distance in km, average speed and fare ratios. Requires ``duration_minutes``."""
    distance_km_sql = f"trip_distance * {KM_PER_MILE}D"
    return trips.selectExpr(
        "*",
        f"{distance_km_sql} AS trip_distance_km",
        f"IF(duration_minutes > 0, try_divide({distance_km_sql}, duration_minutes) * 60, 0) AS avg_speed_kmh",
        "try_divide(fare_amount, trip_distance) AS fare_per_mile",
        "try_divide(fare_amount, duration_minutes) AS fare_per_minute",
        "try_divide(tip_amount, fare_amount) * 100 AS tip_percentage",
        "try_divide(total_amount, passenger_count) AS total_amount_per_passenger",
    )


def trip_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the feature table by adding 18 features to clean trips, without shuffling them.

    The target is dropped so that it can't be mistaken for a feature; ``with_target`` restores it.
    """
    return (
        trips.drop(TARGET)
        .transform(with_duration)
        .transform(with_calendar_features)
        .transform(with_rates)
        .transform(with_zone_features, zone_flags(zones))
    )
