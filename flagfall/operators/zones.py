"""Join trips to the zone lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, expr, lit, trunc

from flagfall.functions.clock import month_label
from flagfall.operators.relational import broadcast_if_small, top_n_per_group
from flagfall.schemas import DROPOFF_ZONE, PICKUP_TIME, PICKUP_ZONE

# Lookup values that identify the two zone types with special pricing.
CENTRAL_BOROUGH = "Manhattan"
AIRPORT_SERVICE_ZONE = "Airports"


def zone_flags(zones: DataFrame) -> DataFrame:
    """Return each zone's borough and its Manhattan and airport flags."""
    return zones.selectExpr(
        "locationid",
        "borough",
        f"borough <=> '{CENTRAL_BOROUGH}' AS is_manhattan",
        f"service_zone <=> '{AIRPORT_SERVICE_ZONE}' AS is_airport",
    )


def _join_pickup_and_dropoff(
    trips: DataFrame, lookup: DataFrame, *exprs: str
) -> DataFrame:
    """Left join the lookup as ``pickup`` and ``dropoff`` (null if unmatched) and add the SQL ``exprs`` as columns."""
    lookup = broadcast_if_small(lookup)
    joined = trips.alias("trip")
    for alias, join_key in (("pickup", PICKUP_ZONE), ("dropoff", DROPOFF_ZONE)):
        joined = joined.join(
            lookup.alias(alias), expr(f"trip.{join_key} = {alias}.locationid"), "left"
        )
    return joined.selectExpr("trip.*", *exprs)


def with_zone_features(trips: DataFrame, flags: DataFrame) -> DataFrame:
    """Add the Manhattan and airport features from ``zone_flags``. Zones missing from the lookup count as neither."""
    return _join_pickup_and_dropoff(
        trips,
        flags,
        "IF(pickup.is_manhattan, 1, 0) AS pickup_manhattan",
        "IF(dropoff.is_manhattan, 1, 0) AS dropoff_manhattan",
        "IF(pickup.is_manhattan OR dropoff.is_manhattan, 1, 0) AS manhattan_trip",
        "IF(pickup.is_airport OR dropoff.is_airport, 1, 0) AS is_airport_trip",
    )


def with_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``puborough``, ``doborough`` and ``zones_listed``, which is true if both zones are in the lookup."""
    return _join_pickup_and_dropoff(
        trips,
        zones,
        "pickup.borough AS puborough",
        "dropoff.borough AS doborough",
        "pickup.locationid IS NOT NULL AND dropoff.locationid IS NOT NULL AS zones_listed",
    )


def count_pickups_by_zone(trips: DataFrame) -> DataFrame:
    return trips.groupBy(col(PICKUP_ZONE).alias("locationid")).agg(
        count("*").alias("pickups")
    )


def rank_busiest_zones(
    trips: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each borough's ``top_n`` zones by pickup count, per calendar month and overall (period ``all``)."""
    month = trunc(PICKUP_TIME, "month").alias("month")
    monthly_counts = trips.groupBy(col(PICKUP_ZONE).alias("locationid"), month).count()
    period_counts = (
        monthly_counts.withColumn(
            "period", explode(array(lit("all"), month_label(col("month"))))
        )
        .groupBy("locationid", "period")
        .agg(F.sum("count").alias("pickups"))
        .join(
            broadcast_if_small(zones.filter(col("borough").isNotNull())), "locationid"
        )
    )
    ranked = top_n_per_group(
        period_counts, ["borough", "period"], top_n, desc("pickups"), "locationid"
    )
    return ranked.select(
        "borough", "period", "position", "locationid", "zone_name", "pickups"
    )
