"""Compare quotes with the fares actually paid on the same routes at comparable times.

No join key links a request to a trip, so each request is compared with all trips in its *slot*: the same
zone pair, calendar month, weekend flag and rush-hour flag. A busy slot has many requests and many trips,
so a many-to-many join is avoided. Quotes are whole cents, so fares are bucketed by cent, and cumulative
sums over those buckets give exact error metrics for any quote.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from flagfall.functions.numbers import percent
from flagfall.operators.features import with_calendar_features
from flagfall.operators.relational import broadcast_if_small
from flagfall.schemas import TARGET, ZONE_PAIR
from flagfall.sources.scratch import materialize, materialize_lookup

SLOT_KEYS = (*ZONE_PAIR, "pickup_year", "pickup_month", "is_weekend", "is_rush_hour")
QUOTE_COLUMN = "estimated_fare_total"

# Buckets are indexed in half cents: even buckets hold whole-cent amounts, odd buckets the amounts in between.
TWO_DOLLARS_IN_HALF_CENTS = 400


def _to_half_cent_bucket(dollars: Column) -> Column:
    cents = dollars * 100
    is_whole_cent = F.abs(cents - rint(cents)) <= 1e-7
    return when(is_whole_cent, 2 * rint(cents).cast("bigint")).otherwise(
        2 * floor(cents) + 1
    )


def compare_with_paid(quoted_requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each request that has a quote, with its slot's ``paid_trips``, ``mean_paid`` and accuracy metrics."""
    requests = quoted_requests.filter(col(QUOTE_COLUMN).isNotNull()).select(
        "request_id", *ZONE_PAIR, "pickup_datetime", QUOTE_COLUMN
    )
    keyed_requests = materialize(with_calendar_features(requests, "pickup_datetime"))
    quotes = keyed_requests.select(
        *SLOT_KEYS, QUOTE_COLUMN, _to_half_cent_bucket(col(QUOTE_COLUMN)).alias("step")
    ).distinct()

    # Clamp fares far outside the quote range into the edge buckets to limit the number of buckets per slot.
    lower_bound, upper_bound = keyed_requests.agg(
        F.min(QUOTE_COLUMN) - 3, F.max(QUOTE_COLUMN) + 3
    ).first()
    bucket = _to_half_cent_bucket(
        least(greatest(TARGET, lit(lower_bound or 0)), lit(upper_bound or 0))
    ).alias("step")
    paid_fares = with_calendar_features(trips.filter(col(TARGET).isNotNull()))
    paid_fares = paid_fares.groupBy(*SLOT_KEYS, bucket).agg(
        count("*").alias("trips"), F.sum(TARGET).alias("dollars")
    )

    def slot_sum(column: str, end_offset: int = Window.unboundedFollowing) -> Column:
        window = (
            Window.partitionBy(*SLOT_KEYS)
            .orderBy("step")
            .rangeBetween(Window.unboundedPreceding, end_offset)
        )
        return coalesce(F.sum(column).over(window), lit(0))

    error_sum = (
        col(QUOTE_COLUMN) * (2 * slot_sum("trips", 0) - slot_sum("trips"))
        + slot_sum("dollars")
        - 2 * slot_sum("dollars", 0)
    )
    trips_within_2usd = slot_sum("trips", TWO_DOLLARS_IN_HALF_CENTS) - slot_sum(
        "trips", -TWO_DOLLARS_IN_HALF_CENTS - 1
    )
    metrics = {
        "paid_trips": slot_sum("trips"),
        "mean_paid": try_divide(slot_sum("dollars"), slot_sum("trips")),
        "mae": try_divide(F.abs(error_sum), slot_sum("trips")),
        "pct_within_2usd": percent(trips_within_2usd, slot_sum("trips")),
    }
    combined = paid_fares.unionByName(quotes, allowMissingColumns=True).withColumns(
        metrics
    )
    quote_metrics = materialize_lookup(
        combined.filter(col(QUOTE_COLUMN).isNotNull()).select(
            *SLOT_KEYS, QUOTE_COLUMN, *metrics
        )
    )
    return keyed_requests.join(
        broadcast_if_small(quote_metrics), [*SLOT_KEYS, QUOTE_COLUMN]
    ).select(*requests.columns, *metrics)
