"""Generate fare quotes for batch or streaming requests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from flagfall.functions.accuracy import metric_column
from flagfall.functions.numbers import percent
from flagfall.models.ensemble import SavedModel
from flagfall.operators.features import with_calendar_features
from flagfall.operators.routes import RouteStatistics
from flagfall.operators.scoring import MINIMUM_FARE, predict_fare
from flagfall.operators.training_data import TimeSplit
from flagfall.operators.zones import with_zone_features, zone_flags
from flagfall.schemas import ZONE_PAIR
from flagfall.sources.scratch import materialize

CURRENCY = "USD"


def apply_minimum_fare(prediction: Column) -> Column:
    """Clamp predictions to at least ``MINIMUM_FARE``. Unlike ``greatest``, this preserves nulls."""
    return when(prediction < MINIMUM_FARE, MINIMUM_FARE).otherwise(prediction)


def _to_quoted_fare(prediction: Column) -> Column:
    return bround(apply_minimum_fare(prediction), 2)


@dataclass(frozen=True)
class Quoter:
    """Generates fare quotes from a model, the ``zone_flags`` and the route statistics.

    All lookups are per row, so requests are quoted in their input partitions regardless of how many
    share the same route.
    """

    model: SavedModel | None
    flags: DataFrame
    statistics: RouteStatistics

    @classmethod
    def from_history(
        cls, model: SavedModel | None, trips: DataFrame, zones: DataFrame
    ) -> "Quoter":
        return cls(model, zone_flags(zones), RouteStatistics.of_distances(trips, zones))

    def features(self, requests: DataFrame) -> DataFrame:
        """Add the pre-trip features to requests, with the estimated distance as ``trip_distance``."""
        return (
            self.statistics.estimate_distance(requests, self.flags)
            .withColumnRenamed("estimated_distance", "trip_distance")
            .transform(with_calendar_features, "pickup_datetime")
            .transform(with_zone_features, self.flags)
        )

    def quote(self, validated_requests: DataFrame) -> DataFrame:
        """Add ``estimated_fare_total`` and ``currency`` to the requests that have no ``error_code``.

        Sets ``error_code`` to ``no_model`` if there is no model or no history to estimate a distance from.
        """
        fare = when(isnull("error_code"), _to_quoted_fare(col("prediction")))
        return (
            self.features(validated_requests)
            .withColumn("prediction", predict_fare(self.model))
            .select(
                *validated_requests.columns,
                when(isnotnull("trip_distance"), fare).alias("estimated_fare_total"),
            )
            .withColumns(
                {
                    "error_code": coalesce(
                        "error_code", when(isnull("estimated_fare_total"), "no_model")
                    ),
                    "currency": when(isnotnull("estimated_fare_total"), CURRENCY),
                }
            )
        )

    def zone_coverage(self) -> DataFrame:
        """Return each zone with its flags and the counts of historical routes and trips that start there."""
        pickup_stats = self.statistics.zone_pair_stats.groupBy(
            col("pulocationid").alias("locationid")
        ).agg(
            count("*").alias("pair_count"),
            count_if("reliable").alias("reliable_pairs"),
            F.sum("trip_count").alias("trip_count"),
        )
        version = (
            lit(self.model and self.model.version).cast("string").alias("model_version")
        )
        flags = self.flags.select(
            "locationid", version, "borough", "is_manhattan", "is_airport"
        )
        return flags.join(pickup_stats, "locationid", "left").fillna(0)


def find_coverage_gaps(
    valid_requests: DataFrame, statistics: RouteStatistics, zones: DataFrame
) -> DataFrame:
    """Return the requested zone pairs that use a fallback distance, with their percentage of all requests."""
    request_counts = materialize(
        valid_requests.groupBy(*ZONE_PAIR).agg(
            count("*").alias("request_count"),
            F.max("received_at").alias("last_requested_at"),
        )
    )
    share_pct = percent(
        "request_count", request_counts.agg(F.sum("request_count")).scalar()
    ).alias("request_share_pct")
    request_stats = request_counts.select(
        *ZONE_PAIR, "request_count", share_pct, "last_requested_at"
    )
    return statistics.estimate_distance(request_stats, zones).filter(
        col("distance_source") != "pair"
    )


def compute_price_impact(
    valid_requests: DataFrame, quoter: Quoter, candidate_model: SavedModel | None
) -> DataFrame:
    """Measure how quotes for real requests would change under ``candidate_model``, per ``distance_source``.

    This covers the low-volume routes that users request but a historical holdout set barely represents.
    """
    predictions = {
        "current": predict_fare(quoter.model),
        "other": predict_fare(candidate_model),
    }
    return (
        quoter.features(valid_requests)
        .withColumns(predictions)
        .withColumns({name: _to_quoted_fare(col(name)) for name in predictions})
        .dropna(subset=["trip_distance", *predictions])
        .withColumn("change", F.round(col("other") - col("current"), 2))
        .groupBy("distance_source")
        .agg(
            count("*").alias("request_count"),
            avg("current").alias("mean_fare"),
            avg("change").alias("mean_change"),
            F.min("change").alias("min_change"),
            F.max("change").alias("max_change"),
            count_if(F.abs("change") > 2).alias("moved_over_2usd"),
        )
    )


def backtest(split: TimeSplit, model: SavedModel | None, zones: DataFrame) -> DataFrame:
    """Measure the accuracy lost by using estimated distances, per ``distance_source``.

    Each test trip is quoted twice: with its metered distance and with an estimate from the training set.
    """
    test_trips = split.test.filter(lit(model is not None and split.has_train_rows))
    quoted_trips = (
        RouteStatistics.of_distances(split.train, zones)
        .estimate_distance(test_trips, zones)
        .withColumns(
            {
                "metered": predict_fare(model),
                "estimated": predict_fare(
                    model, trip_distance=col("estimated_distance")
                ),
            }
        )
        .withColumns(
            {
                f"{name}_quote": apply_minimum_fare(col(name))
                for name in ("metered", "estimated")
            }
        )
    )
    return quoted_trips.groupBy("distance_source").agg(
        count("*").alias("trip_count"),
        metric_column("mae", "estimated_distance", "trip_distance").alias(
            "distance_mae"
        ),
        metric_column("mae", "metered_quote").alias("metered_mae"),
        metric_column("mae", "estimated_quote").alias("quoted_mae"),
        count_if(col("estimated") < MINIMUM_FARE).alias("floored_quotes"),
    )
