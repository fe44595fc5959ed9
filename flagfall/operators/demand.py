"""Build gap-filled time series of hourly trip counts per zone, and the demand model's features.

Only the hourly count scales with trip volume, and it is partially aggregated before the shuffle.
After that, every zone has at most one row per hour of retained history regardless of its traffic,
so windows partitioned by zone are bounded and free of skew.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lag,
    lead,
    lit,
    month,
    row_number,
    sequence,
    weekday,
    when,
)

from flagfall.functions.accuracy import metric_columns
from flagfall.functions.clock import earlier_than, to_epoch_hour, from_epoch_hour
from flagfall.functions.numbers import total
from flagfall.operators.relational import get_task_slots
from flagfall.schemas import PICKUP_TIME, PICKUP_ZONE
from flagfall.sources.scratch import materialize

HOURS_PER_WEEK = 168
HISTORY_DAYS = 730
LAG_HOURS = {"lag_1h": 1, "lag_24h": 24, "lag_168h": HOURS_PER_WEEK}
ROLLING_MEAN_COLUMN = "rolling_mean_7d"
CALENDAR_INPUTS = ("hour", "day_of_week", "month", "is_weekend")
DEMAND_INPUTS = (PICKUP_ZONE, *CALENDAR_INPUTS, *LAG_HOURS, ROLLING_MEAN_COLUMN)

# The holdout week includes both endpoints.
TEST_HOURS = HOURS_PER_WEEK + 1


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Count trips per pickup zone and wall-clock hour ``ts``. Also supports streaming DataFrames."""
    counts = trips.groupBy(
        PICKUP_ZONE, to_epoch_hour(PICKUP_TIME).alias("hour_no")
    ).count()
    return counts.select(
        PICKUP_ZONE, from_epoch_hour("hour_no").alias("ts"), col("count").alias("trips")
    )


def build_calendar_inputs(timestamp: Column) -> dict[str, Column]:
    """Build the demand model's calendar features. Days of the week start at Monday = 0."""
    day_of_week = weekday(timestamp)
    return dict(
        zip(
            CALENDAR_INPUTS,
            (
                F.hour(timestamp),
                day_of_week,
                month(timestamp),
                (day_of_week >= 5).cast("int"),
            ),
            strict=True,
        )
    )


def demand_input(name: str) -> Column | None:
    """Resolve a demand feature name to its column, or return None if no job provides it."""
    return col(name) if name in DEMAND_INPUTS else None


@dataclass(frozen=True)
class DemandHistory:
    """Hourly trip counts and the range of ``to_epoch_hour`` values that every zone's series covers."""

    counts: DataFrame
    first_hour: int
    last_hour: int
    zone_count: int

    @classmethod
    def of(
        cls,
        hourly_counts: DataFrame,
        before: datetime | str | None = None,
        days: int = HISTORY_DAYS,
    ) -> "DemandHistory":
        """Build a history from ``hourly_demand`` rows earlier than ``before`` and within ``days`` of the latest such row.

        Without both bounds, a single bad meter timestamp could extend every series by decades.
        """
        hour = col("hour_no")
        counts = (
            materialize(hourly_counts)
            .filter(earlier_than(col("ts"), before))
            .select(PICKUP_ZONE, to_epoch_hour("ts").alias("hour_no"), "trips")
        )
        recent_counts = counts.filter(
            hour >= counts.agg(F.max(hour)).scalar() - 24 * days
        )
        first_hour, last_hour, zone_count = recent_counts.agg(
            F.min(hour), F.max(hour), count_distinct(PICKUP_ZONE)
        ).first()
        if not zone_count:
            return cls(counts, 0, 0, 0)
        return cls(counts.filter(hour >= first_hour), first_hour, last_hour, zone_count)

    @property
    def hours(self) -> int:
        return self.last_hour - self.first_hour + 1

    def series(self, last_hours: int | None = None) -> DataFrame:
        """Return zero-filled trip counts for every zone and hour, optionally limited to the ``last_hours``."""
        return self._dense(self._start_of(last_hours)).select(
            PICKUP_ZONE, "ts", "trips"
        )

    def features(self, last_hours: int | None = None) -> DataFrame:
        """Return the series with model features, starting at the first hour with a full week of history.

        Features use only earlier hours' counts to avoid leakage. ``split`` holds out the last seven days.
        Passing ``last_hours`` returns the same rows for those hours without computing the earlier ones.
        """
        start_hour = self._start_of(last_hours and last_hours + HOURS_PER_WEEK)
        zone_window = Window.partitionBy(PICKUP_ZONE).orderBy("hour_no")
        # Subtracting cumulative sums takes one operation per row, versus 168 for a sliding window frame.
        rolling_sum = col("earlier_trips") - lag("earlier_trips", HOURS_PER_WEEK).over(
            zone_window
        )
        derived_columns = {
            **build_calendar_inputs(col("ts")),
            **{
                name: lag("trips", hours).over(zone_window)
                for name, hours in LAG_HOURS.items()
            },
            ROLLING_MEAN_COLUMN: rolling_sum / HOURS_PER_WEEK,
            "split": when(
                col("hour_no") > self.last_hour - TEST_HOURS, "test"
            ).otherwise("train"),
        }
        series_with_features = self._dense(start_hour).withColumns(derived_columns)
        return series_with_features.filter(
            col("hour_no") >= start_hour + HOURS_PER_WEEK
        ).select(PICKUP_ZONE, "ts", "trips", *derived_columns)

    def train(self) -> DataFrame:
        return self.features().filter(col("split") == "train")

    def test(self) -> DataFrame:
        return self.features(last_hours=TEST_HOURS)

    def _start_of(self, last_hours: int | None) -> int:
        return (
            self.first_hour
            if last_hours is None
            else max(self.first_hour, self.last_hour - last_hours + 1)
        )

    def _dense(self, start_hour: int) -> DataFrame:
        """Fill gaps from ``start_hour`` onward by exploding each row into its hour and the missing hours after it.

        A zone's first row also fills the hours before it. The partition count is explicit because
        the shuffled counts are small, and adaptive query execution would coalesce them into a few tasks.
        """
        zone_window = Window.partitionBy(PICKUP_ZONE).orderBy("counted_hour")
        observed_hour = col("counted_hour")
        hour = col("hour_no")
        trips = col("trips")
        spans = (
            self.counts.withColumnRenamed("hour_no", "counted_hour")
            .repartition(
                max(1, min(self.zone_count, get_task_slots(self.counts.sparkSession))),
                PICKUP_ZONE,
            )
            .withColumns(
                {
                    "span_start": greatest(
                        when(row_number().over(zone_window) > 1, observed_hour),
                        lit(start_hour),
                    ),
                    "span_end": coalesce(
                        lead(observed_hour).over(zone_window) - 1, lit(self.last_hour)
                    ),
                    "running": F.sum(trips).over(
                        zone_window.rowsBetween(
                            Window.unboundedPreceding, Window.currentRow
                        )
                    ),
                }
            )
            .filter(col("span_start") <= col("span_end"))
        )
        return spans.withColumn(
            "hour_no", explode(sequence("span_start", "span_end"))
        ).select(
            PICKUP_ZONE,
            "hour_no",
            from_epoch_hour("hour_no").alias("ts"),
            when(hour == observed_hour, trips).otherwise(0).alias("trips"),
            (col("running") - when(hour <= observed_hour, trips).otherwise(0)).alias(
                "earlier_trips"
            ),
        )


def evaluate_weekly_baseline(test: DataFrame) -> DataFrame:
    """Return one row of metrics for the seasonal naive baseline (same hour last week) that demand models must beat."""
    return test.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("test_rows"),
        total("trips").alias("test_trips"),
        *metric_columns(["mae", "rmse"], prediction="lag_168h", truth="trips"),
    )
