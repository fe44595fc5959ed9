"""Detect outages: consecutive hours whose trip records are probably missing.

The demand series fills empty hours with zero, so the model would mistake a meter outage for zero
demand. Detection runs on citywide hourly totals, which are at most 17,521 rows for two years.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, lit, median, pmod, row_number

from flagfall.functions.clock import from_epoch_hour
from flagfall.operators.demand import HOURS_PER_WEEK, DemandHistory


def detect_outages(
    history: DemandHistory, max_volume_ratio: float = 0.25, min_missing_trips: int = 20
) -> DataFrame:
    """Find runs of hours with at most ``max_volume_ratio`` of the median trips for their hour of the week.

    To exclude random variation, a run must be missing at least ``min_missing_trips``. Detection starts
    at the first hour where both hourly and daily volume exceed the threshold, because the series may
    begin with a few isolated pickups dated before the period the data covers.
    """
    hours = history.counts.sparkSession.range(history.first_hour, history.last_hour + 1)
    hourly_totals = (
        history.counts.select("hour_no", "trips")
        .unionByName(hours.selectExpr("id AS hour_no", "0 AS trips"))
        .groupBy("hour_no")
        .agg(F.sum("trips").alias("trips"))
    )
    trips_over_threshold = col("trips") - max_volume_ratio * col("usual")
    day_window = Window.partitionBy(floor(col("hour_no") / 24))
    return (
        hourly_totals.withColumn(
            "usual",
            median("trips").over(
                Window.partitionBy(pmod("hour_no", lit(HOURS_PER_WEEK)))
            ),
        )
        .withColumn(
            "ordinary",
            (trips_over_threshold > 0)
            & (F.sum(trips_over_threshold).over(day_window) > 0),
        )
        .withColumn("covered", bool_or("ordinary").over(Window.orderBy("hour_no")))
        .filter(col("covered") & (trips_over_threshold <= 0))
        .withColumn(
            "run", col("hour_no") - row_number().over(Window.orderBy("hour_no"))
        )
        .groupBy("run")
        .agg(
            F.min(from_epoch_hour("hour_no")).alias("first_ts"),
            F.max(from_epoch_hour("hour_no")).alias("last_ts"),
            F.sum("trips").alias("actual_trips"),
            F.sum("usual").alias("expected_trips"),
        )
        .filter(col("expected_trips") - col("actual_trips") >= min_missing_trips)
        .drop("run")
    )
