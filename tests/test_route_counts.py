"""Route statistics aggregations must process a bounded number of rows per task, regardless of storage layout."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from flagfall.jobs import statistics
from flagfall.operators import relational, routes
from flagfall.schemas import SOURCE_MONTH, ZONE_PAIR, Month
from tests.builders import make_clean_df, column, make_metered_trips, trip
from tests.comparing import assert_same_rows, get_physical_plan

ROWS_PER_TASK = 500


@pytest.fixture
def trips(spark, monkeypatch):
    """Return a skewed, single-partition DataFrame in which one route and month holds half of the trips."""
    monkeypatch.setattr(relational, "ROWS_PER_TASK", ROWS_PER_TASK)
    hot_key_trips = [
        trip("2025-02-03", trip_distance=1 + i / 1000) for i in range(2000)
    ]
    return make_clean_df(spark, make_metered_trips(2000) + hot_key_trips).coalesce(1)


def get_partition_sizes(df):
    return column(df.groupBy(spark_partition_id()).count(), "count")


def test_repartition_bounds_partition_size_and_salts_only_hot_keys(trips):
    keys = [*SOURCE_MONTH, *ZONE_PAIR]
    balanced_df = relational.repartition_balanced(trips, keys)
    assert max(get_partition_sizes(balanced_df)) < 1.5 * ROWS_PER_TASK
    assert column(
        balanced_df.groupBy(*keys)
        .agg(count_distinct("share").alias("n"))
        .filter("n > 1"),
        "n",
    ) == [8]
    assert_same_rows(balanced_df.drop("share"), trips)


def test_trips_are_repartitioned_before_aggregation(trips):
    counts_df = statistics._compute_monthly_counts(trips)
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|HashAggregate)", get_physical_plan(counts_df), re.MULTILINE
    )
    assert plan_nodes == ["Exchange", "HashAggregate", "HashAggregate", "Exchange"]
    totals_df = counts_df.groupBy(counts_df.drop("n").columns).agg(
        F.sum("n").alias("n")
    )
    assert_same_rows(totals_df, routes.count_route_values(trips, SOURCE_MONTH))


@pytest.fixture
def largest_tasks(monkeypatch):
    """Record the row count of the largest input partition on each call to `routes.roll_up`."""
    max_sizes, original_roll_up = [], routes.roll_up

    def roll_up_spy(counts, *args, **kwargs):
        max_sizes.append(max(get_partition_sizes(counts)))
        return original_roll_up(counts, *args, **kwargs)

    monkeypatch.setattr(routes, "roll_up", roll_up_spy)
    return max_sizes


def test_publish_rolls_up_stored_counts_in_bounded_partitions(
    warehouse, trips, zones, configure, largest_tasks
):
    configure("spark.sql.files.minPartitionNum", 1)
    published = statistics.publish_route_statistics(warehouse, trips, zones)
    assert largest_tasks[0] < 1.5 * ROWS_PER_TASK
    assert_same_rows(
        published.stacked(), routes.RouteStatistics.of(trips, zones).stacked()
    )


def test_refresh_rolls_up_stored_counts_in_bounded_partitions(
    warehouse, trips, zones, configure, largest_tasks
):
    configure("spark.sql.files.minPartitionNum", 1)
    statistics.publish_route_statistics(
        warehouse, trips.filter("processing_month <> '02'"), zones
    )
    statistics.refresh_route_statistics(warehouse, trips, zones, [Month.of(2025, 2)])
    assert largest_tasks[1] < 1.5 * ROWS_PER_TASK
    refreshed = statistics.read_published_statistics(warehouse)
    assert_same_rows(
        refreshed.stacked(), routes.RouteStatistics.of(trips, zones).stacked()
    )
