"""Publish route statistics with a full or incremental refresh.

Medians can't be updated incrementally, but value counts can. These are stored per month alongside the three
statistics tables, so a refresh recounts only the changed months' trips and then rebuilds all three tables.
"""

from collections.abc import Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame

from flagfall.concurrency import run_concurrently
from flagfall.errors import EmptyInputError
from flagfall.functions.keys import in_source_months
from flagfall.operators import routes
from flagfall.operators.relational import repartition_balanced, estimate_task_count
from flagfall.operators.routes import RouteStatistics
from flagfall.schemas import SOURCE_MONTH, ZONE_PAIR, Month
from flagfall.sources.warehouse import Warehouse

MONTHLY_COUNTS_TABLE = "monthly_route_counts"
TABLE_NAMES = tuple(field.name for field in fields(RouteStatistics))


def publish_route_statistics(
    warehouse: Warehouse, trips: DataFrame, zones: DataFrame
) -> RouteStatistics:
    """Fully refresh the zone pair, borough pair and global tables from trips with source month columns."""
    warehouse.month_table(MONTHLY_COUNTS_TABLE).replace_all(
        _compute_monthly_counts(trips)
    )
    return _publish(
        warehouse,
        _aggregate_monthly_counts(warehouse.table(MONTHLY_COUNTS_TABLE), zones),
    )


def refresh_route_statistics(
    warehouse: Warehouse,
    trips: DataFrame,
    zones: DataFrame,
    changed_months: Sequence[Month],
) -> DataFrame:
    """Incrementally refresh all three published tables, reading only ``changed_months`` from ``trips``.

    Returns the zone pairs whose trip count or distance changed.
    """
    previous_df = read_published_statistics(warehouse).zone_pair_stats
    counts_table = warehouse.month_table(MONTHLY_COUNTS_TABLE)
    counts_table.replace_months(
        _compute_monthly_counts(trips.filter(in_source_months(changed_months))),
        changed_months,
    )
    new_stats = _aggregate_monthly_counts(counts_table.read(), zones)
    changes_df = warehouse.report(
        "zone_pair_changes",
        routes.diff_zone_pair_stats(previous_df, new_stats.zone_pair_stats),
    )
    _publish(warehouse, new_stats)
    return changes_df


def read_published_statistics(warehouse: Warehouse) -> RouteStatistics:
    if not set(TABLE_NAMES) <= set(warehouse.table_names()):
        raise EmptyInputError("The route statistics haven't been published yet.")
    return RouteStatistics(*map(warehouse.table, TABLE_NAMES))


def _publish(warehouse: Warehouse, statistics: RouteStatistics) -> RouteStatistics:
    writes = [
        partial(warehouse.publish, name, df) for name, df in statistics.tables().items()
    ]
    return RouteStatistics(*run_concurrently(warehouse.spark, *writes))


def _aggregate_monthly_counts(counts: DataFrame, zones: DataFrame) -> RouteStatistics:
    """Roll up counts, partitioning by value (about one row per route and month) so each level sums them locally."""
    num_partitions = estimate_task_count(counts.sparkSession, counts.count())
    return RouteStatistics.from_counts(
        counts.repartition(num_partitions, "measure", "value"), zones
    )


def _compute_monthly_counts(trips: DataFrame) -> DataFrame:
    """Count trips per month, route and measure value.

    Repartitions first: few trips in a file share a route and value, so partial aggregation over a whole
    file would hold most of it in memory.
    """
    route_keys = [*SOURCE_MONTH, *ZONE_PAIR]
    balanced_df = repartition_balanced(
        trips.select(*route_keys, *routes.MEASURE_SOURCE_COLUMNS), route_keys
    )
    # Rebalance to avoid small files while still splitting a large month across many tasks.
    return (
        routes.count_route_values(balanced_df, ["share", *SOURCE_MONTH])
        .drop("share")
        .hint("rebalance", *SOURCE_MONTH)
    )
