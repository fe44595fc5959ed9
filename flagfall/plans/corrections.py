"""Plans for correcting stored trips. Those that modify data first write the clean trips partitioned by source month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flagfall.jobs import maintenance, serving, statistics
from flagfall.operators import deliveries
from flagfall.plans.common import load_model_runs, load_clean_trips, load_zones
from flagfall.schemas import BOROUGH_PAIR, ZONE_PAIR
from flagfall.sources.bundle import load_bundle
from flagfall.sources.inputs import read_input
from flagfall.sources.month_table import MonthTable
from flagfall.sources.warehouse import Warehouse


def store_trips(warehouse: Warehouse, data_dir: str) -> MonthTable:
    table = warehouse.month_table("trips")
    table.replace_all(load_clean_trips(warehouse.spark, data_dir, by_month=True))
    return table


def preview_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed trips per redelivered month, to catch a bad delivery before applying it."""
    redelivered_trips = read_input(spark, data_dir, "redelivered_trips")
    return deliveries.preview_redelivery(
        load_clean_trips(spark, data_dir, by_month=True), redelivered_trips
    )


def replace_redelivered_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the redelivered months and return each month's row counts before and after."""
    table = store_trips(Warehouse.temporary(spark), data_dir)
    return maintenance.replace_redelivered_months(
        table, read_input(spark, data_dir, "redelivered_trips")
    )


def _publish_and_refresh(warehouse: Warehouse, data_dir: str) -> DataFrame:
    zones = load_zones(warehouse.spark, data_dir)
    table = store_trips(warehouse, data_dir)
    statistics.publish_route_statistics(warehouse, table.read(), zones)
    changed_months = maintenance.apply_deliveries(
        table, read_input(warehouse.spark, data_dir, "redelivered_trips")
    )
    return statistics.refresh_route_statistics(
        warehouse, table.read_months(changed_months), zones, changed_months
    )


def refresh_zone_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the redeliveries and return the zone pairs whose published trip count or distance changed."""
    return _publish_and_refresh(Warehouse.temporary(spark), data_dir)


def bundle_published_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the redeliveries, export the champion's bundle from the published tables and return its statistics."""
    warehouse = Warehouse.temporary(spark)
    _publish_and_refresh(warehouse, data_dir)
    published_stats = statistics.read_published_statistics(warehouse)
    bundle_dir = serving.export_bundle(
        warehouse,
        published_stats,
        load_zones(spark, data_dir),
        load_model_runs(spark, data_dir),
    )
    quoter = load_bundle(spark, bundle_dir)
    version = lit(quoter.model.version).cast("string").alias("model_version")
    stat_columns = published_stats.zone_pair_stats.drop(*ZONE_PAIR).columns
    return quoter.statistics.stacked().select(
        "level", *ZONE_PAIR, *BOROUGH_PAIR, version, *stat_columns
    )


def delete_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows with no source month and return each source file's row counts before and after."""
    return maintenance.delete_orphans(store_trips(Warehouse.temporary(spark), data_dir))
