"""Streaming queries over trip records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flagfall.jobs.ingest import load_deliveries
from flagfall.jobs.maintenance import Preparation, apply_deliveries
from flagfall.models.ensemble import SavedModel
from flagfall.operators.cleaning import clean, with_source_month
from flagfall.operators.demand import hourly_demand
from flagfall.operators.features import trip_features
from flagfall.operators.scoring import compute_error_by_month, score
from flagfall.schemas import PICKUP_ZONE, SOURCE_MONTH, Month
from flagfall.sources.keyed_table import KeyedTable
from flagfall.sources.landing import Landing
from flagfall.sources.month_table import MonthTable
from flagfall.sources.scratch import cached
from flagfall.sources.warehouse import Warehouse
from flagfall.streaming.runtime import MicroBatchId, StreamRun


def ingest_landed_files(
    warehouse: Warehouse,
    landing: Landing,
    zones: DataFrame,
    config: StreamRun,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Compute and store features for each trip file that lands in the raw area.

    The stream contains object keys, and each micro-batch reads the files the same way as the monthly job,
    so schema drift is supported. Each file replaces only the rows previously loaded from it, leaving
    other files in the same month unaffected. Files overwritten in place are not detected again;
    reprocess those corrections with ``process_month``.
    """

    def process_batch(files_df: DataFrame, batch_id: MicroBatchId) -> None:
        deliveries = {
            key: Month(*month)
            for key, *month in with_source_month(files_df.distinct()).collect()
        }
        load_deliveries(warehouse, landing, zones, deliveries, str(batch_id))

    return config.for_each_batch(landing.watch(max_files_per_batch), process_batch)


def apply_redeliveries(
    table: MonthTable,
    deliveries_df: DataFrame,
    config: StreamRun,
    prepare: Preparation = clean,
) -> StreamingQuery:
    """Update each month partition to its latest delivery, regardless of arrival order or batch boundaries."""

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        with cached(batch_df):
            apply_deliveries(
                table,
                batch_df,
                prepare,
                sender=batch_id.stream_id,
                part=batch_id.number,
            )

    return config.for_each_batch(deliveries_df, process_batch)


def demand_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of trip counts by zone and hour. Each monthly partition has at most 744 rows per zone."""
    schema = f"{PICKUP_ZONE} bigint, ts timestamp_ntz, trips bigint"
    path = warehouse.path("tables", "hourly_demand")
    return KeyedTable(
        warehouse.spark,
        path,
        schema,
        (PICKUP_ZONE, "ts"),
        partition_sql="year(ts) * 100 + month(ts)",
    )


def maintain_hourly_demand(
    warehouse: Warehouse, raw_df: DataFrame, config: StreamRun
) -> StreamingQuery:
    """Upsert running counts into ``demand_table``. Counts are kept in the state store, so replays don't double-count."""
    table = demand_table(warehouse)
    return config.for_each_batch(
        hourly_demand(clean(raw_df)),
        lambda batch_df, batch_id: table.upsert(batch_df, str(batch_id)),
    )


def champion_error_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of champion model error metrics by source month."""
    schema = (
        "processed_year string, processing_month string, scored_rows bigint, "
        "mae double, rmse double, r2 double, pct_within_2usd double"
    )
    path = warehouse.path("tables", "champion_error")
    return KeyedTable(
        warehouse.spark, path, schema, key=SOURCE_MONTH, partition_sql="processed_year"
    )


def maintain_champion_error(
    warehouse: Warehouse,
    raw_df: DataFrame,
    zones: DataFrame,
    champion: SavedModel | None,
    config: StreamRun,
) -> StreamingQuery:
    """Score incoming trips and upsert metrics into ``champion_error_table``. State is only a few sums per month."""
    table = champion_error_table(warehouse)
    metrics_df = compute_error_by_month(
        score(trip_features(clean(with_source_month(raw_df)), zones), champion)
    )
    return config.for_each_batch(
        metrics_df, lambda batch_df, batch_id: table.upsert(batch_df, str(batch_id))
    )
