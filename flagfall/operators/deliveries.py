"""Handle redelivered months. A delivery is the set of records sharing a source month and ``delivered_at``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from flagfall.functions.keys import has_source_month, source_month_label
from flagfall.operators.cleaning import clean, with_source_month
from flagfall.operators.relational import broadcast_if_small
from flagfall.schemas import TRIP_FILE_TYPES
from flagfall.sources.scratch import materialize_lookup

# A delivery with less than this fraction of its month's stored trip count is probably truncated.
SUSPICIOUS_SHARE = 0.5


def summarize_deliveries_by_month(delivery_records: DataFrame) -> DataFrame:
    """Return the delivery count and latest delivery time per source month. Rows without a month are ignored."""
    deliveries = with_source_month(
        delivery_records.select("source_key", "delivered_at").distinct()
    ).filter(has_source_month())
    return deliveries.groupBy(source_month_label()).agg(
        count_distinct("delivered_at").alias("deliveries"),
        F.max("delivered_at").alias("last_delivered_at"),
    )


def select_delivery_records(
    delivery_records: DataFrame, delivery_keys: DataFrame
) -> DataFrame:
    """Return records matching ``delivery_keys`` on ``year_month`` and ``delivered_at``, with their source month."""
    records_with_month = with_source_month(delivery_records).select(
        "*", source_month_label()
    )
    return records_with_month.join(
        broadcast_if_small(delivery_keys), delivery_keys.columns, "left_semi"
    ).drop(*delivery_keys.columns)


def _get_latest_deliveries(delivery_records: DataFrame) -> DataFrame:
    monthly_summary = summarize_deliveries_by_month(delivery_records)
    return materialize_lookup(
        monthly_summary.select(
            "year_month", col("last_delivered_at").alias("delivered_at")
        )
    )


def with_latest_deliveries(trips: DataFrame, delivery_records: DataFrame) -> DataFrame:
    """Return clean trips with each redelivered month replaced by its latest delivery, without writing a table."""
    latest_deliveries = _get_latest_deliveries(delivery_records)
    unaffected_trips = trips.join(
        broadcast_if_small(latest_deliveries),
        source_month_label() == latest_deliveries["year_month"],
        "left_anti",
    )
    return unaffected_trips.unionByName(
        clean(select_delivery_records(delivery_records, latest_deliveries))
    )


def preview_redelivery(
    stored_trips: DataFrame, delivery_records: DataFrame
) -> DataFrame:
    """Count the stored trips that each month's latest delivery would keep or remove, and the trips it would add.

    Trips have no primary key, so they are matched on all trip file columns, with duplicates counted
    separately. A corrected trip counts as one removal and one addition.
    """
    latest_deliveries = _get_latest_deliveries(delivery_records)
    trip_columns = [name for name in TRIP_FILE_TYPES if name in stored_trips.columns]
    old_trips = stored_trips.select(source_month_label(), *trip_columns).join(
        broadcast_if_small(latest_deliveries), "year_month", "left_semi"
    )
    new_trips = clean(
        select_delivery_records(delivery_records, latest_deliveries)
    ).select(source_month_label(), *trip_columns)
    monthly_diff = (
        old_trips.withColumn("is_new", lit(False))
        .unionByName(new_trips.withColumn("is_new", lit(True)))
        .groupBy("year_month", *trip_columns)
        .agg(expr("count_if(NOT is_new) AS old"), expr("count_if(is_new) AS new"))
        .groupBy("year_month")
        .agg(
            expr("sum(least(old, new)) AS unchanged_rows"),
            expr("sum(greatest(new - old, 0)) AS added_rows"),
            expr("sum(greatest(old - new, 0)) AS removed_rows"),
        )
    )
    is_suspicious_sql = f"unchanged_rows + added_rows < {SUSPICIOUS_SHARE} * (unchanged_rows + removed_rows)"
    return (
        latest_deliveries.join(monthly_diff, "year_month", "left")
        .fillna(0)
        .withColumn("suspicious", expr(is_suspicious_sql))
    )
