"""Trip table maintenance: apply redelivered months and delete rows with no source month."""

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flagfall.functions.keys import source_month_label
from flagfall.operators.cleaning import clean
from flagfall.operators.deliveries import (
    summarize_deliveries_by_month,
    select_delivery_records,
)
from flagfall.schemas import PICKUP_ZONE, Month
from flagfall.sources import files
from flagfall.sources.month_table import ORPHAN_PARTITION, MonthTable
from flagfall.sources.scratch import materialize, create_small_df

# Transforms raw records with source month columns into target table rows, e.g. ``clean`` for a clean trips table.
Preparation = Callable[[DataFrame], DataFrame]

# Stored alongside the table data. Tracks each redelivered month's current delivery and the writer that started it.
LEDGER_FILE = "_deliveries.json"


def _read_ledger(table: MonthTable) -> dict[str, dict]:
    path = f"{table.path}/{LEDGER_FILE}"
    return files.read_json(table.spark, path) if files.exists(table.spark, path) else {}


def _build_deliveries_df(
    spark: SparkSession, delivery_times: dict[str, datetime]
) -> DataFrame:
    records = [
        {"year_month": month, "delivered_at": delivered_at}
        for month, delivered_at in delivery_times.items()
    ]
    return create_small_df(
        spark, records, "year_month string, delivered_at timestamp_ntz"
    )


def apply_deliveries(
    table: MonthTable,
    deliveries: DataFrame,
    prepare: Preparation = clean,
    sender: str | None = None,
    part: int = 0,
) -> list[Month]:
    """Overwrite each month with its latest delivery, and return the affected months.

    Superseded deliveries are skipped, since they would only be overwritten. The ledger tracks each
    month's current delivery, so stale deliveries arriving in a later run are skipped too.

    Streaming callers pass a fixed ``sender`` and the micro-batch number as ``part``. Rows that continue a
    delivery started by an earlier micro-batch are appended to the month. Calls are idempotent.
    """
    spark = table.spark
    sender = sender or uuid.uuid4().hex
    ledger = _read_ledger(table)
    to_overwrite = {}
    to_append = {}
    for month, latest_time in (
        summarize_deliveries_by_month(deliveries)
        .select("year_month", "last_delivered_at")
        .collect()
    ):
        entry = ledger.get(month)
        stored_time = datetime.fromisoformat(entry["delivered_at"]) if entry else None
        if (
            latest_time == stored_time
            and entry["sender"] == sender
            and entry["part"] < part
        ):
            to_append[month] = latest_time
        elif not entry or latest_time >= stored_time:
            to_overwrite[month] = latest_time
            ledger[month] = {
                "delivered_at": latest_time.isoformat(),
                "sender": sender,
                "part": part,
            }

    def prepare_rows(delivery_times: dict[str, datetime]) -> DataFrame:
        return prepare(
            select_delivery_records(
                deliveries, _build_deliveries_df(spark, delivery_times)
            )
        )

    if to_overwrite:
        table.replace_months(prepare_rows(to_overwrite), map(Month.parse, to_overwrite))
        files.write_json(spark, f"{table.path}/{LEDGER_FILE}", ledger)
    if to_append:
        table.append_once(
            prepare_rows(to_append), [*map(Month.parse, to_append)], f"{sender}-{part}"
        )
    return sorted(map(Month.parse, to_overwrite | to_append))


def replace_redelivered_months(
    table: MonthTable, deliveries: DataFrame, prepare: Preparation = clean
) -> DataFrame:
    """Run ``apply_deliveries`` and return before and after row counts for every stored or delivered month."""
    before_df = materialize(
        table.read().groupBy(source_month_label()).agg(count("*").alias("rows_before"))
    )
    apply_deliveries(table, deliveries, prepare)
    after_df = (
        table.read()
        .groupBy(source_month_label())
        .agg(
            count("*").alias("rows_after"),
            F.sum("total_amount").alias("total_amount_after"),
        )
    )
    summary_df = summarize_deliveries_by_month(deliveries).join(
        before_df, "year_month", "full"
    )
    return summary_df.join(after_df, "year_month", "left").fillna(0)


def compute_control_totals(table: MonthTable) -> DataFrame:
    """Compute control totals per stored month and pickup zone, with each month's delivery timestamp."""
    delivery_times = {
        month: datetime.fromisoformat(entry["delivered_at"])
        for month, entry in _read_ledger(table).items()
    }
    totals_df = (
        table.read()
        .groupBy(source_month_label(), PICKUP_ZONE)
        .agg(
            count("*").alias("trip_count"), F.sum("total_amount").alias("total_amount")
        )
    )
    return totals_df.join(
        _build_deliveries_df(table.spark, delivery_times), "year_month", "left"
    )


def delete_orphans(table: MonthTable) -> DataFrame:
    """Delete rows with no source month, and return before and after row counts per source file.

    Orphan rows are in a dedicated partition, so no other rows are rewritten.
    """
    before_df = materialize(
        table.read().groupBy("source_key").agg(count("*").alias("rows_before"))
    )
    table.empty_month(ORPHAN_PARTITION)
    after_df = table.read().groupBy("source_key").agg(count("*").alias("rows_after"))
    return (
        before_df.join(after_df, "source_key", "left")
        .fillna(0)
        .selectExpr(
            "source_key",
            "rows_before",
            "rows_before - rows_after AS rows_deleted",
            "rows_after",
        )
    )
