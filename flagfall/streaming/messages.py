"""Exactly-once processing of message streams with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.keys import BUCKET, RAW_AREA
from flagfall.jobs import ingest
from flagfall.jobs.serving import RESPONSE_COLUMNS
from flagfall.operators import arrivals
from flagfall.operators.quoting import Quoter
from flagfall.operators.requests import validate
from flagfall.schemas import Month
from flagfall.sources.keyed_table import KeyedTable
from flagfall.sources.landing import Landing
from flagfall.sources.warehouse import Warehouse
from flagfall.streaming.runtime import MicroBatchId, StreamRun

JOB_TRIGGER_SCHEMA = (
    "event_id string, received_at timestamp_ntz, bucket string, object_key string, "
    "source_year string, source_month string"
)
QUOTE_RESPONSE_SCHEMA = "request_id bigint, received_at timestamp_ntz, error_code string, estimated_fare_total double, currency string"


def emit_job_triggers(
    events_df: DataFrame, output_path: str, run: StreamRun, bucket: str = BUCKET
) -> StreamingQuery:
    """Append a ``JOB_TRIGGER_SCHEMA`` row for each storage notification that should trigger the monthly job."""
    return run.append_to(arrivals.triggers(events_df, bucket), output_path)


def month_status_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table that holds the status of each month's latest triggered run."""
    path = warehouse.path("tables", "month_status")
    return KeyedTable(
        warehouse.spark,
        path,
        ingest.MONTH_STATUS_SCHEMA,
        ("year_month",),
        "left(year_month, 4)",
    )


def process_triggered_months(
    warehouse: Warehouse,
    landing: Landing,
    zone_csv: str,
    job_triggers: DataFrame,
    run: StreamRun,
) -> StreamingQuery:
    """Run the monthly job once per micro-batch for the raw partitions in a ``JOB_TRIGGER_SCHEMA`` stream.

    Each month is read in full. This is more expensive than ``ingest_landed_files``, but also picks up
    overwritten files. A failed month doesn't stop processing; it is reported in ``month_status_table``
    until a later trigger succeeds.
    """

    def process_batch(triggers_df: DataFrame, batch_id: MicroBatchId) -> None:
        if months := sorted(
            Month(*row)
            for row in triggers_df.select("source_year", "source_month")
            .distinct()
            .collect()
        ):
            status_df = ingest.process_folders(
                warehouse, landing, zone_csv, RAW_AREA, months
            )
            month_status_table(warehouse).upsert(status_df, str(batch_id))

    return run.for_each_batch(job_triggers, process_batch)


def answer_quote_requests(
    requests_df: DataFrame, quoter: Quoter, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Append a ``QUOTE_RESPONSE_SCHEMA`` row for each request, with the same fare as batch quoting."""
    return run.append_to(
        quoter.quote(validate(requests_df)).select(
            "request_id", "received_at", *RESPONSE_COLUMNS
        ),
        output_path,
    )
