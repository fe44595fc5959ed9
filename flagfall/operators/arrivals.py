"""Classify storage event notifications to determine which ones trigger the monthly job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from flagfall.functions.json_fields import json_member, json_object, json_string
from flagfall.functions.keys import (
    BUCKET,
    RAW_AREA,
    is_trip_file,
    extract_month,
    extract_year,
    key_has_source_month,
)
from flagfall.functions.numbers import null_as_false
from flagfall.operators.relational import with_columns_computed_once

CREATED_EVENT = "Object Created"


def _classify_events(events: DataFrame, bucket: str) -> DataFrame:
    parsed_events = with_columns_computed_once(
        events.withColumn(
            "event", json_object(col("payload"), ["detail-type", "detail"])
        ),
        bucket=json_member(col("event.detail"), "bucket", "name"),
        object_key=json_member(col("event.detail"), "object", "key"),
        kind=col("event.detail-type"),
    ).withColumns(
        {name: json_string(col(name)) for name in ("bucket", "object_key", "kind")}
    )
    key = col("object_key")
    is_new_raw_object = (
        (col("kind") == CREATED_EVENT)
        & (col("bucket") == bucket)
        & key.startswith(f"{RAW_AREA}/")
    )
    action = (
        when(~null_as_false((col("bucket") != "") & (key != "")), "invalid_event")
        .when(~null_as_false(is_new_raw_object), "ignored")
        .when(~is_trip_file(key), "skipped")
        .when(~key_has_source_month(key), "invalid_key")
        .otherwise("process")
    )
    is_trigger = col("action") == "process"
    return parsed_events.select(
        "event_id", "received_at", "bucket", "object_key", action.alias("action")
    ).withColumns(
        {
            "source_year": when(is_trigger, extract_year(key)),
            "source_month": when(is_trigger, extract_month(key)),
        }
    )


def route(events: DataFrame, bucket: str = BUCKET) -> DataFrame:
    """Return one row per event with its ``action`` and, for ``process`` events, the source month.

    The other actions are ``invalid_event`` (missing bucket or key, or malformed JSON), ``ignored``
    (not a new object in the bucket's raw area), ``skipped`` (not a trip file) and ``invalid_key`` (no
    month in the key). Events are deduplicated after parsing to avoid shuffling payloads.
    """
    return _classify_events(events, bucket).dropDuplicates(["event_id"])


def triggers(events: DataFrame, bucket: str = BUCKET) -> DataFrame:
    """Return the events that ``route`` marks ``process``. Streaming deduplication state holds only their ids."""
    return (
        _classify_events(events, bucket)
        .filter(col("action") == "process")
        .drop("action")
        .dropDuplicates(["event_id"])
    )


def summarize_triggers_by_month(job_triggers: DataFrame) -> DataFrame:
    """Return the trigger count, distinct file count and first and last receipt times per source month."""
    return job_triggers.groupBy("source_year", "source_month").agg(
        count("*").alias("trigger_count"),
        count_distinct("object_key").alias("file_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
