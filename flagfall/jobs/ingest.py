"""Ingest monthly files from the landing zone into the feature table."""

import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from flagfall.concurrency import run_concurrently
from flagfall.errors import (
    EmptyInputError,
    JobError,
    UnreadableFileError,
    summarize_error,
)
from flagfall.functions.keys import HISTORICAL_AREA, RAW_AREA, source_month_label
from flagfall.operators import quality
from flagfall.operators.cleaning import clean, get_rejected_records, with_source_month
from flagfall.operators.features import trip_features
from flagfall.schemas import SOURCE_MONTH, Month
from flagfall.sources.landing import LandedFileGroup, Landing
from flagfall.sources.month_table import MonthTable
from flagfall.sources.scratch import materialize, create_small_df
from flagfall.sources.warehouse import FEATURE_TABLE, ZONE_TABLE, Warehouse
from flagfall.sources.zone_csv import read_zone_csv

log = logging.getLogger(__name__)

METRICS_TABLE = "processing_metrics"
MONTH_STATUS_SCHEMA = "year_month string, status string, initial_records bigint, final_records bigint, error string"


def load_zone_lookup(warehouse: Warehouse, zone_csv: str) -> DataFrame:
    """Overwrite the zone lookup table from a CSV file, raising ``JobError`` on null or duplicate ids.

    A duplicate join key would duplicate every matching trip.
    """
    zones = read_zone_csv(warehouse.spark, zone_csv)
    if (
        invalid := zones.groupBy("locationid")
        .count()
        .filter("count > 1 OR locationid IS NULL")
        .first()
    ):
        raise JobError(
            f"Zone ids must be present and unique, but {zone_csv} has {invalid['count']} of {invalid.locationid}."
        )
    return warehouse.publish(ZONE_TABLE, zones)


def feature_rows(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Build feature table rows from raw records with source month columns, adding a processing timestamp."""
    return trip_features(clean(records), zones).withColumn(
        "processed_timestamp", current_timestamp()
    )


def process_month(
    warehouse: Warehouse,
    landing: Landing,
    month: Month,
    zone_csv: str,
    locations: Collection[str] = (),
) -> DataFrame:
    """Overwrite one month of the feature table from all of its source files, and return the stored rows.

    Reads the file or folder keys in ``locations`` if given, otherwise the month's raw folder.
    Raises before writing anything if a file is unreadable or the month has no records.
    """
    file_groups = landing.summarize(
        dict.fromkeys(locations, month) or landing.month_locations(RAW_AREA, [month])
    )
    _check_usable(month, file_groups)
    _ingest(
        warehouse,
        landing.read(file_groups),
        load_zone_lookup(warehouse, zone_csv),
        [month],
    )
    return warehouse.features.read_months([month])


def backfill_months(
    warehouse: Warehouse, landing: Landing, zone_csv: str, area: str = HISTORICAL_AREA
) -> DataFrame:
    """Process every month folder in a landing area, and report one ``MONTH_STATUS_SCHEMA`` row per month."""
    status_df = process_folders(
        warehouse, landing, zone_csv, area, landing.month_folders(area)
    )
    return warehouse.report("backfill_status", status_df)


def process_folders(
    warehouse: Warehouse,
    landing: Landing,
    zone_csv: str,
    area: str,
    months: Sequence[Month],
) -> DataFrame:
    """Process the given month folders in a landing area, and return one ``MONTH_STATUS_SCHEMA`` row per month.

    Months that fail file footer validation are skipped, and the rest run as one job. A failed month
    keeps its existing data and doesn't block other months.
    """
    groups_by_month = defaultdict(list)
    valid_groups = {}
    errors = {}
    for group in landing.summarize(landing.month_locations(area, months)):
        groups_by_month[group.month].append(group)
    for month in months:
        try:
            _check_usable(month, groups_by_month[month])
            valid_groups[month] = groups_by_month[month]
        except JobError as error:
            errors[month] = str(error)
    if valid_groups:
        errors |= _ingest_isolating_failures(
            warehouse, landing, load_zone_lookup(warehouse, zone_csv), valid_groups
        )
    if errors:
        log.warning("Months to retry: %s", ", ".join(map(str, sorted(errors))))
    stored_counts = _count_stored_rows(
        warehouse, [month for month in valid_groups if month not in errors]
    )

    def get_month_status(month: Month) -> dict:
        if month in errors:
            return {"status": "failed", "error": errors[month]}
        input_count = sum(group.row_count for group in valid_groups[month])
        return {
            "status": "success",
            "initial_records": input_count,
            "final_records": stored_counts[month],
        }

    records = [
        {"year_month": str(month), **get_month_status(month)} for month in months
    ]
    return create_small_df(warehouse.spark, records, MONTH_STATUS_SCHEMA)


def store_clean_months(
    table: MonthTable, landing: Landing, area: str, months: Sequence[Month]
) -> None:
    """Overwrite month partitions of a clean trips table from source files. New columns are added to the schema."""
    if file_groups := landing.summarize(landing.month_locations(area, months)):
        table.replace_months(
            clean(with_source_month(landing.read(file_groups))),
            {group.month for group in file_groups},
        )


def load_deliveries(
    warehouse: Warehouse,
    landing: Landing,
    zones: DataFrame,
    deliveries: Mapping[str, Month],
    token: str,
) -> None:
    """Write features for the given source files, replacing any rows previously loaded from them.

    Rows from other files are preserved. To recover from a failure, retry with the same ``token``.
    """
    file_groups = landing.summarize(deliveries)
    _check_readable(file_groups)
    if file_groups:
        features_df = feature_rows(with_source_month(landing.read(file_groups)), zones)
        warehouse.features.replace_sources(features_df, deliveries, token)
        warehouse.register(FEATURE_TABLE, set(deliveries.values()))


def publish_metrics(warehouse: Warehouse, file_counts: DataFrame) -> DataFrame:
    """Overwrite the metrics for the months in a ``count_by_file`` result, and return the full metrics table."""
    table = warehouse.month_table(METRICS_TABLE)
    metrics_df = quality.processing_metrics(file_counts)
    table.replace_months(metrics_df)
    return table.read().select(*metrics_df.columns)


def log_summaries(warehouse: Warehouse, file_counts: DataFrame) -> DataFrame:
    """Append JSON summaries of this run's ``count_by_file`` result to the processing log, and read them back."""
    run_time = datetime.now(UTC)
    summaries_df = quality.build_run_summaries(file_counts, run_time)
    log_dir = warehouse.path(
        "processing_logs", "success", f"{run_time:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    )
    summaries_df.write.json(log_dir)
    return warehouse.spark.read.schema(summaries_df.schema).json(log_dir)


def quarantine_rejected_records(
    warehouse: Warehouse, raw_records: DataFrame
) -> DataFrame:
    """Overwrite the quarantine table with the records rejected by cleaning, and return the stored rows."""
    table = warehouse.month_table("rejected_trips")
    table.replace_all(with_source_month(get_rejected_records(raw_records)))
    return table.read().drop(*SOURCE_MONTH)


def _check_readable(file_groups: Sequence[LandedFileGroup]) -> None:
    if errors := [group.error for group in file_groups if group.error]:
        raise UnreadableFileError(min(errors))


def _check_usable(month: Month, file_groups: Sequence[LandedFileGroup]) -> None:
    _check_readable(file_groups)
    if not any(group.row_count for group in file_groups):
        raise EmptyInputError(f"No records have landed for {month}.")


def _ingest(
    warehouse: Warehouse,
    raw_records: DataFrame,
    zones: DataFrame,
    months: Sequence[Month],
) -> None:
    features_df = feature_rows(with_source_month(raw_records), zones)
    file_counts_df, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(quality.count_by_file(raw_records)),
        lambda: warehouse.features.replace_months(features_df, months),
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.register(FEATURE_TABLE, months),
        lambda: publish_metrics(warehouse, file_counts_df),
        lambda: log_summaries(warehouse, file_counts_df),
    )


def _ingest_isolating_failures(
    warehouse: Warehouse,
    landing: Landing,
    zones: DataFrame,
    file_groups: Mapping[Month, Sequence[LandedFileGroup]],
) -> dict[Month, str]:
    """Ingest the months as one batch, bisecting on failure to isolate the failing months. Return errors by month."""
    months = list(file_groups)
    try:
        _ingest(
            warehouse,
            landing.read(group for month in months for group in file_groups[month]),
            zones,
            months,
        )
        return {}
    except (PySparkException, Py4JJavaError) as error:
        if len(months) == 1:
            log.exception("Could not process %s.", months[0])
            return {months[0]: summarize_error(error)}
    errors = {}
    for half in (months[: len(months) // 2], months[len(months) // 2 :]):
        errors |= _ingest_isolating_failures(
            warehouse, landing, zones, {month: file_groups[month] for month in half}
        )
    return errors


def _count_stored_rows(
    warehouse: Warehouse, months: Sequence[Month]
) -> dict[Month, int]:
    if not months:
        return {}
    stored_df = warehouse.features.read_months(months)
    counts = dict(stored_df.groupBy(source_month_label()).count().collect())
    return {month: counts.get(str(month), 0) for month in months}
