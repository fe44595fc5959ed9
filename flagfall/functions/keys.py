"""Expressions for object keys (paths within a bucket) and the source months derived from them."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    year,
)

from flagfall.schemas import SOURCE_MONTH, Month

BUCKET = "trip-lake"

# New files land in the raw area and trigger processing; the historical area is for backfills.
RAW_AREA = "raw"
HISTORICAL_AREA = "historical"
LANDING_AREAS = (RAW_AREA, HISTORICAL_AREA)

# Key layout for monthly files: AREA/year=2025/month=08/yellow_tripdata_2025-08.parquet.
TRIP_FILE_STEM = "yellow_tripdata"
PARQUET_SUFFIX = ".parquet"
YEAR_PATTERN = "year=([0-9]{4})"
MONTH_PATTERN = "month=([0-9]{2})"
MONTH_FOLDER_PATTERN = f"^([^/]+)/{YEAR_PATTERN}/{MONTH_PATTERN}/"

ORPHAN = "orphan"


def extract_year(key: Column | str) -> Column:
    """Extract the first ``year=`` partition value from a key, or an empty string if there is none."""
    return regexp_extract(key, YEAR_PATTERN, 1)


def extract_month(key: Column | str) -> Column:
    """Extract the first ``month=`` partition value from a key, or an empty string if there is none."""
    return regexp_extract(key, MONTH_PATTERN, 1)


def key_has_source_month(key: Column) -> Column:
    return key.rlike(YEAR_PATTERN) & key.rlike(MONTH_PATTERN)


def month_pushdown_filter(key: Column, month: Month) -> Column:
    """Build a prefilter matching every key in a source month. Unlike a regex, it lets Parquet skip row groups."""
    return key.contains(f"year={month.year}") & key.contains(f"month={month.month}")


def is_trip_file(key: Column) -> Column:
    return key.contains(TRIP_FILE_STEM) & key.endswith(PARQUET_SUFFIX)


def trip_file_key(area: str, date_col: Column) -> Column:
    """Build the expected object key of the trip file for the month containing ``date_col``."""
    template = (
        f"%1$s/year=%2$04d/month=%3$02d/{TRIP_FILE_STEM}_%2$04d-%3$02d{PARQUET_SUFFIX}"
    )
    return format_string(template, lit(area), year(date_col), F.month(date_col))


def has_source_month() -> Column:
    """Return whether a row has a source month; false for orphan rows, whose file path contains no month."""
    return col(SOURCE_MONTH[0]).isNotNull()


def in_source_month(month: Month) -> Column:
    year_col, month_col = SOURCE_MONTH
    return (col(year_col) == month.year) & (col(month_col) == month.month)


def source_month_label() -> Column:
    """Format a row's source month as ``YYYY-MM``, or ``orphan`` if it has none."""
    year_col, month_col = SOURCE_MONTH
    return coalesce(concat(year_col, lit("-"), month_col), lit(ORPHAN)).alias(
        "year_month"
    )


def in_source_months(months: Iterable[Month]) -> Column:
    return source_month_label().isin([str(month) for month in months])
