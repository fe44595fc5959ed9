"""Arithmetic on timezone-naive (wall-clock) timestamps.

Taxi meters record local time without a time zone, so every day has 24 hours. These expressions avoid
built-ins that convert through the session time zone (``date_trunc``, ``timestampdiff``), which would
shift timestamps that fall in a daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, format_string, lit, month, year

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_ntz_literal(timestamp: datetime | str | None) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return lit(None if timestamp is None else str(timestamp)).cast("timestamp_ntz")


def epoch_seconds_sql(timestamp_expr: str) -> str:
    """Return SQL that converts ``timestamp_expr`` to epoch seconds, rounded down."""
    # unix_timestamp truncates towards zero, which rounds fractional seconds up before 1970.
    is_rounded_up = f"{timestamp_expr} < {EPOCH_SQL} AND extract(SECOND FROM {timestamp_expr}) <> second({timestamp_expr})"
    return f"(unix_timestamp({timestamp_expr}) - IF({is_rounded_up}, 1, 0))"


def to_epoch_hour(timestamp_col: str) -> Column:
    """Convert a timestamp column to whole hours since the Unix epoch."""
    return expr(f"floor({epoch_seconds_sql(timestamp_col)} / 3600)")


def from_epoch_hour(epoch_hour_col: str) -> Column:
    """Convert a column of ``to_epoch_hour`` values to the timestamp at the start of each hour."""
    return expr(f"{EPOCH_SQL} + INTERVAL 1 HOUR * {epoch_hour_col}")


def earlier_than(timestamp: Column, upper_bound: datetime | str | None) -> Column:
    """Return whether ``timestamp`` is before ``upper_bound``; always true if the bound is ``None``."""
    return (
        lit(True)
        if upper_bound is None
        else timestamp < timestamp_ntz_literal(upper_bound)
    )


def month_label(date_col: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return format_string("%04d-%02d", year(date_col), month(date_col))
