"""Numeric expressions that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, signum, try_divide, when

# Spark orders NaN above infinity, so "less than infinity" excludes both. Unlike isnan, this
# comparison can be pushed down to a Parquet scan.
INFINITY_SQL = "double('Infinity')"

FLOATING_TYPES = ("float", "double")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def quote_identifier(name: str) -> str:
    """Quote and escape an untrusted identifier for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def finite_sql(column_name: str) -> str:
    """Return SQL that replaces a column's NaN and infinite values with null."""
    quoted_col = quote_identifier(column_name)
    return f"IF(abs({quoted_col}) < {INFINITY_SQL}, {quoted_col}, NULL)"


def lossless_cast_sql(column_name: str, source_type: str, target_type: str) -> str:
    """Return SQL that casts a column to ``target_type``. Values that don't fit, like 1.5 as an integer, become null."""
    quoted_col = quote_identifier(column_name)
    if source_type == target_type:
        return quoted_col
    cast_expr = f"try_cast({quoted_col} AS {target_type})"
    if source_type in FLOATING_TYPES and target_type in INTEGER_TYPES:
        return f"IF({quoted_col} % 1 = 0, {cast_expr}, NULL)"
    return cast_expr


def round_half_away(value: Column) -> Column:
    """Round to the nearest integer with ties away from zero, like ``round`` but without per-row decimal conversion."""
    rounded_half_even = rint(value) + 0.0
    return when(
        F.abs(value - rounded_half_even) == 0.5, value + signum(value) / 2
    ).otherwise(rounded_half_even)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator) * 100


def null_as_false(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false."""
    return coalesce(condition, lit(False))


def total(counts: Column | str) -> Column:
    """Sum ``counts``, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(counts), lit(0))
