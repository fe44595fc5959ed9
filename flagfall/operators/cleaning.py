"""Data quality rules for validating and cleaning raw trip records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from flagfall.functions.clock import epoch_seconds_sql
from flagfall.functions.keys import extract_month, extract_year
from flagfall.functions.numbers import (
    FLOATING_TYPES,
    INFINITY_SQL,
    finite_sql,
    null_as_false,
    quote_identifier,
)
from flagfall.operators.relational import with_columns_computed_once
from flagfall.schemas import (
    DROPOFF_TIME,
    DROPOFF_ZONE,
    PICKUP_TIME,
    PICKUP_ZONE,
    SOURCE_MONTH,
    TARGET,
)

# Time from pickup to dropoff, with both timestamps truncated to whole seconds.
DURATION_SECONDS_SQL = (
    f"({epoch_seconds_sql(DROPOFF_TIME)} - {epoch_seconds_sql(PICKUP_TIME)})"
)


@dataclass(frozen=True)
class QualityRules:
    """Validation thresholds that filter out meter errors, refunds and test records."""

    fare_below: float = 1000
    max_passengers: int = 6
    seconds_below: int = 86_400

    def by_name(self) -> dict[str, str]:
        """Return SQL predicates keyed by the rule name reported in quarantine. A null result is a failure."""
        return {
            "pickup_zone": f"{PICKUP_ZONE} IS NOT NULL",
            "dropoff_zone": f"{DROPOFF_ZONE} IS NOT NULL",
            "distance": f"trip_distance > 0 AND trip_distance < {INFINITY_SQL}",
            "fare_min": f"fare_amount > 0 AND fare_amount < {INFINITY_SQL}",
            "fare_max": f"fare_amount < {self.fare_below} AND fare_amount > -{INFINITY_SQL}",
            "total": f"total_amount > 0 AND total_amount < {INFINITY_SQL}",
            "passengers_min": "passenger_count > 0",
            "passengers_max": f"passenger_count <= {self.max_passengers}",
            "pickup_time": f"{PICKUP_TIME} IS NOT NULL",
            "dropoff_time": f"{DROPOFF_TIME} IS NOT NULL",
            "time_order": f"{DROPOFF_TIME} > {PICKUP_TIME}",
            "duration": f"{DURATION_SECONDS_SQL} < {self.seconds_below}",
        }

    def passed(self) -> Column:
        return expr(" AND ".join(f"({rule})" for rule in self.by_name().values()))

    def failed(self) -> Column:
        """Return the comma-separated names of the rules that a record fails."""
        failures_sql = ", ".join(
            f"IF({rule}, NULL, '{name}')" for name, rule in self.by_name().items()
        )
        return expr(f"concat_ws(',', {failures_sql})")


DEFAULT_RULES = QualityRules()


def with_finite_numbers(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with nulls so that aggregates skip them."""
    return df.selectExpr(
        *[
            (
                f"{finite_sql(name)} AS {quote_identifier(name)}"
                if data_type in FLOATING_TYPES
                else quote_identifier(name)
            )
            for name, data_type in df.dtypes
        ]
    )


def with_source_month(df: DataFrame) -> DataFrame:
    """Add the year and month parsed from ``source_key``. Both are null if either is missing (an orphan record)."""
    year_col, month_col = SOURCE_MONTH
    parsed_records = with_columns_computed_once(
        df,
        **{
            year_col: extract_year("source_key"),
            month_col: extract_month("source_key"),
        },
    )
    return parsed_records.withColumns(
        {
            name: expr(f"IF({year_col} = '' OR {month_col} = '', NULL, {name})")
            for name in SOURCE_MONTH
        }
    )


def with_target(trips: DataFrame) -> DataFrame:
    """Add the fare model's target column: the total amount excluding the tip."""
    return trips.withColumn(TARGET, expr("total_amount - tip_amount"))


def clean(raw: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the records that pass all rules, with the target column added. Duplicates are preserved."""
    return with_target(with_finite_numbers(raw.filter(rules.passed())))


def get_rejected_records(
    raw: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the records that ``clean`` drops, listing their rule violations in ``failed_rules``."""
    return with_finite_numbers(
        raw.filter(~null_as_false(rules.passed())).withColumn(
            "failed_rules", rules.failed()
        )
    )
