"""Schema and data quality checks that run between ingestion and training."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from flagfall.concurrency import run_concurrently
from flagfall.errors import SchemaGapError
from flagfall.functions.keys import HISTORICAL_AREA
from flagfall.operators import profiling, schema_drift
from flagfall.operators.cleaning import with_target
from flagfall.sources import files
from flagfall.sources.landing import Landing
from flagfall.sources.scratch import materialize
from flagfall.sources.warehouse import Warehouse

GAPS_REPORT = "schema_gaps"


def scan_month_schemas(landing: Landing, area: str = HISTORICAL_AREA) -> DataFrame:
    """Return each column's presence and data type per month partition of an area, reading only Parquet footers."""
    presence_df = schema_drift.build_presence_matrix(landing.listing(area))
    return presence_df.select("year_month", "column_name", "present", "data_type")


def audit_schemas(
    warehouse: Warehouse,
    listing_df: DataFrame,
    area: str = HISTORICAL_AREA,
    documented: Mapping[str, Collection[str]] = schema_drift.DOCUMENTED_GAPS,
) -> DataFrame:
    """Write an area's month-by-column presence report, and return the columns missing from some months."""
    presence_df = warehouse.report(
        "schema_presence", schema_drift.build_presence_matrix(listing_df, area)
    )
    return warehouse.report(
        GAPS_REPORT, schema_drift.find_column_gaps(presence_df, documented)
    )


def require_documented_gaps(gaps_df: DataFrame) -> None:
    """Block training by raising a ``SchemaGapError`` that lists any undocumented gaps found by ``audit_schemas``."""
    undocumented_gaps = (
        gaps_df.filter("NOT documented").orderBy("column_name").collect()
    )
    if undocumented_gaps:
        details = "; ".join(
            f"{gap.column_name} is missing in {gap.missing_months}"
            for gap in undocumented_gaps
        )
        raise SchemaGapError(f"Undocumented schema gaps: {details}.")


def validate_training_schemas(
    warehouse: Warehouse, landing: Landing, documented: Mapping[str, Collection[str]]
) -> None:
    """Audit the Parquet footers of backfilled months, and fail if any schema gap is undocumented."""
    require_documented_gaps(
        audit_schemas(
            warehouse, landing.listing(HISTORICAL_AREA), documented=documented
        )
    )


def require_last_audit_passed(warehouse: Warehouse) -> None:
    """Fail if the last schema audit found undocumented gaps.

    Used by training jobs without access to the landing zone. Passes if the warehouse was never audited.
    """
    if files.exists(warehouse.spark, warehouse.path("reports", GAPS_REPORT)):
        require_documented_gaps(
            warehouse.spark.read.parquet(warehouse.path("reports", GAPS_REPORT))
        )


def audit_feature_table(warehouse: Warehouse, features_df: DataFrame) -> DataFrame:
    """Write target distribution, outlier and orphan reports, and return the ``summarize_audit_counts`` result.

    Three of the reports share a single aggregation. The quantiles and outlier examples scan only the few
    columns they need, which is cheaper than caching the table.
    """
    trips_df = with_target(features_df)

    def write_count_reports() -> DataFrame:
        aggregated_df = materialize(profiling.aggregate_audit_checks(features_df))
        warehouse.report(
            "target_histogram",
            profiling.target_histogram(aggregated_df, weight="row_count"),
        )
        warehouse.report(
            "orphans_by_month",
            profiling.orphans_by_month(aggregated_df, weight="row_count"),
        )
        return warehouse.report(
            "feature_table_audit", profiling.summarize_audit_counts(aggregated_df)
        )

    counts_df, *_ = run_concurrently(
        warehouse.spark,
        write_count_reports,
        lambda: warehouse.report("target_summary", profiling.target_summary(trips_df)),
        lambda: warehouse.report(
            "outlier_examples", profiling.outlier_examples(trips_df)
        ),
    )
    return counts_df
