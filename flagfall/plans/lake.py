"""Data lake monitoring: file arrivals, missing months and schema drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.jobs import audits
from flagfall.operators import arrivals, inventory, schema_drift
from flagfall.sources.inputs import read_input
from flagfall.sources.warehouse import Warehouse

# Snapshot date of the file listing in the input tables.
LISTING_DATE = date(2025, 12, 5)


def route_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each storage notification triggers the monthly job, and for which month."""
    return arrivals.route(read_input(spark, data_dir, "arrival_events"))


def missing_months(
    spark: SparkSession, data_dir: str, as_of: date = LISTING_DATE
) -> DataFrame:
    """List the expected monthly files that have not landed."""
    return inventory.missing_months(read_input(spark, data_dir, "lake_files"), as_of)


def discover_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each lake area's monthly partitions with file counts, sizes and unreadable file counts."""
    return inventory.build_month_inventory(read_input(spark, data_dir, "lake_files"))


def reconcile_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed files, job triggers and loaded rows to find months that need a backfill or retry."""
    tables = [
        read_input(spark, data_dir, name)
        for name in ("lake_files", "arrival_events", "raw_trips")
    ]
    return inventory.reconcile_months(*tables)


def schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns missing from some backfilled months and whether each gap is documented."""
    return audits.audit_schemas(
        Warehouse.temporary(spark), read_input(spark, data_dir, "lake_files")
    )


def schema_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a month-by-column presence matrix per lake area, counting the files that contain each column."""
    return schema_drift.build_presence_matrix(
        read_input(spark, data_dir, "lake_files")
    ).drop("data_type")


def schema_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose data type or name casing differs between landed files."""
    return schema_drift.detect_type_drift(read_input(spark, data_dir, "lake_files"))
