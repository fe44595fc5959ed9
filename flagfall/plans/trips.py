"""Trip cleaning, feature engineering and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall.jobs import adhoc, audits, ingest
from flagfall.operators import drift, profiling, quality, zones
from flagfall.operators.features import with_duration, with_rates
from flagfall.plans.common import load_features, load_clean_trips, load_zones
from flagfall.sources.inputs import read_input
from flagfall.sources.warehouse import FEATURE_TABLE, ZONE_TABLE, Warehouse

EXAMPLE_STATEMENTS = (
    "SELECT z.borough, t.pickup_hour, count(*) AS trips FROM trip_features t "
    "JOIN zone_lookup z ON t.pulocationid = z.locationid GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS FIRST, 2",
    "DELETE FROM trip_features",
)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that pass the data quality rules, with their source month and fare target."""
    return load_clean_trips(spark, data_dir, by_month=True)


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive time, speed, fare and zone features for each clean trip."""
    return load_features(spark, data_dir, by_month=True)


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined records, each with all the rules it violates."""
    return ingest.quarantine_rejected_records(
        Warehouse.temporary(spark), read_input(spark, data_dir, "raw_trips")
    )


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records per source month and rule, including how many violate only that rule."""
    return quality.summarize_rejection_reasons(read_input(spark, data_dir, "raw_trips"))


def processing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts, retention rate and feature checks per source month, in long format."""
    counts = quality.count_by_file(read_input(spark, data_dir, "raw_trips"))
    return ingest.publish_metrics(Warehouse.temporary(spark), counts)


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processing log with record counts per source file before and after cleaning."""
    counts = quality.count_by_file(read_input(spark, data_dir, "raw_trips"))
    return ingest.log_summaries(Warehouse.temporary(spark), counts)


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null values in each raw column by source month."""
    return quality.profile_nulls(read_input(spark, data_dir, "raw_trips"))


def misdated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup offset from the source month to reveal late-arriving rows and meter clock errors."""
    return quality.count_trips_by_month_offset(load_clean_trips(spark, data_dir))


def feature_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit monthly volumes, outliers, invalid targets and null features as the final check before training."""
    return audits.audit_feature_table(
        Warehouse.temporary(spark), load_features(spark, data_dir, by_month=True)
    )


def orphans_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 pickup months with the most trips that have no source month."""
    return profiling.orphans_by_month(load_clean_trips(spark, data_dir, by_month=True))


def trip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips with an implausible speed, distance or fare."""
    return profiling.outliers(
        with_rates(with_duration(load_clean_trips(spark, data_dir)))
    )


def outlier_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent outliers of each type for manual review."""
    return profiling.outlier_examples(
        with_rates(with_duration(load_clean_trips(spark, data_dir)))
    )


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the fare target in 5-dollar buckets."""
    return profiling.target_histogram(load_clean_trips(spark, data_dir))


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range and approximate percentiles of the fare target."""
    return profiling.target_summary(load_clean_trips(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in each pre-trip feature between consecutive source months."""
    return drift.compute_feature_drift(load_features(spark, data_dir, by_month=True))


def busiest_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's top ten zones by pickup count, overall and per month."""
    return zones.rank_busiest_zones(
        load_clean_trips(spark, data_dir), load_zones(spark, data_dir)
    )


def adhoc_select(
    spark: SparkSession, data_dir: str, statements: Sequence[str] = EXAMPLE_STATEMENTS
) -> DataFrame:
    """Query ``trip_features`` and ``zone_lookup`` and return JSON rows; only SELECT statements are executed."""
    tables = {
        FEATURE_TABLE: trip_features(spark, data_dir),
        ZONE_TABLE: load_zones(spark, data_dir),
    }
    return adhoc.run_queries(spark, statements, tables)
