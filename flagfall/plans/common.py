"""Data loading helpers shared across plans."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.cleaning import clean, with_source_month
from flagfall.operators.features import trip_features
from flagfall.operators.training_data import (
    TimeSplit,
    hold_out_last_month,
    select_modelling_columns,
)
from flagfall.sources.inputs import read_input

# End of the period covered by the input tables. Later pickup times come from incorrect meter clocks.
END_OF_HISTORY = "2025-10-01 00:00:00"


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "zone_lookup")


def load_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "model_runs")


def load_clean_trips(
    spark: SparkSession, data_dir: str, by_month: bool = False
) -> DataFrame:
    """Load and clean the raw trips. The source month is optional because it requires parsing every row's source key."""
    raw_trips = read_input(spark, data_dir, "raw_trips")
    return clean(with_source_month(raw_trips) if by_month else raw_trips)


def load_features(
    spark: SparkSession, data_dir: str, by_month: bool = False
) -> DataFrame:
    return trip_features(
        load_clean_trips(spark, data_dir, by_month), load_zones(spark, data_dir)
    )


def load_fare_split(
    spark: SparkSession, data_dir: str, before: str | None
) -> TimeSplit:
    """Load the train/test split for fare models. The cutoff is computed first because it needs no features."""
    split = hold_out_last_month(load_clean_trips(spark, data_dir), before)
    return replace(
        split,
        rows=select_modelling_columns(
            trip_features(split.rows, load_zones(spark, data_dir))
        ),
    )
