"""Prepare training data and inputs for fare models from the feature table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from flagfall.errors import EmptyInputError
from flagfall.functions.clock import earlier_than, timestamp_ntz_literal
from flagfall.operators.baseline import PairMedianBaseline
from flagfall.operators.cleaning import with_target
from flagfall.operators.features import SEASON_MONTHS
from flagfall.schemas import PICKUP_TIME, PRETRIP_FEATURES, TARGET
from flagfall.sources.scratch import materialize

SEASON_PREFIX = "season_"
NUMERIC_INPUTS = tuple(name for name in PRETRIP_FEATURES if name != "season")
SEASON_INPUTS = tuple(SEASON_PREFIX + season for season in sorted(SEASON_MONTHS))
FARE_INPUTS = NUMERIC_INPUTS + SEASON_INPUTS

# File metadata columns that identify a row read directly from Parquet.
ROW_ID_COLUMNS = ("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")


def select_modelling_columns(features: DataFrame) -> DataFrame:
    """Select only the pre-trip features, pickup time and target, to prevent target leakage."""
    return with_target(features).select(*PRETRIP_FEATURES, PICKUP_TIME, TARGET)


def sample_by_hash(
    df: DataFrame, fraction: float, seed: int = 42, identity: Sequence[str] = ()
) -> DataFrame:
    """Sample each row with probability ``fraction``, using a seeded hash of the ``identity`` columns.

    Unlike ``DataFrame.sample``, this is deterministic regardless of partitioning or task retries, so
    every pass of a training run sees the same sample. By default all columns are hashed, so duplicate
    rows are kept or dropped together. Pass ``ROW_ID_COLUMNS`` to sample them independently.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The sample fraction must lie between 0 and 1, not {fraction}."
        )
    if fraction == 1:
        return df
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(seed), *(identity or df.columns)), 11) / 2.0**53
    )
    return df.filter(uniform_hash < fraction)


@dataclass(frozen=True)
class TimeSplit:
    """A time-based train/test split: pickups before ``cutoff`` form the training set, the rest the test set."""

    rows: DataFrame
    cutoff: str | None
    has_train_rows: bool
    nonpositive_targets: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col(PICKUP_TIME) < timestamp_ntz_literal(self.cutoff))

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col(PICKUP_TIME) >= timestamp_ntz_literal(self.cutoff))

    @cached_property
    def baseline(self) -> PairMedianBaseline:
        """The naive baseline, fitted once on the training set and reused across model comparisons."""
        return PairMedianBaseline.fit(self.train)

    def sampled(self, fraction: float, seed: int = 42) -> "TimeSplit":
        """Sample the rows with ``sample_by_hash`` and recompute the split."""
        return (
            self
            if fraction == 1
            else hold_out_last_month(sample_by_hash(self.rows, fraction, seed))
        )

    def stored(self) -> "TimeSplit":
        """Return a copy with the projected rows materialized, for jobs that read them repeatedly."""
        return replace(self, rows=materialize(self.rows))

    def labelled(self) -> DataFrame:
        """Return all rows with a ``split`` column set to ``train`` or ``test``."""
        split_label = when(
            col(PICKUP_TIME) < timestamp_ntz_literal(self.cutoff), "train"
        ).otherwise("test")
        return self.rows.withColumn("split", split_label)

    def require_both_sides(self) -> "TimeSplit":
        """Raise unless both sets are non-empty. The test set always contains the latest row, so needs no check."""
        if not self.has_train_rows:
            raise EmptyInputError(
                "Training needs trips from before the held-out month; backfill more history."
            )
        return self


def hold_out_last_month(
    df: DataFrame, before: datetime | str | None = None
) -> TimeSplit:
    """Split ``select_modelling_columns`` rows with a non-null target one calendar month before the latest pickup.

    Pickups at or after ``before`` are excluded. Otherwise a single meter with its clock set to 2091 would
    make up the entire test set. The cutoff is a literal, so the train and test filters are pushed down to the scan.
    """
    pickup_time = col(PICKUP_TIME)
    valid_df = df.filter(col(TARGET).isNotNull() & earlier_than(pickup_time, before))
    cutoff = F.max(pickup_time) - expr("INTERVAL 1 MONTH")
    summary = valid_df.agg(
        cutoff.cast("string").alias("cutoff"),
        (F.min(pickup_time) < cutoff).alias("has_train_rows"),
        count_if(col(TARGET) <= 0).alias("nonpositive_targets"),
    ).first()
    return TimeSplit(
        valid_df,
        summary.cutoff,
        bool(summary.has_train_rows),
        summary.nonpositive_targets,
    )


def resolve_fare_input(name: str) -> Column | None:
    """Return the column expression for a fare model input, or None if no job supplies that input."""
    if name in NUMERIC_INPUTS:
        return col(name)
    if name.startswith(SEASON_PREFIX):
        return (col("season") == name.removeprefix(SEASON_PREFIX)).cast("int")
    return None


def get_seen_inputs(train_df: DataFrame) -> list[str]:
    """Return the model input names in order, omitting one-hot columns for seasons absent from the training set."""
    seen_seasons = {
        SEASON_PREFIX + row.season
        for row in train_df.select("season").distinct().collect()
    }
    return [*NUMERIC_INPUTS, *(name for name in SEASON_INPUTS if name in seen_seasons)]


def build_design_matrix(
    df: DataFrame, seen_inputs: Sequence[str] = FARE_INPUTS
) -> DataFrame:
    """Select the 17 numeric model inputs, then the non-feature columns. Inputs not in ``seen_inputs`` are set to 0."""
    inputs = [
        (resolve_fare_input(name) if name in seen_inputs else lit(0)).alias(name)
        for name in FARE_INPUTS
    ]
    return df.select(
        *inputs, *[name for name in df.columns if name not in PRETRIP_FEATURES]
    )
