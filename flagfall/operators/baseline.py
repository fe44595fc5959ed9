"""Naive baseline that other fare models must beat: predict the median fare of the trip's zone pair."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count

from flagfall.functions.accuracy import metric_columns
from flagfall.operators.medians import compute_exact_medians, roll_up, value_counts
from flagfall.operators.relational import broadcast_if_small
from flagfall.schemas import TARGET, ZONE_PAIR

BASELINE_LEVELS = {"pair": ZONE_PAIR, "global": ()}


@dataclass(frozen=True)
class PairMedianBaseline:
    """Predicts the exact median target per directed zone pair, or the global median for unseen pairs."""

    medians: DataFrame

    @classmethod
    def fit(cls, train: DataFrame) -> "PairMedianBaseline":
        return cls(
            compute_exact_medians(
                roll_up(value_counts(train, ZONE_PAIR, TARGET), BASELINE_LEVELS)
            )
        )

    def _pairs(self) -> DataFrame:
        return self.medians.filter(col("level") == "pair").select(
            *ZONE_PAIR,
            col("n").alias("train_trips"),
            col("median").alias("pair_median"),
        )

    def _global_median(self) -> Column:
        return self.medians.filter(col("level") == "global").select("median").scalar()

    def table(self) -> DataFrame:
        """Return one row per zone pair seen in training, with its median and the global median."""
        return self._pairs().withColumn("global_median", self._global_median())

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``naive_pred`` and a ``pair_seen`` flag that is false when the global median was used."""
        return trips.join(
            broadcast_if_small(self._pairs()), list(ZONE_PAIR), "left"
        ).select(
            *trips.columns,
            col("pair_median").isNotNull().alias("pair_seen"),
            coalesce("pair_median", self._global_median()).alias("naive_pred"),
        )

    def evaluate(self, test: DataFrame) -> DataFrame:
        """Return one row with the fare metrics and the percentage of test rows with an unseen zone pair."""
        return self.predict(test).agg(
            count("*").alias("test_rows"),
            (avg((~col("pair_seen")).cast("int")) * 100).alias("unseen_pair_pct"),
            *metric_columns(prediction="naive_pred"),
        )
