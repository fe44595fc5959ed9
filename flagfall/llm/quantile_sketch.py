"""Mergeable quantile sketches of non-negative values, stored as DataFrame rows.

A sketch counts values in buckets whose bounds grow geometrically (DDSketch: Masson, Rim and Lee,
2019), so every quantile has a bounded relative error. Sketches are merged by summing bucket counts, so
tasks can aggregate map-side before the shuffle, the result is independent of row order, and sketches
of separate sources or earlier crawls merge into the sketch of their union.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log, when

# Smaller values are treated as zero, which limits a sketch to a few thousand buckets.
SMALLEST_VALUE = 1e-9
_ZERO_BUCKET = -(1 << 30)


@dataclass(frozen=True)
class QuantileSketches:
    """One quantile sketch per group of ``keys``. ``buckets`` holds the key columns, ``bucket`` and ``weight``."""

    buckets: DataFrame
    keys: Sequence[str]
    relative_error: float

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        value: str,
        relative_error: float = 0.005,
    ) -> "QuantileSketches":
        """Build sketches from the non-null values of a column. Null keys form their own group."""
        log_index = ceil(log(value) / math.log(_bucket_growth_factor(relative_error)))
        bucket = (
            when(col(value) >= SMALLEST_VALUE, log_index)
            .otherwise(_ZERO_BUCKET)
            .alias("bucket")
        )
        buckets = (
            rows.filter(col(value).isNotNull())
            .groupBy(*keys, bucket)
            .agg(count("*").alias("weight"))
        )
        return cls(buckets, keys, relative_error)

    def merge(
        self, keys: Sequence[str], *others: "QuantileSketches"
    ) -> "QuantileSketches":
        """Merge these sketches and any ``others`` into one sketch per group of ``keys``."""
        buckets = self.buckets
        for other in others:
            if other.relative_error != self.relative_error:
                raise ValueError(
                    "Sketches with different relative errors have different buckets."
                )
            buckets = buckets.unionByName(other.buckets)
        merged = buckets.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))
        return QuantileSketches(merged, keys, self.relative_error)

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return each group's count n as ``weight`` and, for each named probability p, the value at rank ceil(p * n)."""
        sketch_window = Window.partitionBy(*self.keys)
        growth_factor = _bucket_growth_factor(self.relative_error)
        ranked = self.buckets.withColumns(
            {
                "rank": F.sum("weight").over(sketch_window.orderBy("bucket")),
                "total": F.sum("weight").over(sketch_window),
                "middle": 2 * F.pow(lit(growth_factor), "bucket") / (growth_factor + 1),
            }
        )
        rank_conditions = {
            name: col("rank") >= probability * col("total")
            for name, probability in probabilities.items()
        }
        quantile_cols = [
            F.min(when(condition, col("middle"))).alias(name)
            for name, condition in rank_conditions.items()
        ]
        return ranked.groupBy(*self.keys).agg(
            F.sum("weight").alias("weight"), *quantile_cols
        )


def _bucket_growth_factor(relative_error: float) -> float:
    return (1 + relative_error) / (1 - relative_error)
