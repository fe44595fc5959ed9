"""Exact medians for groups of any size.

Spark's ``median`` collects all of a group's values in one task. This module first counts rows by group
and value, which allows partial aggregation before the shuffle and spreads a skewed group across tasks.
The median is then derived from the cumulative counts. Fares and distances repeat so often that even
the largest group has few distinct values; high-cardinality groups are compressed first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from flagfall.operators.relational import broadcast_if_small
from flagfall.sources.scratch import cached, materialize, materialize_lookup

# Maximum number of distinct values per group that a single task should sort.
MAX_VALUES_PER_TASK = 100_000

# Bands per unit of log(1 + |value|) in successive compression passes. Each pass splits the remaining
# bands into up to 4096 sub-bands; the final pass reaches the limit of double precision.
BAND_RESOLUTIONS = (2.0**6, 2.0**18, 2.0**30, 2.0**42, 2.0**52)


def value_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` per group. The counts are additive."""
    return (
        rows.filter(col(value).isNotNull())
        .groupBy(*keys, col(value).alias("value"))
        .agg(count("*").alias("n"))
    )


def roll_up(
    counts: DataFrame, levels: dict[str, Sequence[str]], within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``value_counts`` over several grouping sets, each identified by its name in ``level``.

    ``within`` lists the keys shared by all levels. Keys outside a level's grouping set are null.
    """
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))
    grouping_sets = [
        struct(
            lit(name).alias("level"),
            *[when(lit(key in level), col(key)).alias(key) for key in keys],
        )
        for name, level in levels.items()
    ]
    return (
        counts.select(*within, inline(array(*grouping_sets)), "value", "n")
        .groupBy(*keys, *within, "level", "value")
        .agg(F.sum("n").alias("n"))
    )


def compute_exact_medians(
    counts: DataFrame, max_values_per_task: int = MAX_VALUES_PER_TASK
) -> DataFrame:
    """Compute medians from ``value_counts`` and return a materialized table with one row per group.

    ``n`` is the group size and ``lower_median`` is the value at position ceil(n / 2). ``median`` averages
    the two middle values when ``n`` is even. All input columns except ``value`` and ``n`` are grouping
    keys, and null keys form their own group.
    """
    keys = [name for name in counts.columns if name not in ("value", "n")]
    with cached(counts):
        for resolution in BAND_RESOLUTIONS:
            if (
                counts.groupBy(*keys)
                .count()
                .filter(col("count") > max_values_per_task)
                .isEmpty()
            ):
                break
            counts = materialize(_compress_counts(counts, keys, resolution))
        median_bounds = _middle(counts, keys, low="value", high="value")
        return materialize_lookup(
            median_bounds.selectExpr(
                *keys, "n", "low AS lower_median", "(low + high) / 2 AS median"
            )
        )


def _middle(counts: DataFrame, keys: Sequence[str], low: str, high: str) -> DataFrame:
    """Return each group's ``low`` at the lower median position and ``high`` at the upper median position."""
    window = Window.partitionBy(*keys).orderBy(low)
    cumulative_counts = counts.withColumns(
        {
            "twice_seen": 2
            * F.sum("n").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "size": F.sum("n").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.min(when(col("twice_seen") >= col("size"), col(low))).alias("low"),
        F.min(when(col("twice_seen") > col("size"), col(high))).alias("high"),
    )


def _band_index(value: Column, resolution: float) -> Column:
    """Return a log-scale band index that is monotonically non-decreasing in ``value``."""
    return floor(signum(value) * log1p(F.abs(value)) * resolution)


def _compress_counts(
    counts: DataFrame, keys: Sequence[str], resolution: float
) -> DataFrame:
    """Reduce the number of distinct values while preserving each group's median.

    Band totals identify the bands that contain the median positions. Values outside those bands are
    clamped to their bounds, so no value crosses the median.
    """
    bands = counts.groupBy(*keys, _band_index(col("value"), resolution)).agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.sum("n").alias("n"),
    )
    bounds = materialize_lookup(
        _middle(bands, keys, low="least", high="greatest").drop("n")
    )
    join_condition = [counts[key].eqNullSafe(bounds[key]) for key in keys]
    return (
        counts.join(broadcast_if_small(bounds), join_condition)
        .groupBy(
            *[counts[key] for key in keys],
            least(greatest("value", "low"), col("high")).alias("value"),
        )
        .agg(F.sum("n").alias("n"))
    )
