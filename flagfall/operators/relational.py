"""DataFrame utilities: size-aware broadcasts, single evaluation of columns, repartitioning and top-N queries."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

# The limit is measured in compressed bytes on disk, so it is set well below executor memory.
BROADCAST_LIMIT_SETTING = "spark.flagfall.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024

# Target rows per task for high-cardinality aggregations, where task memory grows with the row count.
ROWS_PER_TASK = 500_000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's estimated size is within the broadcast limit.

    The estimate is based on input file sizes, so a computed lookup should be materialized first. Above
    the limit the join shuffles, and adaptive query execution splits skewed partitions.
    """
    limit_bytes = int(
        lookup.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    size_bytes = int(
        str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return broadcast(lookup) if size_bytes <= limit_bytes else lookup


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumns``, the optimizer would inline an expression into every downstream filter and join
    condition that uses it. A single-row generator acts as an optimization barrier and prevents this.
    """
    return rows.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that respects ``ROWS_PER_TASK`` and fills all task slots, or 1 if the rows fit in one task."""
    return (
        max(math.ceil(row_count / ROWS_PER_TASK), get_task_slots(spark))
        if row_count > ROWS_PER_TASK
        else 1
    )


def repartition_balanced(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to about ``ROWS_PER_TASK`` rows per partition and add the partition ID as ``share``.

    Rows with equal ``keys`` are co-located, except for hot keys too large for one task, which are spread
    by a hash of all columns. Any grouping that includes ``share`` needs no further shuffle.
    """
    key_hash = xxhash64(*keys)
    key_counts = rows.groupBy(key_hash.alias("digest")).count()
    hot_hash_expr = when(col("count") > ROWS_PER_TASK, col("digest"))
    total_rows, hot_hashes = key_counts.agg(
        F.sum("count"), collect_list(hot_hash_expr)
    ).first()
    num_partitions = estimate_task_count(rows.sparkSession, total_rows or 0)
    partition_id = pmod(
        when(key_hash.isin(hot_hashes), xxhash64(*rows.columns)).otherwise(key_hash),
        lit(num_partitions),
    )
    return rows.withColumn("share", partition_id.cast("int")).repartitionById(
        num_partitions, "share"
    )


def top(rows: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, with a 1-based row number in ``position``.

    Each task keeps only its local top rows, so the window processes at most ``limit`` rows.
    """
    return (
        rows.orderBy(*order_by)
        .limit(limit)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    rows: DataFrame, group_keys: Sequence[str], limit: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``limit`` rows per group. Spark applies the limit both before and after the shuffle."""
    position = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= limit)
