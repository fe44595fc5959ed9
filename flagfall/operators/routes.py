"""Route statistics for trips between two zones.

Quotes are requested before the trip, when its distance is unknown. It is estimated from the zone pair's
statistics if the pair has enough trips, falling back to borough-pair and then global statistics.
All medians are exact lower medians, so each is an observed value.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from flagfall.operators.cleaning import with_target
from flagfall.operators.medians import compute_exact_medians, roll_up, value_counts
from flagfall.operators.relational import broadcast_if_small
from flagfall.operators.zones import with_boroughs
from flagfall.schemas import BOROUGH_PAIR, DROPOFF_ZONE, PICKUP_ZONE, TARGET, ZONE_PAIR

# Minimum sample size per zone pair. With fewer trips, the median is too noisy to use.
MIN_RELIABLE_TRIPS = 10

# Higher IDs are placeholders, not real zones.
MAX_ZONE_ID = 263

DISTANCE = "trip_distance"
TOLLS = "tolls_amount"
MEASURES = (DISTANCE, TOLLS, TARGET)
MEASURE_SOURCE_COLUMNS = (DISTANCE, TOLLS, "total_amount", "tip_amount")
AGGREGATION_LEVELS = {
    "pair": ZONE_PAIR,
    "borough": (*BOROUGH_PAIR, "zones_listed"),
    "global": (),
}


def _count_measure_values(
    trips: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute ``value_counts`` for several columns in one pass. ``measure`` is the column's index in ``MEASURES``."""
    stack_args = ", ".join(f"{MEASURES.index(name)}, {name}" for name in measures)
    unpivoted = trips.selectExpr(
        *keys, f"stack({len(measures)}, {stack_args}) AS (measure, value)"
    )
    return value_counts(unpivoted, [*keys, "measure"], "value")


def count_route_values(trips: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count occurrences of each distance, toll and fare, grouped by zone pair and any additional ``keys``."""
    return _count_measure_values(with_target(trips), [*keys, *ZONE_PAIR], MEASURES)


def _of(measure: str, column: str = "lower_median") -> Column:
    """Return an aggregate that selects ``column`` for one measure, to pivot ``compute_exact_medians`` output."""
    return expr(f"max(IF(measure = {MEASURES.index(measure)}, {column}, NULL))")


def _build_route_stats(medians: DataFrame, keys: Sequence[str]) -> DataFrame:
    return medians.groupBy(*keys).agg(
        F.round(_of(DISTANCE), 2).alias("median_trip_distance"),
        _of(TOLLS).alias("median_tolls"),
        _of(TARGET).alias("median_fare_total"),
        _of(DISTANCE, "n").alias("trip_count"),
    )


def _build_zone_pair_stats(medians: DataFrame) -> DataFrame:
    return _build_route_stats(medians, ZONE_PAIR).withColumn(
        "reliable", col("trip_count") >= MIN_RELIABLE_TRIPS
    )


def _build_borough_pair_stats(medians: DataFrame) -> DataFrame:
    return _build_route_stats(medians, BOROUGH_PAIR).drop("median_fare_total")


def _build_global_stats(medians: DataFrame) -> DataFrame:
    return medians.agg(
        _of(DISTANCE).alias("global_median_distance"),
        _of(TOLLS).alias("global_median_tolls"),
        coalesce(_of(DISTANCE, "n"), lit(0)).alias("trip_count"),
    )


def borough_pair_stats(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute median distance and tolls per directed borough pair, for trips with both zones in the lookup."""
    matched_trips = with_boroughs(trips, zones).filter("zones_listed")
    return _build_borough_pair_stats(
        compute_exact_medians(
            _count_measure_values(matched_trips, BOROUGH_PAIR, [DISTANCE, TOLLS])
        )
    )


def global_stats(trips: DataFrame) -> DataFrame:
    """Return a single row with the median distance and tolls across all trips."""
    return _build_global_stats(
        compute_exact_medians(_count_measure_values(trips, [], [DISTANCE, TOLLS]))
    )


@dataclass(frozen=True)
class RouteStatistics:
    """Route statistics at three aggregation levels: directed zone pair, directed borough pair and global."""

    zone_pair_stats: DataFrame
    borough_pair_stats: DataFrame
    global_stats: DataFrame

    @classmethod
    def of(cls, trips: DataFrame, zones: DataFrame) -> "RouteStatistics":
        """Build all three tables in one pass over the trips by rolling up the zone-pair counts."""
        return cls.from_counts(count_route_values(trips), zones)

    @classmethod
    def of_distances(cls, trips: DataFrame, zones: DataFrame) -> "RouteStatistics":
        """Build only the statistics that ``estimate_distance`` needs. Toll and fare medians are null."""
        return cls.from_counts(
            _count_measure_values(trips, ZONE_PAIR, [DISTANCE]), zones
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, zones: DataFrame) -> "RouteStatistics":
        """Build the statistics from ``count_route_values`` output, summing over any additional keys."""
        level_counts = roll_up(
            with_boroughs(counts, zones), AGGREGATION_LEVELS, within=["measure"]
        )
        medians = compute_exact_medians(
            level_counts.filter(
                f"level = 'pair' OR measure <> {MEASURES.index(TARGET)}"
            )
        )
        return cls(
            _build_zone_pair_stats(medians.filter("level = 'pair'")),
            _build_borough_pair_stats(
                medians.filter("level = 'borough' AND zones_listed")
            ),
            _build_global_stats(medians.filter("level = 'global'")),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the three DataFrames keyed by table name."""
        return dict(vars(self))

    def stacked(self) -> DataFrame:
        """Union the three tables with a ``level`` column, filling missing columns with nulls."""
        global_df = self.global_stats.toDF(
            "median_trip_distance", "median_tolls", "trip_count"
        )
        levels = zip(
            AGGREGATION_LEVELS,
            (self.zone_pair_stats, self.borough_pair_stats, global_df),
            strict=True,
        )
        level_dfs = [
            rows.select(lit(level).alias("level"), "*") for level, rows in levels
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), level_dfs
        )

    def estimate_distance(self, rows: DataFrame, zones: DataFrame) -> DataFrame:
        """Add ``pair_trips``, ``distance_source`` and ``estimated_distance`` to rows with a zone pair."""
        pair_distances = self.zone_pair_stats.selectExpr(
            *ZONE_PAIR,
            "trip_count AS pair_trips",
            "IF(reliable, median_trip_distance, NULL) AS by_pair",
        )
        borough_distances = self.borough_pair_stats.selectExpr(
            *BOROUGH_PAIR, "median_trip_distance AS by_borough"
        )
        global_distance = lit(self.global_stats.first().global_median_distance).cast(
            "double"
        )
        source_sql = "CASE WHEN by_pair IS NOT NULL THEN 'pair' WHEN by_borough IS NULL THEN 'global' ELSE 'borough' END"
        return (
            with_boroughs(rows, zones)
            .join(broadcast_if_small(pair_distances), list(ZONE_PAIR), "left")
            .join(broadcast_if_small(borough_distances), list(BOROUGH_PAIR), "left")
            .select(
                *rows.columns,
                coalesce("pair_trips", lit(0)).alias("pair_trips"),
                expr(source_sql).alias("distance_source"),
                coalesce("by_pair", "by_borough", global_distance).alias(
                    "estimated_distance"
                ),
            )
        )


def generate_zone_pairs(spark: SparkSession) -> DataFrame:
    """Generate every zone pair that can be quoted, including same-zone pairs."""
    origins = spark.range(1, MAX_ZONE_ID + 1).withColumnRenamed("id", PICKUP_ZONE)
    return origins.selectExpr(
        "*", f"explode(sequence(1L, {MAX_ZONE_ID}L)) AS {DROPOFF_ZONE}"
    )


def diff_zone_pair_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the zone pairs added, removed or changed between two snapshots of ``zone_pair_stats``."""
    select_exprs = (
        *ZONE_PAIR,
        "trip_count AS trips",
        "median_trip_distance AS distance",
        "reliable",
    )
    return (
        before.selectExpr(*select_exprs)
        .alias("old")
        .join(after.selectExpr(*select_exprs).alias("new"), list(ZONE_PAIR), "full")
        .filter("NOT (old.trips <=> new.trips AND old.distance <=> new.distance)")
        .selectExpr(
            *ZONE_PAIR,
            "IF(old.trips IS NULL, 'added', IF(new.trips IS NULL, 'removed', 'changed')) AS change",
            "coalesce(old.trips, 0) AS trips_before",
            "coalesce(new.trips, 0) AS trips_after",
            "old.distance AS distance_before",
            "new.distance AS distance_after",
            "coalesce(old.reliable, false) AS reliable_before",
            "coalesce(new.reliable, false) AS reliable_after",
        )
    )
