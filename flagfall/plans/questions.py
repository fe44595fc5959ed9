"""Ad hoc user SQL queries against all public tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall.concurrency import run_concurrently
from flagfall.jobs import adhoc, forecasting, statistics
from flagfall.plans.common import END_OF_HISTORY, load_features, load_zones
from flagfall.plans.demand import load_demand_history, load_saved_predictor
from flagfall.sources.warehouse import FEATURE_TABLE, ZONE_TABLE, Warehouse

PUBLIC_TABLES = (
    FEATURE_TABLE,
    ZONE_TABLE,
    "zone_pair_stats",
    forecasting.FORECAST_TABLE,
)

# A rejected statement, a failing query, the first morning's forecast, and the routes with the most detours.
EXAMPLE_STATEMENTS = (
    "DROP TABLE demand_forecast",
    "SELECT no_such_column FROM zone_pair_stats",
    "SELECT f.pulocationid, z.zone_name, CAST(floor(f.forecast_trips*1000) AS BIGINT) AS millitrips "
    "FROM demand_forecast f LEFT JOIN zone_lookup z ON f.pulocationid = z.locationid "
    "WHERE f.ts = (SELECT min(ts) FROM demand_forecast WHERE hour(ts) = 8) ORDER BY 3 DESC, 1",
    "SELECT pulocationid, dolocationid, trip_count, count(*) AS detours "
    "FROM trip_features JOIN zone_pair_stats USING (pulocationid, dolocationid) "
    "WHERE reliable AND trip_distance > 2*median_trip_distance GROUP BY 1, 2, 3 ORDER BY 4 DESC, 1, 2",
)


def adhoc_forecast_and_routes(
    spark: SparkSession, data_dir: str, statements: Sequence[str] = EXAMPLE_STATEMENTS
) -> DataFrame:
    """Publish the ``PUBLIC_TABLES`` and query the stored tables; only SELECT statements are executed."""
    warehouse = Warehouse.temporary(spark)
    features = load_features(spark, data_dir, by_month=True)
    zones = load_zones(spark, data_dir)
    predict = load_saved_predictor(spark, data_dir)
    run_concurrently(
        spark,
        lambda: statistics.publish_route_statistics(warehouse, features, zones),
        lambda: forecasting.publish_forecast(
            warehouse, load_demand_history(spark, data_dir, END_OF_HISTORY), predict
        ),
        lambda: warehouse.features.replace_all(features),
        lambda: warehouse.publish(ZONE_TABLE, zones),
    )
    return adhoc.run_queries(
        spark, statements, {name: warehouse.table(name) for name in PUBLIC_TABLES}
    )
