"""Route statistics and the fare quotes based on them."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.concurrency import run_concurrently
from flagfall.jobs import serving, statistics
from flagfall.models import selection
from flagfall.operators import deliveries, places, quoting, routes
from flagfall.operators.paid_fares import compare_with_paid
from flagfall.operators.quoting import Quoter
from flagfall.operators.requests import filter_valid_requests, validate
from flagfall.operators.routes import RouteStatistics
from flagfall.operators.training_data import FARE_INPUTS, build_design_matrix
from flagfall.plans.common import (
    END_OF_HISTORY,
    load_fare_split,
    load_model_runs,
    load_clean_trips,
    load_zones,
)
from flagfall.schemas import ZONE_PAIR
from flagfall.sources.bundle import load_bundle
from flagfall.sources.inputs import read_input
from flagfall.sources.warehouse import Warehouse


def load_quoter(spark: SparkSession, data_dir: str) -> Quoter:
    champion = selection.champion(load_model_runs(spark, data_dir))
    return Quoter.from_history(
        champion, load_clean_trips(spark, data_dir), load_zones(spark, data_dir)
    )


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_requests(
        validate(read_input(spark, data_dir, "quote_requests"))
    )


def zone_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median distance, tolls and fare per directed zone pair, flagging pairs with enough trips."""
    trips = load_clean_trips(spark, data_dir, by_month=True)
    zones = load_zones(spark, data_dir)
    return statistics.publish_route_statistics(
        Warehouse.temporary(spark), trips, zones
    ).zone_pair_stats


def borough_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median distance and tolls per directed borough pair, the fallback for low-volume routes."""
    return routes.borough_pair_stats(
        load_clean_trips(spark, data_dir), load_zones(spark, data_dir)
    )


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the citywide median distance and tolls, used as the final fallback."""
    return routes.global_stats(load_clean_trips(spark, data_dir))


def estimate_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated distance used in quotes, and its source, for every possible route."""
    zones = load_zones(spark, data_dir)
    route_stats = RouteStatistics.of_distances(load_clean_trips(spark, data_dir), zones)
    return route_stats.estimate_distance(routes.generate_zone_pairs(spark), zones)


def export_serving_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a serving bundle, reload it and return each zone's flags and route coverage."""
    warehouse = Warehouse.temporary(spark)
    zones = load_zones(spark, data_dir)
    route_stats = statistics.publish_route_statistics(
        warehouse, load_clean_trips(spark, data_dir, by_month=True), zones
    )
    bundle_dir = serving.export_bundle(
        warehouse, route_stats, zones, load_model_runs(spark, data_dir)
    )
    return load_bundle(spark, bundle_dir).zone_coverage()


def validate_quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote request with its parsed fields or its first validation error."""
    return validate(read_input(spark, data_dir, "quote_requests")).drop("received_at")


def quote_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the fare model's 17 features from the four fields of each valid request."""
    quoter = Quoter.from_history(
        None, load_clean_trips(spark, data_dir), load_zones(spark, data_dir)
    )
    design_matrix = build_design_matrix(
        quoter.features(_load_valid_requests(spark, data_dir))
    )
    return design_matrix.select("request_id", *FARE_INPUTS, "distance_source")


def fare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fare quote or an error for each logged request."""
    output_path = Warehouse.temporary(spark).path("responses")
    return serving.quote_requests(
        read_input(spark, data_dir, "quote_requests"),
        load_quoter(spark, data_dir),
        output_path,
    )


def quote_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested routes whose quotes use a fallback distance."""
    zones = load_zones(spark, data_dir)
    route_stats = RouteStatistics.of_distances(load_clean_trips(spark, data_dir), zones)
    return quoting.find_coverage_gaps(
        _load_valid_requests(spark, data_dir), route_stats, zones
    )


def resolve_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching zones for each place name in user questions."""
    return places.resolve_places(
        read_input(spark, data_dir, "place_questions"), load_zones(spark, data_dir)
    )


def suggest_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely zones for unmatched place names."""
    return places.suggest_corrections(
        read_input(spark, data_dir, "place_questions"), load_zones(spark, data_dir)
    )


def quote_by_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fare quote or an error for each question, based on its pickup and dropoff place names."""
    questions = read_input(spark, data_dir, "place_questions")
    quoter, requests = run_concurrently(
        spark,
        lambda: load_quoter(spark, data_dir),
        lambda: places.convert_questions_to_requests(
            questions, load_zones(spark, data_dir), load_clean_trips(spark, data_dir)
        ),
    )
    return quoter.quote(requests).select(
        "question_id", *ZONE_PAIR, "error_code", "estimated_fare_total"
    )


def challenger_quote_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quotes for logged requests would change if the highest model version became the champion."""
    challenger = selection.challenger(load_model_runs(spark, data_dir))
    return quoting.compute_price_impact(
        _load_valid_requests(spark, data_dir), load_quoter(spark, data_dir), challenger
    )


def quotes_vs_paid_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged request's quote with fares paid on its route at similar times, including redeliveries.

    Quotes use the originally delivered trips, matching the data available when they were served.
    """
    quotes = load_quoter(spark, data_dir).quote(
        validate(read_input(spark, data_dir, "quote_requests"))
    )
    redelivered_trips = read_input(spark, data_dir, "redelivered_trips")
    return compare_with_paid(
        quotes,
        deliveries.with_latest_deliveries(
            load_clean_trips(spark, data_dir, by_month=True), redelivered_trips
        ),
    )


def quote_backtest(
    spark: SparkSession, data_dir: str, before: str | None = END_OF_HISTORY
) -> DataFrame:
    """Measure the loss in quote accuracy from using estimated distances on the held-out trips."""
    champion = selection.champion(load_model_runs(spark, data_dir))
    return quoting.backtest(
        load_fare_split(spark, data_dir, before), champion, load_zones(spark, data_dir)
    )
