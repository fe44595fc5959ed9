"""The serving bundle: a folder of all the artifacts needed to serve quotes without the warehouse."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from flagfall.concurrency import run_concurrently
from flagfall.errors import JobError
from flagfall.models.ensemble import SavedModel
from flagfall.operators.quoting import Quoter
from flagfall.operators.routes import RouteStatistics
from flagfall.schemas import MODEL_RUNS_SCHEMA
from flagfall.sources import files
from flagfall.sources.scratch import create_small_df

# File format and schema of each artifact.
BUNDLE_ARTIFACTS = {
    "model": ("parquet", MODEL_RUNS_SCHEMA),
    "zone_flags": (
        "json",
        "locationid bigint, borough string, is_manhattan boolean, is_airport boolean",
    ),
    "zone_pair_stats": (
        "parquet",
        "pulocationid bigint, dolocationid bigint, median_trip_distance double, median_tolls double, "
        "median_fare_total double, trip_count bigint, reliable boolean",
    ),
    "borough_pair_stats": (
        "parquet",
        "puborough string, doborough string, median_trip_distance double, median_tolls double, trip_count bigint",
    ),
    "global_stats": (
        "parquet",
        "global_median_distance double, global_median_tolls double, trip_count bigint",
    ),
}

# If this artifact is missing, quotes for low-volume routes fall back directly to the global median distance.
OPTIONAL_ARTIFACT = "borough_pair_stats"


def bundle_name(model: SavedModel) -> str:
    """Return the folder name for a model's bundle, URL-encoding the version to keep it one path segment."""
    return (
        f"run-{model.run_id}"
        if model.version is None
        else f"v{quote(model.version, safe='')}"
    )


def write_bundle(
    folder: str,
    model_run_df: DataFrame,
    zone_flags_df: DataFrame,
    statistics: RouteStatistics,
) -> None:
    """Write a model registry row, the ``zone_flags`` and the three statistics tables."""
    artifacts = {
        "model": model_run_df,
        "zone_flags": zone_flags_df,
        **statistics.tables(),
    }

    def write_artifact(name: str) -> None:
        file_format, _ = BUNDLE_ARTIFACTS[name]
        files.overwrite_with_success_marker(artifacts[name]).save(
            f"{folder}/{name}", file_format
        )

    run_concurrently(
        model_run_df.sparkSession,
        *[partial(write_artifact, name) for name in artifacts],
    )


def load_bundle(spark: SparkSession, folder: str) -> Quoter:
    def read_artifact(name: str) -> DataFrame:
        file_format, schema = BUNDLE_ARTIFACTS[name]
        if files.is_committed(spark, f"{folder}/{name}"):
            return spark.read.load(f"{folder}/{name}", file_format, schema)
        if name == OPTIONAL_ARTIFACT:
            return create_small_df(spark, [], schema)
        raise JobError(f"The bundle {folder} lacks its {name}.")

    statistics = RouteStatistics(
        read_artifact("zone_pair_stats"),
        read_artifact("borough_pair_stats"),
        read_artifact("global_stats"),
    )
    return Quoter(
        SavedModel.first_of(read_artifact("model")),
        read_artifact("zone_flags"),
        statistics,
    )
