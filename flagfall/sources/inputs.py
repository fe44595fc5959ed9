"""Read input tables from a folder where each is stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from flagfall import schemas

INPUT_SCHEMAS = {
    "raw_trips": schemas.RAW_TRIPS_SCHEMA,
    "redelivered_trips": schemas.REDELIVERED_TRIPS_SCHEMA,
    "zone_lookup": schemas.ZONE_LOOKUP_SCHEMA,
    "lake_files": schemas.LAKE_FILES_SCHEMA,
    "arrival_events": schemas.ARRIVAL_EVENTS_SCHEMA,
    "quote_requests": schemas.QUOTE_REQUESTS_SCHEMA,
    "place_questions": schemas.PLACE_QUESTIONS_SCHEMA,
    "model_runs": schemas.MODEL_RUNS_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
