"""Reader for the published zone lookup, a UTF-8 CSV file with a header row."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.schemas import ZONE_LOOKUP_SCHEMA

# RFC 4180: quotes are escaped by doubling, quoted values may span lines, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ID, borough, name and service zone by position. Empty values become null; malformed rows raise an error."""
    return (
        spark.read.schema(ZONE_LOOKUP_SCHEMA)
        .options(**CSV_OPTIONS, mode="FAILFAST")
        .csv(path)
        .replace("", None)
    )
