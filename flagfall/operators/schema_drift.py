"""Detect schema drift across landed files, using a file listing with footer metadata."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    expr,
    inline,
    lower,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
)

from flagfall.functions.keys import LANDING_AREAS
from flagfall.operators.inventory import filter_to_month_folders
from flagfall.sources.scratch import materialize

# Known, harmless column gaps: this fee was introduced in January 2025.
DOCUMENTED_GAPS = {"cbd_congestion_fee": ("2024-12",)}


def _count_files_by_month_and_schema(listing: DataFrame) -> DataFrame:
    """Count readable ``files`` per month folder and schema. Most files in a month have the same schema."""
    readable_files = filter_to_month_folders(listing).filter(
        col("footer_columns").isNotNull()
    )
    return readable_files.groupBy("area", "year_month", "footer_columns").agg(
        count("*").alias("files")
    )


def build_presence_matrix(listing: DataFrame, area: str | None = None) -> DataFrame:
    """Build a matrix per area of every month with readable files against every column found in that area.

    ``present`` is true if any of the month's files has the column, and ``complete`` if all do.
    ``data_type`` lists the column's types in those files. Column names are case-sensitive.
    """
    if area is not None:
        listing = listing.filter(col("object_key").startswith(f"{area}/"))
    schema_counts = materialize(_count_files_by_month_and_schema(listing))
    monthly_counts = schema_counts.groupBy("area", "year_month").agg(
        F.sum("files").alias("file_count")
    )
    column_stats = (
        schema_counts.selectExpr("*", "posexplode(footer_columns) AS (position, field)")
        .filter("field.column_name IS NOT NULL")
        .withColumn(
            "is_first",
            expr(
                "array_position(footer_columns.column_name, field.column_name) = position + 1"
            ),
        )
        .groupBy("area", "year_month", "field.column_name")
        .agg(
            expr("sum(IF(is_first, files, 0)) AS files"),
            array_join(sort_array(collect_set("field.data_type")), ",").alias("types"),
        )
    )
    # Collect each column's stats into a map keyed by month, then explode over all months in the area.
    column_maps = column_stats.groupBy("area", "column_name").agg(
        map_from_entries(
            collect_list(struct("year_month", struct("files", "types")))
        ).alias("by_month")
    )
    area_months = monthly_counts.groupBy("area").agg(
        collect_list(struct("year_month", "file_count")).alias("months")
    )
    return (
        column_maps.join(area_months, "area")
        .select("*", inline("months"))
        .withColumn("cell", try_element_at("by_month", "year_month"))
        .selectExpr(
            "area",
            "year_month",
            "column_name",
            "file_count",
            "coalesce(cell.files, 0) AS files_with_column",
            "cell IS NOT NULL AS present",
            "cell.files <=> file_count AS complete",
            "cell.types AS data_type",
        )
    )


def find_column_gaps(
    matrix: DataFrame, documented_gaps: Mapping[str, Collection[str]] = DOCUMENTED_GAPS
) -> DataFrame:
    """Find columns that are missing from some months in one area's ``build_presence_matrix`` output.

    A gap is ``documented`` only if its months exactly match the documented ones. A gap that has grown
    or shifted needs another review.
    """
    documented_keys = [
        f"{','.join(sorted(set(months)))} {name}"
        for name, months in documented_gaps.items()
    ]
    return (
        matrix.filter(~col("present"))
        .groupBy("column_name")
        .agg(
            array_join(sort_array(collect_list("year_month")), ",").alias(
                "missing_months"
            ),
            count("*").cast("int").alias("missing_count"),
        )
        .withColumn(
            "documented",
            concat_ws(" ", "missing_months", "column_name").isin(documented_keys),
        )
    )


def detect_type_drift(
    listing: DataFrame, areas: Collection[str] = LANDING_AREAS
) -> DataFrame:
    """List the variants of columns with inconsistent casing or types, with file counts and month ranges."""
    variants = (
        _count_files_by_month_and_schema(listing)
        .filter(col("area").isin(*areas))
        .select("year_month", "files", inline(array_distinct("footer_columns")))
        .dropna()
        .groupBy(
            "column_name", "data_type", lower("column_name").alias("canonical_name")
        )
        .agg(
            F.sum("files").alias("file_count"),
            F.min("year_month").alias("first_month"),
            F.max("year_month").alias("last_month"),
        )
    )
    variant_count = count("*").over(Window.partitionBy("canonical_name")).cast("int")
    return variants.withColumn("variant_count", variant_count).filter(
        col("variant_count") > 1
    )
