"""The landing zone bucket for monthly trip files.

A delivery is either one Parquet file or, when it is large, a folder of ``part-*`` files under the
file's name. In both cases, its path relative to the bucket is the ``source_key`` of its rows.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    instr,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from flagfall.functions import keys
from flagfall.functions.numbers import (
    FLOATING_TYPES,
    INTEGER_TYPES,
    lossless_cast_sql,
    quote_identifier,
)
from flagfall.operators.cleaning import with_source_month
from flagfall.schemas import TRIP_FILE_TYPES, Month
from flagfall.sources import files, footers

# Pass instead of an area name to select all areas.
BUCKET_ROOT_PREFIX = ""

# These columns may be missing from files and are omitted from the table until a file includes them. The jobs
# depend on the other trip columns, so those are filled with nulls when missing.
OPTIONAL_COLUMNS = (
    "vendorid",
    "store_and_fwd_flag",
    "payment_type",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# Unknown columns are preserved, with integer types widened to bigint and floating-point types to double.
WIDEST_TYPES = {
    **dict.fromkeys(INTEGER_TYPES, "bigint"),
    **dict.fromkeys(FLOATING_TYPES, "double"),
}

# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

MONTH_FOLDER_GLOB = f"year={'[0-9]' * 4}/month={'[0-9]' * 2}"


class LandedFileGroup(NamedTuple):
    """Footer summary for the files in one location that share a month and a schema."""

    month: Month
    layout: int
    """Hash of the schema."""
    row_count: int | None
    error: str | None
    paths: list[str]
    """The location itself, or individual file paths if it also contains files outside this group."""


@dataclass(frozen=True)
class Landing:
    spark: SparkSession
    root: str

    def month_folders(self, area: str) -> list[Month]:
        """Return the months that have a partition folder in an area, oldest first, including empty folders."""
        folders = files.glob_paths(self.spark, f"{self.root}/{area}", MONTH_FOLDER_GLOB)
        return [
            Month(*(segment.split("=")[1] for segment in folder.split("/")))
            for folder in folders
        ]

    def month_locations(self, area: str, months: Iterable[Month]) -> dict[str, Month]:
        """Return a mapping from partition prefix to month for the given area and months."""
        return {
            f"{area}/year={month.year}/month={month.month}": month for month in months
        }

    def listing(self, area: str = BUCKET_ROOT_PREFIX) -> DataFrame:
        """List the Parquet files in the month partitions of one or all areas, using the ``lake_files`` schema."""
        folders = files.glob_paths(
            self.spark, self.root, f"{files.literal(area) or '*'}/{MONTH_FOLDER_GLOB}"
        )
        footers_df = footers.read_footers(
            self.spark, [f"{self.root}/{folder}" for folder in folders]
        )
        object_key = self._key(col("uri")).alias("object_key")
        return footers_df.select(
            object_key, "size_bytes", "modified_at", "footer_columns"
        )

    def deliveries(self, area: str = BUCKET_ROOT_PREFIX) -> DataFrame:
        """Return the ``source_key`` of every Parquet file."""
        return footers.parquet_uris(self.spark, [f"{self.root}/{area}"]).select(
            self._key_of_listed_file()
        )

    def summarize(self, locations: Mapping[str, Month]) -> list[LandedFileGroup]:
        """Summarize the files at the given file or folder keys, excluding those with a different source month.

        Only these locations are listed. Individual file paths are returned only if a location mixes schemas or months.
        """
        month_by_path = {
            f"{self.root}/{key}": month for key, month in locations.items()
        }
        footers_df = footers.read_footers(self.spark, list(month_by_path)).select(
            "*", self._key_of_listed_file()
        )
        schema_hash = xxhash64("footer_columns").alias("layout")
        file_groups = with_source_month(footers_df).groupBy(
            "location", keys.source_month_label(), schema_hash
        )
        error = concat("source_key", lit(" is unreadable: "), "error")
        summary_df = file_groups.agg(
            F.sum("row_count"), F.min(error), collect_list("uri").alias("uris")
        )
        has_multiple_groups = count("*").over(Window.partitionBy("location")) > 1
        return [
            LandedFileGroup(
                month_by_path[location],
                *footer_fields,
                [unquote(uri) for uri in uris] if uris else [location],
            )
            for location, year_month, *footer_fields, uris in summary_df.withColumn(
                "uris", when(has_multiple_groups, col("uris"))
            ).collect()
            if year_month == str(month_by_path[location])
        ]

    def read(self, file_groups: Iterable[LandedFileGroup]) -> DataFrame:
        """Load records from readable files, whose columns may differ in presence, type and letter case.

        Runs one scan per distinct schema, normalizes column names and types, and unions the results.
        """
        paths_by_schema = defaultdict(list)
        for group in file_groups:
            paths_by_schema[group.layout] += map(files.literal, group.paths)
        merge_schema = not footers.is_arrow_accessible(self.spark, self.root)
        reader = footers.parquet_reader(self.spark).option("mergeSchema", merge_schema)
        conformed_dfs = [
            self._conform(reader.parquet(*paths)) for paths in paths_by_schema.values()
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), conformed_dfs
        )

    def watch(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the ``source_key`` of each trip file that lands in the raw area, without opening any files."""
        reader = self.spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = reader.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet", maxFileAge="36500d"
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        folder = f"{self.root}/{keys.RAW_AREA}"
        source_key = self._key_of_scanned_file()
        files.make_folder(self.spark, folder)
        trip_files_df = reader.load(folder).filter(
            keys.is_trip_file(source_key) & keys.key_has_source_month(source_key)
        )
        return trip_files_df.select(source_key.alias("source_key"))

    def _conform(self, df: DataFrame) -> DataFrame:
        column_exprs = {
            name: f"CAST(NULL AS {dtype})" for name, dtype in TRIP_FILE_TYPES.items()
        }
        missing_optional = set(OPTIONAL_COLUMNS)
        for name, source_type in df.dtypes:
            if source_type != "void":
                target_type = TRIP_FILE_TYPES.get(name.lower()) or WIDEST_TYPES.get(
                    source_type, source_type
                )
                column_exprs[name.lower()] = lossless_cast_sql(
                    name, source_type, target_type
                )
                missing_optional.discard(name.lower())
        columns = [
            F.expr(f"{expr} AS {quote_identifier(name)}")
            for name, expr in column_exprs.items()
            if name not in missing_optional
        ]
        return df.select(self._key_of_scanned_file().alias("source_key"), *columns)

    def _key_of_listed_file(self) -> Column:
        return self._source_key(col("uri"), substring_index("uri", "/", -1)).alias(
            "source_key"
        )

    def _key_of_scanned_file(self) -> Column:
        return self._source_key(col("_metadata.file_path"), col("_metadata.file_name"))

    def _source_key(self, uri: Column, file_name: Column) -> Column:
        part_suffix = when(
            file_name.startswith("part-"), concat(lit("/"), file_name)
        ).otherwise("")
        return replace(self._key(uri), part_suffix)

    def _key(self, uri: Column) -> Column:
        root = files.uri_without_scheme(self.spark, self.root) + "/"
        encoded_key = substr(uri, instr(uri, root) + len(root))
        decoded_key = url_decode(replace(encoded_key, lit("+"), lit("%2B")))
        return when(uri.contains("%"), decoded_key).otherwise(encoded_key)
