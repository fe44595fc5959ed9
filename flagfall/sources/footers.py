"""List Parquet files and read their footers without reading row data."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, reduce
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_metadata
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, struct, when
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import StructType

from flagfall.errors import summarize_error
from flagfall.sources import files
from flagfall.sources.scratch import create_small_df

# Pickle this module by value into task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOOTER_SCHEMA = (
    "size_bytes bigint, modified_at timestamp_ntz, row_count bigint, "
    "footer_columns array<struct<column_name: string, data_type: string>>, error string"
)

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def parquet_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that finds ``*.parquet`` files recursively, with partition discovery disabled."""
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")


def parquet_uris(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """List the ``uri`` of every Parquet file at or under each ``location``.

    The DataFrame is built directly from Spark's file index, since a scan would skip empty files.
    """
    listing_dfs = [create_small_df(spark, [], "location string, uri string")]
    for location in locations:
        if files.exists(spark, location):
            input_files = (
                parquet_reader(spark)
                .format("binaryFile")
                .load(files.literal(location))
                ._jdf.inputFiles()
            )
            uri_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
                input_files
            )
            uris = spark._jsparkSession.createDataset(
                uri_seq, spark._jvm.org.apache.spark.sql.Encoders.STRING()
            )
            listing_dfs.append(
                DataFrame(uris.toDF(), spark).select(lit(location), "value")
            )
    return reduce(DataFrame.union, listing_dfs)


def read_footers(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Return ``parquet_uris`` with ``FOOTER_SCHEMA`` columns read on the executors. Invalid files get an ``error``."""
    if locations and not is_arrow_accessible(spark, locations[0]):
        return reduce(
            DataFrame.unionByName,
            [_read_merged_footers(spark, location) for location in locations],
        )
    footer_type = StructType.fromDDL(FOOTER_SCHEMA)

    @arrow_udf(footer_type)
    def read_footer(uris: pa.Array) -> pa.Array:
        return pa.array(
            list(_read_footers_with_arrow(uris.to_pylist())), to_arrow_type(footer_type)
        )

    return (
        parquet_uris(spark, locations)
        .withColumn("footer", read_footer("uri"))
        .select("location", "uri", "footer.*")
    )


def _read_merged_footers(spark: SparkSession, location: str) -> DataFrame:
    """Read footers using Spark's schema merging, as a fallback for storage that only Hadoop can access.

    All files in the location report the merged schema, or the same error if one is corrupt or their types conflict.
    """
    uris_df = parquet_uris(spark, [location])
    schema = StructType.fromDDL(f"location string, uri string, {FOOTER_SCHEMA}")
    try:
        merged_df = (
            parquet_reader(spark)
            .option("mergeSchema", True)
            .parquet(files.literal(location))
        )
    except (PySparkException, Py4JJavaError) as error:
        return uris_df.withColumn("error", lit(summarize_error(error))).to(schema)
    columns = [
        struct(lit(name).alias("column_name"), lit(dtype).alias("data_type"))
        for name, dtype in merged_df.dtypes
    ]
    sizes_df = (
        parquet_reader(spark)
        .format("binaryFile")
        .load(files.literal(location))
        .selectExpr(
            "_metadata.file_path AS uri",
            "length AS size_bytes",
            "CAST(modificationTime AS timestamp_ntz) AS modified_at",
        )
    )
    counts_df = merged_df.groupBy(col("_metadata.file_path").alias("uri")).count()
    is_readable = col("size_bytes").isNotNull()
    footer_exprs = {
        "row_count": when(is_readable, coalesce("count", lit(0))),
        "footer_columns": when(is_readable, array(*columns)),
        "error": when(~is_readable, "The file is empty."),
    }
    return (
        uris_df.join(sizes_df, "uri", "left")
        .join(counts_df, "uri", "left")
        .withColumns(footer_exprs)
        .to(schema)
    )


def is_arrow_accessible(spark: SparkSession, path: str) -> bool:
    try:
        FileSystem.from_uri(_arrow_root(files.qualify_path(spark, path)))
    except (OSError, pa.ArrowException):
        return False
    return True


def _arrow_root(uri: str) -> str:
    scheme, bucket, *_ = urlsplit(uri)
    return f"{ARROW_SCHEMES.get(scheme, scheme)}://{bucket}/"


def _read_footers_with_arrow(uris: Iterable[str]) -> Iterator[dict]:
    get_filesystem = cache(FileSystem.from_uri)
    for uri in uris:
        fs, root = get_filesystem(_arrow_root(uri))
        file_info = fs.get_file_info(root.rstrip("/") + unquote(urlsplit(uri).path))
        with fs.open_input_file(file_info.path) as file:
            yield {
                "size_bytes": file_info.size,
                "modified_at": file_info.mtime,
                **_parse(file),
            }


def _parse(file: pa.NativeFile) -> dict:
    try:
        metadata = read_metadata(file)
    except (OSError, pa.ArrowException) as error:
        return {"error": str(error)}
    columns = [
        (field.name, _to_spark_type_name(field.type))
        for field in metadata.schema.to_arrow_schema()
    ]
    return {"row_count": metadata.num_rows, "footer_columns": columns}


def _to_spark_type_name(arrow_type: pa.DataType) -> str:
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except TypeError:
        return str(arrow_type)
