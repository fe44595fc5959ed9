"""File utilities for any storage accessible through the cluster's Hadoop configuration."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# In a partitioned write, each task buffers one row group per open file. Once a task reaches this
# many partitions, Spark falls back to sorting its remaining rows, spilling to disk if needed.
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
DEFAULT_MAX_OPEN_FILES = 32
ROW_GROUP_BYTES = 16 * 1024 * 1024


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as it appears in Spark's file listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def uri_without_scheme(spark: SparkSession, path: str) -> str:
    """Return the authority (bucket or host) and path, percent-encoded as in the URIs of the files under it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getRawAuthority() or ''}{uri.getRawPath()}".rstrip("/")


def literal(path: str) -> str:
    """Escape the glob characters in ``path`` for readers that would expand them."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def overwrite_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite writer that creates ``_SUCCESS`` for ``is_committed``, even if the cluster disables it."""
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


def partition_with_concurrent_writers(
    spark: SparkSession, writer: DataFrameWriter, *columns: str
) -> DataFrameWriter:
    """Apply ``partitionBy`` with concurrent output writers to avoid Spark's default per-task sort.

    Sets ``MAX_OPEN_FILES_SETTING`` on the session if it is unset. The setting is never reverted, because Spark
    reads it both when planning and when executing a write, and another thread may be between the two phases.
    """
    if spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(MAX_OPEN_FILES_SETTING, DEFAULT_MAX_OPEN_FILES)
    return writer.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(*columns)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether an ``overwrite_with_success_marker`` write to ``folder`` completed."""
    return exists(spark, f"{folder}/_SUCCESS")


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Yield the paths that match a glob pattern, relative to ``folder`` and in ascending order."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{literal(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    for status in fs.globStatus(hadoop_path) or ():
        yield "/".join(status.getPath().toString().split("/")[-depth:])


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that doesn't exist yet."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the Spark application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def folder_until_done(spark: SparkSession, folder: str) -> Iterator[None]:
    """Create a new folder that is deleted if the block succeeds and kept if it fails."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    yield
    fs.delete(hadoop_path, True)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path, then rename it so that readers never see a partial write."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    with closing(fs.create(temp_path)) as stream:
        stream.write(bytearray(content))
    rename_option = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(temp_path, target_path, options)
