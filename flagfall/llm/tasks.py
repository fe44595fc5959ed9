"""Run vectorized code in Spark tasks on Arrow batches of bounded size."""

import ctypes
import io
import platform
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.sources import files
from flagfall.sources.scratch import make_scratch_folder

CHUNK_BYTES = 1 << 19
"""Text bytes per chunk: large enough to amortize NumPy call overhead, small enough for arrays to stay in cache."""

# Spark sends batches of up to 64 MiB by default, and each task holds several copies outside the executor
# heap. The operators lower the limit for the whole session unless it has been set explicitly.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22

type Columns = Mapping[str, Any]

_contexts_with_library = weakref.WeakSet()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes in ``column``. Oversized rows are never split."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        chunk_starts = np.flatnonzero(np.diff(end_offsets // size, prepend=-1))
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings from column names to arrays."""
    spark = df.sparkSession
    distribute_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
            del columns
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_texts(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``transform`` to chunks of a DataFrame that has a ``text`` column."""
    return map_partitions(
        df, lambda batches: map(transform, iter_chunks(batches)), schema
    )


def with_text_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    keep_text: bool,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` derives from ``text``, replacing existing columns of the same name."""
    added_schema = StructType.fromDDL(schema)
    df = df.drop(*added_schema.names)
    passthrough_fields = [
        field for field in df.schema if keep_text or field.name != "text"
    ]
    passthrough_names = [field.name for field in passthrough_fields]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, size=size):
            yield {
                **{name: chunk[name] for name in passthrough_names},
                **compute(chunk["text"]),
            }

    return map_partitions(
        df, append_columns, StructType(passthrough_fields + added_schema.fields)
    )


def distribute_library(spark: SparkSession) -> None:
    """Ship this library's source to the executors, once per application, so that tasks can import it."""
    if spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("flagfall"), "flagfall"):
            archive.writestr(name, source.read_bytes())
    path = f"{make_scratch_folder(spark, 'library')}/flagfall-tasks.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def _iter_source_files(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
