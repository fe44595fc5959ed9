"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.errors import JobError
from flagfall.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Where that is unset, a session on a single machine gets a temporary checkpoint folder. On a
    cluster such a folder would be a different one on each machine, so there it is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise JobError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = files.make_temporary_folder(
            spark, f"file:{tempfile.gettempdir()}", "flagfall"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession, label: str = "scratch") -> str:
    """Create an empty shared directory that exists for the lifetime of the Spark application."""
    return files.make_temporary_folder(
        spark, get_shared_folder(spark), f"flagfall-{label}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage, survives executor loss, and provides the size statistics that
    ``broadcast_if_small`` relies on.
    """
    spark = rows.sparkSession
    path = f"{make_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Rebalance and materialize a lookup table, so footers from many small files don't inflate its size estimate."""
    return materialize(rows.hint("rebalance"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few records, such as a job status report."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )
