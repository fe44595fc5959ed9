"""Corpus table schemas, and the row key, deduplication and join helpers shared by operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, max_by, struct, xxhash64

from flagfall.operators.relational import broadcast_if_small
from flagfall.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced, since Spark accepts them but Arrow doesn't."""
    return make_valid_utf8(col("text").cast("string"))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key for joining results back, even with null or duplicate ids."""
    return xxhash64(col("doc_id").cast("bigint"), sanitized_text())


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared scratch folder and delete the shuffle files it no longer needs."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as one side of a skew-tolerant join.

    A small table is broadcast. A large one is shuffled, and adaptive query execution splits the other
    side's skewed partitions, which it doesn't do when a join directly follows an aggregation.
    """
    return broadcast_if_small(materialize_and_cleanup(df))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    return prefix + "_" * max(map(len, df.columns))


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the text that sorts last. All rows with a null id are kept.

    Duplicates are detected on the id column alone, so texts are aggregated only for duplicated ids.
    """
    duplicate_ids = (
        documents.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    if not duplicate_ids.count():
        return documents
    duplicate_ids = materialize_for_join(duplicate_ids)
    max_text_row = max_by(
        struct("*"), struct("text", struct("*").cast("string"))
    ).alias("row")
    deduplicated = (
        documents.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return (
        documents.limit(0)
        .unionByName(deduplicated)
        .unionByName(documents.join(duplicate_ids, "doc_id", "left_anti"))
    )


def left_join_results(df: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Materialize ``results`` and left-join them on their first column, which must be unique and is dropped.

    The remaining result columns replace any columns of the same name in ``df``.
    """
    results = materialize_for_join(results)
    result_key, *result_columns = results.columns
    key_name = unique_column_name(df, "key")
    keyed = df.withColumn(key_name, join_key).drop(*result_columns)
    return keyed.join(
        results.withColumnRenamed(result_key, key_name), key_name, "left"
    ).drop(key_name)


def anti_join(df: DataFrame, join_key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose join key isn't in the single-column DataFrame ``excluded_keys``."""
    key_name = unique_column_name(df, "key")
    return df.join(
        materialize_for_join(excluded_keys.toDF(key_name)),
        join_key == col(key_name),
        "left_anti",
    )
