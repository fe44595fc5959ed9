"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
See the operators' docstrings for how null, empty and duplicate rows are handled. Every stage
accepts an empty table.

    spark-submit --conf spark.checkpoint.dir=SHARED --py-files flagfall.zip corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from flagfall.llm.decontamination import TilingDecontaminator
from flagfall.llm.language import LanguageIdentifier
from flagfall.llm.line_templates import LineTemplates
from flagfall.llm.near_duplicates import ChosenPathJoin
from flagfall.llm.packing import RetrievalPacker
from flagfall.llm.tables import read_table, materialize_and_cleanup, unique_column_name
from flagfall.llm.tokenizing import Encoder
from flagfall.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters, or for which no labelled language reaches a probability of 0.5.

    If there are no ``lang`` labels to train on, only documents without letters are dropped.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, update ``n_chars``, and drop documents that contained only boilerplate.

    The first document matching a template keeps its lines, so heavily duplicated text is not lost. Its
    near-duplicates are also left intact, and are detected by the next stage.
    """
    dropped_col_name = unique_column_name(docs, "dropped")
    dropped_count = col(dropped_col_name)
    cleaned_df = (
        LineTemplates(keep_first=True)
        .drop(docs, dropped_col_name)
        .filter((dropped_count == 0) | col("text").rlike(r"\S"))
    )
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", when(dropped_count > 0, length("text")).otherwise(col("n_chars"))
        )
    return cleaned_df.drop(dropped_col_name)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by five-word shingle similarity (threshold 0.8), keeping the smallest id in each cluster."""
    return ChosenPathJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table under ``sf_dir``."""
    return TilingDecontaminator().clean(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents together into 1024-token sequences, and return the chunks with their token ids."""
    return RetrievalPacker(
        Encoder.load(spark, "byte_bpe_50k.json", end_id=0), window=1024
    ).pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
