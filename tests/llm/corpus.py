"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flagfall.llm.tables import SCHEMAS
from flagfall.sources.scratch import create_small_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key",
    "score",
    "count",
    "seed",
    "row",
    "tokens",
    "leaf",
    "kept",
    "start",
    "part",
    "limits",
    "_",
)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    columns = ("doc_id", "text", "lang", "source")
    records = [
        {**dict(zip(columns, row)), "n_chars": row[1] and len(row[1]) or None}
        for row in rows
    ]
    return create_small_df(spark, records, SCHEMAS["documents"])


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def read_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table["text"].to_pylist()))


def make_random_words(seed, n_words: int) -> list[str]:
    """Generate random words that are very unlikely to collide across seeds."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 11)))
        for _ in range(n_words)
    ]


def make_sentence(seed, n_words: int) -> str:
    return " ".join(make_random_words(seed, n_words))


def replace_words(words: list[str], indices, seed=0) -> list[str]:
    return [
        make_random_words((seed, index), 1)[0] if index in indices else word
        for index, word in enumerate(words)
    ]


def make_near_duplicates(count: int) -> list[str]:
    """Generate near-duplicates of a 12-line text, each with a word prepended to a different line."""
    lines = [make_sentence(("article", index), 30) for index in range(12)]
    return [
        "\n".join([*lines[:index], f"Update: {lines[index]}", *lines[index + 1 :]])
        for index in range(count)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
