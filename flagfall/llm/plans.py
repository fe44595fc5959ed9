"""Query plans that run each corpus operator with its production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from flagfall.llm import quality, token_store
from flagfall.llm.decontamination import TilingDecontaminator
from flagfall.llm.language import LanguageIdentifier
from flagfall.llm.line_templates import LineTemplates
from flagfall.llm.near_duplicates import ChosenPathJoin
from flagfall.llm.packing import RetrievalPacker
from flagfall.llm.passages import PassageFinder
from flagfall.llm.personal_data import BASE_KINDS, find_personal_data
from flagfall.llm.tables import read_table
from flagfall.llm.tokenizing import Encoder
from flagfall.llm.url_filter import PathTemplateFilter, UrlRule, is_junk_page
from flagfall.sources.scratch import make_scratch_folder

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    return ChosenPathJoin(shingle_words=3, threshold=0.85).groups(
        read_table(spark, data_dir, "documents")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read it back and return each one's offset, length and checksum."""
    store_dir = make_scratch_folder(spark, "tokens")
    encoder = Encoder.load(spark, "word_bpe_49k.json", end_id=1)
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"), store_dir, encoder
    )
    tokens = token_store.read_tokens(spark, store_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the validated (base) spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each segment's position and token id checksum."""
    packer = RetrievalPacker(
        Encoder.load(spark, "byte_bpe_50k.json", end_id=0), window=1024
    )
    return packer.pack(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched item and its coverage."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = TilingDecontaminator().mark(documents, benchmark)
    return flagged.select("doc_id", "contaminated", "coverage", "n_items", "item_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in five or more documents."""
    return (
        LineTemplates()
        .drop(read_table(spark, data_dir, "documents"))
        .select("doc_id", "n_dropped_lines", "text")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in earlier documents."""
    deduplicated = PassageFinder().cut(read_table(spark, data_dir, "documents"))
    has_repeat = (col("n_repeated_words") > 0).alias("has_repeat")
    return deduplicated.select(
        "doc_id", has_repeat, "n_repeated_words", "passages", "source_ids", "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the junk rate of its path template."""
    verdicts = PathTemplateFilter(URL_RULES).judge(
        read_table(spark, data_dir, "pages"), bad=is_junk_page(col("html"))
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents (``held_out``) excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    identifier = LanguageIdentifier.fit(documents.filter(~col("held_out")))
    return identifier.identify(
        documents.select("doc_id", "held_out", "text"), keep_text=False
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and its group's thresholds."""
    evaluated = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )
