"""Line deduplication with a log-template tree.

Boilerplate often has variable fields, as in "Posted by Ana on 3 May", so exact matching misses it. As in
log parsing (Drain: He et al., 2017), each line is routed through a fixed-depth tree by its token count
and then its leading tokens. Within each leaf, variable fields are replaced with wildcards.

Drain processes a leaf's lines sequentially. Here, variable fields are detected by counting the leaf's
documents that have the same token at the same position. The counts are additive, so templates are
independent of line order, and even a skewed leaf with a third of the corpus is distributed across all tasks.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    exists,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flagfall.llm.kernels.shingles import SIGNATURE_SIZE, compute_signature_bits
from flagfall.llm.tables import (
    left_join_results,
    select_id_and_text,
    materialize_for_join,
    row_key,
    materialize_and_cleanup,
    unique_column_name,
)
from flagfall.llm.tasks import Columns, map_texts
from flagfall.operators.relational import with_columns_computed_once

WILDCARD = "<*>"

_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class LineTemplates:
    """Detects and removes lines that match a recurring template.

    Lines are split on line feeds and tokens on ASCII whitespace. Blank lines have no template.
    """

    min_documents: int = 5
    """Minimum number of documents for a template to count as recurring. Duplicate rows count once."""
    leading_tokens: int = 2
    similarity: float = 0.7
    """Fraction of a line's tokens that must recur in its leaf for the rest to count as variable fields."""
    keep_first: bool = False
    """Whether to keep a template's lines in the document with the smallest id, so no content is lost entirely."""
    copy_similarity: float = 0.7
    """With ``keep_first``, also keep the lines in texts at least this similar to that document (five-word shingles).

    Otherwise a near-duplicate would be reduced to its edited lines, and downstream deduplication would miss
    it. The similarity is an estimate, so the default is two standard errors below the usual 0.8.
    """

    def templates(self, documents: DataFrame) -> DataFrame:
        """Return each recurring ``template`` with its document count, ``n_documents``."""
        lines, templates = self._parse(documents)
        counts = self._recurring(_with_templates(lines, templates))
        return counts.join(templates.drop("shape").distinct(), "template_id").select(
            "template", "n_documents"
        )

    def drop(
        self, documents: DataFrame, count_column: str = "n_dropped_lines"
    ) -> DataFrame:
        """Remove recurring lines from each row's ``text`` and record the number removed in ``count_column``.

        A null text stays null, and a text with every line removed becomes empty. Rows with null or duplicate
        ids are processed normally, with null ids sorting first. Other columns are preserved, except that an
        existing ``count_column`` is overwritten. Empty input produces an empty result.
        """
        lines = _with_templates(*self._parse(documents))
        if self.keep_first:
            lines_to_drop = self._unlike_first(lines, documents)
        else:
            lines_to_drop = lines.join(
                materialize_for_join(self._recurring(lines).select("template_id")),
                "template_id",
            )
        line_nos_column = unique_column_name(documents, "lines")
        joined = left_join_results(
            documents,
            row_key(),
            lines_to_drop.groupBy("key").agg(
                collect_list("line_no").alias(line_nos_column)
            ),
        )

        def remove_lines(all_lines: Column) -> Column:
            retained_line_nos = array_except(
                sequence(lit(0), size(all_lines) - 1), line_nos_column
            )
            return array_join(
                transform(retained_line_nos, lambda line_no: all_lines[line_no]), "\n"
            )

        # Wrap in a single-element array so the text is split once, not once per retained line.
        cleaned_text = transform(array(split("text", "\n")), remove_lines)[0]
        updated_columns = {
            "text": when(col(line_nos_column).isNotNull(), cleaned_text).otherwise(
                col("text")
            ),
            count_column: coalesce(array_size(line_nos_column), lit(0)).cast("bigint"),
        }
        return joined.withColumns(updated_columns).drop(line_nos_column)

    def _parse(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the lines and templates of leaves large enough to contain a recurring template.

        Leaf sizes are counted in a separate pass to avoid materializing or shuffling most ordinary prose.
        """
        lines = select_id_and_text(documents).withColumn("key", row_key())
        lines = lines.select(
            "key", "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        tokens = regexp_extract_all("line", lit(r"\S+"), 0)
        prefix_tokens = [
            _mask_numeric_token(get("tokens", pos))
            for pos in range(self.leading_tokens)
        ]
        lines = with_columns_computed_once(lines, tokens=tokens).filter(
            size("tokens") > 0
        )
        lines = lines.withColumn("leaf", xxhash64(size("tokens"), *prefix_tokens)).drop(
            "tokens"
        )
        frequent_leaves = (
            lines.groupBy("leaf")
            .count()
            .filter(col("count") >= self.min_documents)
            .select("leaf")
        )

        # Don't mask all-numeric lines, such as table rows: those with the same token count would all match.
        has_fields = col("line").rlike("[0-9]") & exists(
            "tokens", lambda token: ~token.rlike("[0-9]")
        )
        masked_tokens = when(
            has_fields, transform("tokens", _mask_numeric_token)
        ).otherwise(col("tokens"))
        lines = with_columns_computed_once(
            lines.join(materialize_for_join(frequent_leaves), "leaf", "left_semi"),
            tokens=tokens,
        )
        lines = lines.withColumn("line", array_join(masked_tokens, " ")).drop("tokens")
        lines = materialize_and_cleanup(lines.withColumn("shape", xxhash64("line")))
        return lines, materialize_for_join(self._generalise(lines))

    def _generalise(self, lines: DataFrame) -> DataFrame:
        """Derive the template of each distinct line.

        A token's support is the number of documents that have it at the same position in the leaf. A line's
        tokens are ranked by support. If the top ``similarity`` fraction all recur, any token with less than
        half their minimum support becomes a wildcard. Otherwise the line is its own template.
        """
        distinct_lines = materialize_and_cleanup(
            lines.groupBy("leaf", "shape", "line").agg(
                count_distinct("key").alias("documents")
            )
        )
        tokens = split("line", " ")
        token_positions = distinct_lines.select(
            "leaf", "shape", "documents", posexplode(tokens).alias("place", "token")
        )
        token_positions = token_positions.select(
            "shape",
            "documents",
            "place",
            xxhash64("leaf", "place", "token").alias("slot"),
        )
        token_support = token_positions.groupBy("slot").agg(
            F.sum("documents").alias("support")
        )
        token_support = token_support.filter(col("support") >= self.min_documents)
        ranked = sort_array(collect_list(struct("support", "place")), asc=False).alias(
            "ranked"
        )
        distinct_lines = distinct_lines.join(
            token_positions.join(materialize_for_join(token_support), "slot")
            .groupBy("shape")
            .agg(ranked),
            "shape",
        )

        min_top_support = get(
            "ranked", (ceil(self.similarity * size("tokens") - 1e-9) - 1).cast("int")
        )["support"]
        distinct_lines = (
            with_columns_computed_once(distinct_lines, tokens=tokens)
            .withColumn("weakest", min_top_support)
            .filter("weakest IS NOT NULL")
        )
        constant_positions = F.filter(
            "ranked", lambda entry: 2 * entry["support"] >= col("weakest")
        )["place"]
        variable_positions = array_except(
            sequence(lit(0), size("tokens") - 1), constant_positions
        )
        template_tokens = concat(
            transform(
                constant_positions,
                lambda pos: struct(
                    pos.alias("place"), col("tokens")[pos].alias("token")
                ),
            ),
            transform(
                variable_positions,
                lambda pos: struct(pos.alias("place"), lit(WILDCARD).alias("token")),
            ),
        )
        templates = distinct_lines.select(
            "shape",
            array_join(sort_array(template_tokens)["token"], " ").alias("template"),
        )
        return templates.withColumn("template_id", xxhash64("template"))

    def _recurring(self, lines: DataFrame) -> DataFrame:
        template_documents = lines.select("template_id", "doc_id", "key").distinct()
        first_key = F.min(struct("doc_id", "key"))["key"].alias("first_key")
        counts = template_documents.groupBy("template_id").agg(
            count("*").alias("n_documents"), first_key
        )
        return counts.filter(col("n_documents") >= self.min_documents)

    def _unlike_first(self, lines: DataFrame, documents: DataFrame) -> DataFrame:
        """Return recurring lines, excluding those in the template's first document and its near-duplicates."""
        texts = select_id_and_text(documents).select(row_key().alias("key"), "text")
        sketches = materialize_and_cleanup(
            map_texts(texts, _sketch, "key bigint, low bigint, high bigint").distinct()
        )
        first_sketches = self._recurring(lines).join(
            sketches.toDF("first_key", "first_low", "first_high"), "first_key"
        )
        first_sketches = materialize_for_join(
            first_sketches.select("template_id", "first_low", "first_high")
        )
        hamming_distance = sum(
            bit_count(col(half).bitwiseXOR(col(f"first_{half}")))
            for half in ("low", "high")
        )
        similarity = 1 - 2 * hamming_distance / SIGNATURE_SIZE
        return (
            lines.join(first_sketches, "template_id")
            .join(sketches, "key")
            .filter(similarity < self.copy_similarity)
        )


def _sketch(chunk: pa.RecordBatch) -> Columns:
    low, high = compute_signature_bits(chunk["text"], _SHINGLE_WORDS).T
    return {"key": chunk["key"], "low": low, "high": high}


def _mask_numeric_token(token: Column) -> Column:
    return when(token.rlike("[0-9]"), WILDCARD).otherwise(token)


def _with_templates(lines: DataFrame, templates: DataFrame) -> DataFrame:
    return lines.join(templates, "shape").select(
        "key", "doc_id", "line_no", "template_id"
    )
