"""Personal data (PII) detection with regexes and weak supervision, using only DataFrame operations.

Emails, IP addresses, card numbers and international phone numbers have formats that can be validated.
For names, street addresses, secrets and other identifiers, patterns can only propose candidates. Regex,
gazetteer and context labeling functions vote on every candidate, and a classifier trained on their
reliability-weighted votes decides which proposals to accept.

Text is scanned once and never shuffled. Candidates are materialized as positions, votes and hashed
features; the personal data itself is not stored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline_outer,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from flagfall.llm import personal_data_rules as rules
from flagfall.llm.tables import select_id_and_text, materialize_and_cleanup
from flagfall.llm.weak_supervision import WeaklySupervisedClassifier, hash_features
from flagfall.operators.relational import with_columns_computed_once

BASE_KINDS = tuple(rules.BASE_PATTERNS)
KINDS = (*BASE_KINDS, *rules.PROPOSAL_PATTERNS)

_CONTEXT_CHARS = 40
_MARK = "\x00"
_PROPOSAL = "proposal"


def find_personal_data(
    documents: DataFrame, min_score: float = 0.6, max_examples: int = 20_000
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start offset and then by ``KINDS`` order.

    A span has ``kind``, ``start`` and ``end`` (code point offsets, end-exclusive), ``score``, and ``base``,
    which is true for the validated formats. Base matches are leftmost and non-overlapping within each
    kind; they are always kept if valid and dropped otherwise. A proposal is kept if it scores at least
    ``min_score`` and overlaps no base span. Labeling function reliabilities are estimated from all
    candidates, and the classifier is trained on at most ``max_examples`` of them.

    Null or empty text has no spans. Each input row produces one output row, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    votes = rules.votes()
    candidates = materialize_and_cleanup(
        _extract_candidates(documents, list(votes.values()))
    )
    classifier = WeaklySupervisedClassifier.fit(
        candidates.filter(col("kind").isNotNull()), list(votes), max_examples
    )

    # Matches within a search are sequential, so a running sum of gaps and lengths gives their end offsets.
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("row", "search").orderBy("number")
    )
    is_base = coalesce("valid", lit(False))
    scored = candidates.withColumns(
        {
            "base": is_base,
            "score": when(is_base, 1.0).otherwise(classifier.probability()),
        }
    )
    with_offsets = (
        scored.drop("votes", "features").repartition("row").withColumn("end", end)
    )
    with_offsets = with_offsets.withColumn("start", col("end") - col("length"))

    row_window = Window.partitionBy("row")
    prev_base_end = F.max(when(is_base, col("end"))).over(row_window.orderBy("start"))
    next_base_start = F.min(when(is_base, col("start"))).over(
        row_window.orderBy(desc("start"))
    )
    overlaps_base = coalesce(
        (prev_base_end > col("start")) | (next_base_start < col("end")), lit(False)
    )
    is_confident_proposal = (col("search") == _PROPOSAL) & (col("score") >= min_score)
    with_offsets = with_offsets.withColumn(
        "accepted", is_base | (is_confident_proposal & ~overlaps_base)
    )

    kind_rank = array_position(lit(list(KINDS)), col("kind"))
    sortable_span = struct(
        "start",
        kind_rank,
        struct("kind", "start", "end", "score", "base").alias("span"),
    )
    spans = sort_array(collect_list(when(col("accepted"), sortable_span)))["span"]
    return with_offsets.groupBy("row", "doc_id").agg(spans.alias("spans")).drop("row")


def _extract_candidates(documents: DataFrame, votes: list[Column]) -> DataFrame:
    """Return one row per regex match, or a single row with null match fields for a text without matches."""
    # _MARK is the match delimiter, so replace existing occurrences with another character that no pattern matches.
    clean_text = replace("text", lit(_MARK), lit("\x01")).alias("text")
    texts = select_id_and_text(documents).select(
        monotonically_increasing_id().alias("row"), "doc_id", clean_text
    )
    texts = with_columns_computed_once(texts, has_digit=col("text").rlike("[0-9]"))
    prefilters = {
        "email": col("text").contains("@"),
        "phone": col("text").contains("+"),
    }
    proposal_pattern = rf"(?<![\p{{L}}0-9_-])(?:{'|'.join(rules.PROPOSAL_PATTERNS.values())})(?![\p{{L}}0-9_])"
    base_matches = [
        when(prefilters.get(kind, col("has_digit")), _matches(kind, pattern)).otherwise(
            array()
        )
        for kind, pattern in rules.BASE_PATTERNS.items()
    ]
    candidates = texts.select(
        "row",
        "doc_id",
        inline_outer(concat(*base_matches, _matches(_PROPOSAL, proposal_pattern))),
    )

    value = col("value")
    proposal_kinds = [
        when(rules.matches(value, pattern), kind)
        for kind, pattern in rules.PROPOSAL_PATTERNS.items()
    ]
    candidates = with_columns_computed_once(
        candidates, kind=coalesce(nullif("search", lit(_PROPOSAL)), *proposal_kinds)
    )
    return with_columns_computed_once(candidates, valid=rules.is_valid()).select(
        *["row", "doc_id", "search", "number", "gap", "kind", "valid"],
        length("value").alias("length"),
        array(*votes).alias("votes"),
        hash_features(*rules.features(), within=col("kind")).alias("features"),
    )


def _matches(search_name: str, pattern: str) -> Column:
    """Extract all matches of ``pattern`` in ``text``, each with its context and the gap since the previous match.

    Spark's regex functions don't list match offsets. Wrapping every match in delimiters and splitting on
    them yields alternating gaps and matches from a single scan.
    """

    def build_matches(parts: Column) -> Column:
        def build_match(index: Column) -> Column:
            return struct(
                lit(search_name).alias("search"),
                index.alias("number"),
                length(parts[index - 1]).alias("gap"),
                parts[index].alias("value"),
                right(parts[index - 1], lit(_CONTEXT_CHARS)).alias("before"),
                left(parts[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        match_indices = sequence(lit(1), size(parts) - 2, lit(2))
        return when(size(parts) > 1, transform(match_indices, build_match)).otherwise(
            array()
        )

    return transform(
        array(split(regexp_replace("text", pattern, f"{_MARK}$0{_MARK}"), _MARK)),
        build_matches,
    )[0]
