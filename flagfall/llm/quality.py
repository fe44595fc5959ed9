"""Quality filtering with thresholds that adapt to each language and source.

A fixed cutoff on word length or symbol ratio suits one kind of text but over-filters another. Instead, each
signal's quartiles are sketched per language and source, and a document is rejected if it is an outlier
within its own group. Unlike a fixed percentile cutoff, this leaves a clean source intact.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from flagfall.llm.kernels.arrays import GOLDEN_RATIO, count_per_list, is_run_start
from flagfall.llm.kernels.words import Words, hash_spans, in_range
from flagfall.llm.quantile_sketch import QuantileSketches
from flagfall.llm.tables import (
    left_join_results,
    row_key,
    materialize_and_cleanup,
    sanitized_text,
    anti_join,
)
from flagfall.llm.tasks import Columns, with_text_columns

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_dup_line_words",
    "n_capitals",
)


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts, flagged as an outlier when unusually high or, if ``two_sided``, unusually low."""

    name: str
    numerator: str
    denominator: str
    min_spread: float
    """Lower bound on the interquartile range, e.g. for a signal that is mostly zero."""
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", min_spread=0.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", min_spread=0.04),
    Signal("capitals", "n_capitals", "word_chars", min_spread=0.08),
    Signal("duplicate_lines", "n_dup_line_words", "n_words", min_spread=0.1),
    Signal("repeats", "n_repeat_words", "n_words", min_spread=0.1),
)


def measure(documents: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``lang`` and ``source`` with full-text counts and ``base_failed``.

    Words are split on ASCII whitespace, and null text has none. ``word_chars`` counts their code
    points, ``n_symbols`` the characters ``#*$%&|<>`` and ``n_capitals`` A-Z. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_dup_line_words`` the words in those lines.
    ``n_repeat_words`` counts the words covered by 8-grams that occur more than once in the text.
    ``base_failed`` is true if the text has fewer than 20 words or more than 30% repeated words.
    """
    group_cols = [col(name).cast("string") for name in ("lang", "source")]
    keyed = documents.select(
        row_key().alias("key"), "doc_id", *group_cols, sanitized_text().alias("text")
    )
    metrics = with_text_columns(
        keyed,
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
        keep_text=False,
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_signal_sketches(
    metrics: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> QuantileSketches:
    """Build and materialize a sketch per language, source and signal from the rows that pass the base rules."""
    signal_values = metrics.filter(~col("base_failed")).select(
        "lang", "source", *[s.value.alias(s.name) for s in signals]
    )
    unpivoted = signal_values.unpivot(
        ["lang", "source"], [signal.name for signal in signals], "signal", "value"
    )
    sketches = QuantileSketches.of(unpivoted, ["lang", "source", "signal"], "value")
    return replace(sketches, buckets=materialize_and_cleanup(sketches.buckets))


def compute_thresholds(
    sketches: QuantileSketches,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute ``low`` and ``high`` per language, source and signal, ``iqr_multiplier`` IQRs beyond the quartiles.

    A group with fewer than ``min_documents`` falls back to its language's merged sketch, and then to the
    corpus-wide sketch if that is also too small. ``basis`` records which level was used.
    """

    def compute_quartiles(basis: str, *keys: str) -> DataFrame:
        quartiles = sketches.merge([*keys, "signal"]).quantiles(
            {"lower": 0.25, "upper": 0.75}
        )
        summary = struct(lit(basis).alias("basis"), "lower", "upper")
        eligible_summary = when(
            col("weight") >= (min_documents if keys else 0), summary
        )
        # Wrap the join keys in structs to make the joins null-safe.
        return quartiles.select(
            *[struct(key).alias(key) for key in keys],
            "signal",
            eligible_summary.alias(f"of_{basis}"),
        )

    levels = compute_quartiles("source", "lang", "source").join(
        compute_quartiles("language", "lang"), ["lang", "signal"]
    )
    levels = levels.join(compute_quartiles("corpus"), "signal")
    selected_level = coalesce("of_source", "of_language", "of_corpus")
    min_spread = create_map(
        *[
            lit(entry)
            for signal in signals
            for entry in (signal.name, signal.min_spread)
        ]
    )
    margin = iqr_multiplier * greatest(
        selected_level["upper"] - selected_level["lower"], min_spread[col("signal")]
    )
    is_two_sided = col("signal").isin(
        [signal.name for signal in signals if signal.two_sided]
    )
    return levels.select(
        "lang.lang",
        "source.source",
        "signal",
        selected_level["basis"].alias("basis"),
        when(is_two_sided, selected_level["lower"] - margin)
        .otherwise(0.0)
        .alias("low"),
        (selected_level["upper"] + margin).alias("high"),
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Join each row to its group's ``thresholds`` and add ``outliers`` (the out-of-range signals) and ``kept``.

    Rows whose group has no thresholds are evaluated against the base rules only.
    """
    group_key = struct("lang", "source")
    bounds_by_signal = map_from_entries(
        collect_list(struct("signal", struct("low", "high")))
    )
    joined = left_join_results(
        metrics,
        group_key,
        thresholds.groupBy(group_key.alias("group")).agg(
            bounds_by_signal.alias("limits")
        ),
    )

    def flag_outlier(signal: Signal) -> Column:
        bounds = col("limits")[signal.name]
        return when(~signal.value.between(bounds["low"], bounds["high"]), signal.name)

    evaluated = joined.withColumn(
        "outliers", array_compact(array(*map(flag_outlier, signals)))
    ).drop("limits")
    return evaluated.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def evaluate_quality(
    documents: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute metrics for every row, derive thresholds from them, and flag the passing rows as ``kept``.

    Text is scanned once and never shuffled. Duplicate rows get the same result and each counts towards the
    sketches. A null language or source forms its own group, thresholds are inclusive, other columns are
    ignored, and empty input produces an empty result.
    """
    metrics = materialize_and_cleanup(measure(documents))
    return apply_thresholds(
        metrics,
        compute_thresholds(
            build_signal_sketches(metrics, signals),
            signals,
            iqr_multiplier,
            min_documents,
        ),
        signals,
    )


def filter_by_quality(documents: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Drop the rows whose ``kept`` flag is false in ``evaluated``, preserving all columns."""
    return anti_join(
        documents, row_key(), evaluated.filter(~col("kept")).select("key").distinct()
    )


def _compute_text_counts(texts: pa.Array) -> Columns:
    words = Words.split(texts, lower=False)
    data = words.data

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return count_per_list(np.flatnonzero(mask), words.byte_offsets)

    word_bytes = np.diff(
        np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.offsets]
    )
    dup_lines, dup_line_words = _count_duplicate_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_per_text(in_range(data, "\x80", "\xbf")),
        "n_symbols": count_per_text(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": dup_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_dup_line_words": dup_line_words,
        "n_capitals": count_per_text(in_range(data, "A", "Z")),
    }


def _count_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    line_offsets = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    text_indices = np.searchsorted(words.byte_offsets, line_offsets[:-1], "right") - 1
    keys = (
        hash_spans(words.data, line_offsets[:-1], np.diff(line_offsets))
        ^ text_indices.view(np.uint64) * GOLDEN_RATIO
    )
    dup_word_counts = count_per_list(words.starts, line_offsets)
    dup_word_counts[np.unique(keys, return_index=True)[1]] = 0
    totals = (
        np.bincount(text_indices, weights, len(words.counts))
        for weights in (dup_word_counts > 0, dup_word_counts)
    )
    return tuple(total.astype(np.int64) for total in totals)


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, text_indices, ngram_starts = words.grams(REPEAT_WINDOW)
    keys = hashes ^ text_indices.view(np.uint64) * GOLDEN_RATIO
    order = np.argsort(keys)
    is_repeated = ~is_run_start(keys[order])
    is_repeated[:-1] |= is_repeated[1:]
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[ngram_starts[order[is_repeated], None] + np.arange(REPEAT_WINDOW)] = True
    return count_per_list(np.flatnonzero(is_covered), words.offsets)
