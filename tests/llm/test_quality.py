import random
import re
from collections import Counter

import numpy as np
import pytest

from flagfall.llm import plans, quality
from flagfall.llm.quantile_sketch import QuantileSketches
from flagfall.sources.scratch import create_small_df
from tests.llm import corpus
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_random_words,
    make_sentence,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for pos in range(start, start + 8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "A ",
        "é😀 ",
        "\n",
        "\n",
        "\r\n",
        "\x0c",
        "\xa0",
        "<#>",
        "a\x00",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 150))))
        for doc_id in range(300)
    ]
    for n_unique in (42, 41):
        rows.append(
            (
                n_unique,
                " ".join(
                    make_random_words("twice", 9)
                    + make_random_words("once", n_unique)
                    + make_random_words("twice", 9)
                ),
            )
        )
    rows += [
        (None, None),
        (1, ""),
        (1, ""),
        (2, make_sentence(1, 19)),
        (3, make_sentence(1, 20)),
    ]
    rows += [(4, make_sentence(1, 100_000) + "x" * 10**6)]
    quality_df = quality.evaluate_quality(
        corpus.with_clashing_columns(documents(spark, rows), "n_words")
    )
    assert collect_row_counts(quality_df, *BASE_COLUMNS) == Counter(
        brute_force_quality_metrics(*row) for row in rows
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_sketches_are_accurate_and_merge_exactly(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(0).lognormal(0, 3, 2700)]
    )
    records = [
        {"half": i % 2, "value": value} for i, value in enumerate([*values, None])
    ]
    df = create_small_df(spark, records, "half int, value double")
    full_sketch = QuantileSketches.of(df, [], "value", 0.01)
    left_sketch, right_sketch = (
        QuantileSketches.of(df.filter(f"half = {half}"), ["half"], "value", 0.01)
        for half in (0, 1)
    )
    assert collect_row_counts(
        left_sketch.merge([], right_sketch).buckets, "*"
    ) == collect_row_counts(full_sketch.buckets, "*")
    probabilities = {"low": 0.05, "middle": 0.5, "top": 1.0}
    exact_quantiles = np.quantile(
        values, list(probabilities.values()), method="inverted_cdf"
    )
    assert full_sketch.quantiles(probabilities).first() == pytest.approx(
        (3000, *exact_quantiles), rel=0.0101
    )


def test_thresholds_adapt_to_language_and_source(spark):
    def make_markup_text(seed) -> str:
        return " ".join(f"*{word[2:]}*" for word in make_random_words(seed, 200))

    def make_long_word_text(seed) -> str:
        return " ".join(word * 2 for word in make_random_words(seed, 200))

    rows = [(0, make_sentence(i, 200), "en", "web") for i in range(90)]
    rows += [(0, make_markup_text(i), "en", "wiki") for i in range(12)]
    rows += [(0, make_long_word_text(i), None, None) for i in range(12)]
    rows += [
        (1, make_markup_text(1), "en", "web"),
        (2, make_long_word_text(1), "en", "web"),
        (3, make_sentence(1, 200), None, None),
    ]
    rows += [
        (4, make_markup_text(1), "en", "rare source"),
        (5, make_sentence(1, 200).upper(), "rare language", "web"),
    ]
    quality_df = quality.evaluate_quality(documents(spark, rows), min_documents=10)
    assert dict(
        quality_df.filter("NOT kept").select("doc_id", "outliers").collect()
    ) == {
        1: ["symbols"],
        2: ["word_length"],
        3: ["word_length"],
        4: ["symbols"],
        5: ["capitals"],
    }
    filtered_df = quality.filter_by_quality(
        corpus.with_clashing_columns(documents(spark, rows)), quality_df
    )
    assert collect_row_counts(filtered_df, "doc_id", "key") == {(0, "mine"): 114}


def test_plan_agrees_with_held_out_labels(spark, medium_dir):
    quality_df = plans.document_quality(spark, medium_dir)
    assert collect_row_counts(quality_df, *BASE_COLUMNS) == Counter(
        brute_force_quality_metrics(*row)
        for row in corpus.read_texts(medium_dir).items()
    )
    labelled_df = quality_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = collect_row_counts(labelled_df, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(documents(spark, [])).isEmpty()
