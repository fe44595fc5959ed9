import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm import decontamination, plans
from flagfall.llm.decontamination import TilingDecontaminator
from flagfall.llm.kernels.arrays import mix64
from flagfall.llm.kernels.tiling import find_greedy_tiles
from flagfall.operators.relational import BROADCAST_LIMIT_SETTING
from tests.llm import corpus
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_random_words,
    make_sentence,
)


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_tiles(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    item = [*item, "item ends"]
    text = [*text, "text ends"]
    tiles = []
    while True:
        best = (0, 0, 0)
        for item_start in range(len(item)):
            for text_start in range(len(text)):
                length = 0
                while item[item_start + length] == text[text_start + length]:
                    length += 1
                if length > best[2]:
                    best = (item_start, text_start, length)
        item_start, text_start, length = best
        if length < min_match:
            return tiles
        (
            item[item_start : item_start + length],
            text[text_start : text_start + length],
        ) = ["item used"] * length, ["text used"] * length
        tiles.append(best)


@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
@settings(max_examples=300, deadline=None)
def test_greedy_tiles_match_brute_force(item, text, min_match):
    hashed = (mix64(np.array(words, np.uint64)) for words in (item, text))
    assert find_greedy_tiles(*hashed, min_match) == brute_force_tiles(
        item, text, min_match
    )


def test_leaks_match_brute_force_even_with_saturated_filter(
    spark, configure, monkeypatch
):
    rng = random.Random(4)
    items = [
        rng.choices("abcde", [5, 4, 2, 1, 1], k=rng.randint(3, 20)) for _ in range(25)
    ]
    texts = [
        rng.choices("abcdefg", [5, 4, 2, 1, 1, 1, 1], k=rng.randint(0, 70))
        for _ in range(60)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = brute_force_tiles(item, text, 4)
            if 2 * sum(length for _, _, length in tiles) >= len(item):
                expected[doc_id, item_id] = tiles
    input_dfs = documents(spark, enumerate(map(" ".join, texts))), benchmark(
        spark, enumerate(map(" ".join, items))
    )

    def collect_leaks():
        return {
            (leak.doc_id, leak.item_id): leak.tiles
            for leak in TilingDecontaminator().leaks(*input_dfs).collect()
        }

    assert len(expected) > 30
    assert collect_leaks() == expected
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    configure(BROADCAST_LIMIT_SETTING, 0)
    assert collect_leaks() == expected


def test_plan_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = corpus.read_texts(medium_dir, "benchmark").values()
    texts = corpus.read_texts(medium_dir)
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in plans.benchmark_leaks(spark, medium_dir).collect()
        if row.contaminated
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids - expected_ids) <= 2
    )


def test_handles_reordered_passages_and_edge_case_rows(spark):
    item = make_random_words("item", 20)
    item_text = " ".join(item)
    filler = make_sentence("filler", 100_000)
    docs = [
        (1, f"{' '.join(item[12:]).upper()}; {filler} {', '.join(item[:12])}."),
        (2, " ".join(item[:10])),
        (3, " ".join(item[:9] * 3)),
        (4, None),
        (5, ""),
        (None, item_text),
        (6, item_text),
        (6, item_text),
        (6, "too short"),
    ]
    docs = corpus.with_clashing_columns(documents(spark, docs), "coverage", "item_id")
    benchmark_df = benchmark(
        spark,
        [
            (9, item_text),
            (8, item_text),
            (8, item_text),
            (7, None),
            (None, ""),
            (5, "too short"),
        ],
    )
    clean_rows = [(doc_id, False, 0, None, 0.0) for doc_id in (3, 4, 5, 6)]
    contaminated_rows = [(doc_id, True, 2, 8, 1.0) for doc_id in (1, None, 6, 6)] + [
        (2, True, 2, 8, 0.5)
    ]
    flagged_df = TilingDecontaminator().mark(docs, benchmark_df)
    assert collect_row_counts(
        flagged_df, "doc_id", "contaminated", "n_items", "item_id", "coverage"
    ) == Counter(clean_rows + contaminated_rows)
    clean_df = TilingDecontaminator().clean(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert collect_row_counts(clean_df, "doc_id", "coverage") == Counter(
        (doc_id, "mine") for doc_id in (3, 4, 5, 6)
    )


def test_no_leaks_when_either_input_is_empty(spark):
    rows = [(1, make_sentence(1, 10))]
    assert (
        TilingDecontaminator()
        .clean(documents(spark, rows), benchmark(spark, []))
        .count()
        == 1
    )
    assert (
        TilingDecontaminator()
        .mark(documents(spark, []), benchmark(spark, rows))
        .isEmpty()
    )
