import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm import plans
from flagfall.llm.kernels.chaining import (
    Match,
    score_chains,
    edit_distance,
    compute_minimizers,
)
from flagfall.llm.kernels.words import Words
from flagfall.llm.passages import PassageFinder
from flagfall.operators.relational import BROADCAST_LIMIT_SETTING
from tests.llm import corpus
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    replace_words,
    make_random_words,
    make_sentence,
    split_words,
)


def find_repeated_word_positions(
    texts: dict[int, str], width: int
) -> dict[int, set[int]]:
    """Return each document's word positions covered by a ``width``-word n-gram from an earlier document."""
    seen, positions_by_doc = set(), {}
    for doc_id in sorted(texts):
        words = split_words(corpus.lower_ascii(texts[doc_id]))
        ngrams = [
            hash(tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]
        positions_by_doc[doc_id] = {
            pos
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for pos in range(start, start + width)
        }
        seen.update(ngrams)
    return positions_by_doc


@given(
    st.lists(
        st.builds(Match, st.integers(0, 90), st.integers(0, 90), st.integers(1, 12)),
        max_size=25,
    )
)
@settings(deadline=None)
def test_fenwick_tree_scores_match_quadratic_chaining(matches):
    matches, expected = sorted(matches), []
    for match in matches:
        gains = [
            score
            - 0.25
            * (
                match.start
                - predecessor.end
                + match.source_start
                - predecessor.source_end
            )
            for predecessor, score in zip(matches, expected)
            if predecessor.end <= match.start
            and predecessor.source_end <= match.source_start
        ]
        expected.append(match.length + max([0, *gains]))
    assert score_chains(matches, 0.25)[0] == pytest.approx(expected)


@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(0, 8),
)
@settings(deadline=None)
def test_wavefront_edit_distance_matches_dynamic_programming(left, right, max_distance):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert edit_distance(left, right, max_distance) == (
        row[-1] if row[-1] <= max_distance else None
    )


@pytest.mark.parametrize("period", range(1, 10))
def test_periodic_text_has_sparse_overlapping_minimizers(period):
    _, _, positions = compute_minimizers(
        Words.split(
            pa.array([" ".join((make_random_words(period, period) * 600)[:600])])
        ),
        8,
    )
    assert len(positions) <= 600 / 3
    assert np.diff([-1, *positions, 593]).max() < 8


def test_plan_removes_all_exact_repeats_with_few_false_positives(spark, medium_dir):
    texts = corpus.read_texts(medium_dir)
    required = find_repeated_word_positions(texts, 50)
    plausible = find_repeated_word_positions(texts, 5)
    rows = plans.repeated_passages(spark, medium_dir).collect()
    assert len(rows) == len(texts) and sum(map(bool, required.values())) > 50
    for row in rows:
        removed = {pos for start, end in row.passages for pos in range(start, end)}
        assert required[row.doc_id] <= removed and len(
            removed - plausible[row.doc_id]
        ) <= 0.25 * len(removed)
        assert (row.has_repeat, row.n_repeated_words) == (bool(removed), len(removed))
        assert split_words(row.text) == [
            word
            for pos, word in enumerate(split_words(texts[row.doc_id]))
            if pos not in removed
        ]


def test_aligns_edited_passage_to_exact_boundaries(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    passage = make_random_words("passage", 120)
    edited = replace_words(passage, {6, 30, 113})
    edited[55:57], edited[80:80] = [], ["three", "new", "words"]
    rows = [
        (1, make_random_words(1, 10) + passage + make_random_words(2, 10)),
        (2, make_random_words(3, 25) + edited + make_random_words(4, 5)),
    ]
    alignments_df = PassageFinder().alignments(
        documents(spark, [(doc_id, " ".join(words)) for doc_id, words in rows])
    )
    assert collect_row_counts(alignments_df, "*") == {
        (2, 1, 25, 146, 10, 130, 8, 25, 146): 1
    }


def test_finds_all_passages_within_max_edit_distance(spark):
    # The passages and their edits are synthetic test data.
    rng = random.Random(0)
    cases = [
        (120, range(7, 119, 8)),
        (101, range(4, 100, 5)),
        (50, range(3, 49, 5)),
        (50, range(1, 11)),
    ]
    for length in (50, 60, 100):
        cases += [
            (length, rng.sample(range(1, length - 1), length * edit_pct // 100))
            for edit_pct in (10, 15, 20) * 10
        ]
    negative_cases = [(50, range(3, 47, 4)), (49, [20])]
    rows = []
    for case_id, (length, edit_positions) in enumerate(cases + negative_cases, 1):
        passage = make_random_words(("passage", case_id), length)
        for doc_id, words in (
            (-case_id, passage),
            (case_id, replace_words(passage, edit_positions, case_id)),
        ):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        make_random_words(("before", doc_id), 30)
                        + words
                        + make_random_words(("after", doc_id), 30)
                    ),
                )
            )
    matched_rows = (
        PassageFinder()
        .cut(documents(spark, rows))
        .filter("n_repeated_words > 0")
        .collect()
    )
    assert sorted(row.doc_id for row in matched_rows) == list(range(1, len(cases) + 1))
    assert all(
        30 <= start and end <= 30 + cases[row.doc_id - 1][0]
        for row in matched_rows
        for start, end in row.passages
    )


def test_finds_passage_when_its_fragments_appear_earlier(spark):
    passage = make_random_words("parts", 60)
    texts = [passage[:40], passage[20:], passage, make_random_words(1, 9) + passage]
    result_df = PassageFinder().cut(documents(spark, enumerate(map(" ".join, texts))))
    assert result_df.filter("doc_id = 3").select(
        "passages", "source_ids"
    ).collect() == [([(9, 69)], [0, 1])]


def test_finds_exact_repeat_when_shorter_excerpt_appears_first(spark):
    # The passages and their excerpts are synthetic test data.
    texts, expected = [], {}
    for case_id, (length, offset) in enumerate(
        [(50, 0), (50, 1), (51, 1), (55, 3)] * 10
    ):
        passage = make_random_words(("quoted", case_id), length)
        for words in (passage[offset : offset + 49], passage, passage):
            texts.append(
                make_random_words(("before", len(texts)), 9)
                + words
                + make_random_words(("after", len(texts)), 9)
            )
        expected[len(texts) - 1] = [(9, 9 + length)]
    result_df = PassageFinder().cut(documents(spark, enumerate(map(" ".join, texts))))
    matched_rows = result_df.filter("n_repeated_words > 0").collect()
    assert {row.doc_id: row.passages for row in matched_rows} == expected
    assert all(row.doc_id - 1 in row.source_ids for row in matched_rows)


def test_adjacent_short_matches_from_different_sources_do_not_form_passage(spark):
    texts = [
        make_sentence(1, 30),
        make_sentence(2, 30),
        f"{make_sentence(1, 30)} {make_sentence(2, 30)}",
    ]
    assert PassageFinder().alignments(documents(spark, enumerate(texts))).isEmpty()


def test_handles_minimum_passage_length_and_edge_case_rows(spark):
    passage_words = make_random_words("fifty", 50)
    long_text = make_sentence("long", 100_000)
    passage = " ".join(passage_words)
    too_short = " ".join(passage_words[1:])
    cases = [
        ((-1, passage), (passage, 0)),
        ((2, f" before\n{passage.upper()} \tafter\n"), (" before\nafter\n", 50)),
        ((3, too_short), (too_short, 0)),
        ((4, None), (None, 0)),
        ((5, ""), ("", 0)),
        ((None, passage), (passage, 0)),
        ((6, long_text), (long_text, 0)),
        ((7, f"{long_text} end"), ("end", 100_000)),
        ((8, "again " * 203), ("again " * 203, 0)),
        ((9, "again " * 301), ("", 301)),
    ]
    rows = [row for row, _ in cases] + [(-1, passage), (3, "a lesser text")]
    result_df = PassageFinder().cut(
        corpus.with_clashing_columns(documents(spark, rows), "passages", "words")
    )
    expected = Counter((doc_id, *result, "mine") for (doc_id, _), result in cases)
    assert (
        collect_row_counts(result_df, "doc_id", "text", "n_repeated_words", "start")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert PassageFinder().cut(documents(spark, [])).isEmpty()
