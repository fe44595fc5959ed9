"""Tests for personal data (PII) detection. All names, numbers and credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from flagfall.llm import plans
from flagfall.llm.personal_data import find_personal_data
from flagfall.llm.weak_supervision import estimate_reliabilities
from tests.comparing import get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import documents, make_random_words, make_sentence


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 14 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = [*"0123456789", *".. --@@+()aé😀\n\x00"]
    fragments += [
        "255",
        "256",
        "007",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 555 010",
        "x.org",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)] + [
        "a@b.c+d@e.f_g@h.i",
        "1.2.3.4.5.6.7.8",
    ]
    spans_by_doc = dict(
        find_personal_data(documents(spark, enumerate(texts))).collect()
    )
    expected = [find_base_spans(text) for text in texts]
    assert (
        min(
            Counter(kind for spans in expected for kind, _, _ in spans)[kind]
            for kind in REFERENCE_RULES
        )
        > 50
    )
    assert [
        [span[:3] for span in spans_by_doc[doc_id] if span.base]
        for doc_id in range(len(texts))
    ] == expected


def test_plan_hashes_base_spans_and_adds_only_secrets(spark, medium_dir):
    texts = corpus.read_texts(medium_dir)
    result_df = plans.personal_data(spark, medium_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected = [
            ":".join(map(str, span)) for span in find_base_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == expected
        has_secret = re.search(
            r'(password=|token = ")[0-9a-f]{18}|AKIA\w{16}\b', texts[row.doc_id]
        )
        assert "secret" in row.spans or not has_secret


def test_labeling_functions_distinguish_pii_from_other_candidates(spark):
    cases = {
        "😀 Dear Maria Schmidt, welcome": [("name", "Maria Schmidt")],
        "she lives at 221 Baker Street now": [("address", "221 Baker Street")],
        "my ssn is 123-45-6789, call me at (555) 010-4477": [
            ("identifier", "123-45-6789"),
            ("identifier", "(555) 010-4477"),
        ],
        "password=hunter2hunter2": [("secret", "hunter2hunter2")],
        "call +1 (555) 010-4477 today": [("phone", "+1 (555) 010-4477")],
        "under the General Public License": [],
        "commit 9fceb02d0ae598e9 of 1999-2004, order 88812345": [],
        "card 4111 1111 1111 1112 and Blue Mountain": [],
    }
    spans_by_doc = dict(
        find_personal_data(documents(spark, enumerate(cases))).collect()
    )
    actual = {
        text: [(kind, text[start:end]) for kind, start, end, *_ in spans_by_doc[doc_id]]
        for doc_id, text in enumerate(cases)
    }
    assert actual == cases


def test_classifier_learns_context_not_covered_by_labeling_functions(spark):
    def make_name(seed) -> str:
        return " ".join(make_random_words(seed, 2)).title()

    texts = [
        f"witness Maria {make_random_words(i, 1)[0].title()} testified"
        for i in range(40)
    ]
    texts += [f"near {make_name(i + 100)} today" for i in range(40)]
    texts += [f"witness {make_name('unknown')} testified"]
    spans_by_doc = dict(
        find_personal_data(documents(spark, enumerate(texts))).collect()
    )
    assert [len(spans_by_doc[doc_id]) for doc_id in range(len(texts))] == [1] * 40 + [
        0
    ] * 40 + [1]


def test_expectation_maximisation_recovers_reliabilities():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(reliabilities, abs=0.02)


def test_returns_one_result_per_edge_case_row(spark):
    long_text = " ".join(
        [
            "x" * 300_000,
            "1 " * 100_000,
            "a-" * 100_000,
            make_sentence(1, 5000),
            "ann@example.org",
        ]
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "10.0.0.1"),
        (3, "a@b.cd"),
        (3, "a@b.cd"),
        (3, "other"),
        (4, long_text),
    ]
    results = find_personal_data(
        corpus.with_clashing_columns(documents(spark, rows), "spans", "kind")
    ).collect()
    assert Counter(
        (row.doc_id, *[span[:3] for span in row.spans]) for row in results
    ) == {
        (1,): 1,
        (2,): 1,
        (None, ("ip", 0, 8)): 1,
        (3, ("email", 0, 6)): 2,
        (3,): 1,
        (4, ("email", len(long_text) - 15, len(long_text))): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
