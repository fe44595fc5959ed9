import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from flagfall.llm import plans
from flagfall.llm.kernels.gru import PADDING, BidirectionalGru
from flagfall.llm.language import LanguageIdentifier, Training
from flagfall.llm.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import collect_row_counts, documents

# Two synthetic languages with identical letter frequencies, distinguishable only by letter order.
SYLLABLES = {"up": ["abc", "def", "ghi"], "down": ["cba", "fed", "ihg"]}


def make_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rows = [
        (i, make_text(language, 30, i), language)
        for i in range(20)
        for language in SYLLABLES
    ]
    edge_cases = [
        (None, make_text("up", 1), "up"),
        (1, None, "void"),
        (2, "123", "digits"),
        (3, "unlabelled", None),
    ]
    labelled_df = corpus.with_clashing_columns(
        documents(spark, rows + edge_cases), "rank"
    )
    return LanguageIdentifier.fit(labelled_df, Training(steps=80))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalGru.random(3, 3, rng, np.float64)
    windows = rng.integers(0, 4, (7, 5)).astype(np.uint8)
    labels = rng.integers(0, 3, 5)
    windows[5:, 0] = PADDING

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[:, labels, np.arange(5)][windows != PADDING]
        ).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        base_loss = compute_loss()
        delta = rng.normal(0, 1e-7, parameter.shape)
        parameter += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        parameter -= delta


def test_gru_ignores_padding_and_uses_both_directions():
    network = BidirectionalGru.random(4, 2, np.random.default_rng(1), np.float64)
    original, padded, modified = (
        np.frombuffer(text, np.uint8)[:, None]
        for text in (b"abc", b"abc\xff\xff", b"axc")
    )
    assert network.probabilities(padded)[:3] == pytest.approx(
        network.probabilities(original)
    )
    assert (network.probabilities(modified) != network.probabilities(original)).all()


def test_plan_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs_df = read_table(spark, medium_dir, "documents")
    predictions_df = plans.document_languages(spark, medium_dir)
    rows = predictions_df.join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98

    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    relabelled_df = docs_df.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    ).repartition(3)
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    rerun_scores = dict(
        plans.document_languages(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert rerun_scores == pytest.approx({row.doc_id: row.score for row in rows})


def test_handles_edge_case_rows_and_scores_full_text(spark, identifier):
    mostly_down = f"{make_text('up', 20_000)} {make_text('down', 80_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, make_text("up", 9).upper()),
        (4, mostly_down),
        (4, mostly_down),
    ]
    docs_df = corpus.with_clashing_columns(documents(spark, rows), "lang_pred")
    predictions_df = identifier.identify(docs_df)
    assert identifier.languages == ("down", "up")
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (None, "up"),
        (4, "down"),
        (4, "down"),
    ]
    assert collect_row_counts(predictions_df, "doc_id", "lang_pred") == Counter(
        expected
    )
    scores = dict(predictions_df.select("doc_id", "score").collect())
    assert scores == pytest.approx({1: 0, 2: 0, 3: 0, None: 1, 4: 0.8}, abs=0.04)

    assert identifier.keep_identified(docs_df).columns == docs_df.columns
    assert collect_row_counts(
        identifier.keep_identified(docs_df), "doc_id", "score"
    ) == {(None, "mine"): 1, (4, "mine"): 2}
    assert collect_row_counts(
        identifier.keep_identified(docs_df, min_score=0.9), "doc_id"
    ) == {(None,): 1}


def test_handles_unlabelled_and_empty_input(spark, identifier):
    unlabelled_df = documents(spark, [(1, "words"), (2, "...")])
    untrained = LanguageIdentifier.fit(unlabelled_df)
    assert collect_row_counts(
        untrained.identify(unlabelled_df), "lang_pred", "score"
    ) == {("und", 0.0): 2}
    assert collect_row_counts(untrained.keep_identified(unlabelled_df), "doc_id") == {
        (1,): 1
    }
    assert identifier.identify(documents(spark, [])).isEmpty()
