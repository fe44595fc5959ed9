import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flagfall.llm import plans
from flagfall.llm.components import connected_components
from flagfall.llm.kernels import shingles
from flagfall.llm.near_duplicates import ChosenPathJoin
from flagfall.operators.relational import BROADCAST_LIMIT_SETTING
from tests.llm import corpus
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    replace_words,
    make_random_words,
    make_sentence,
)


def brute_force_near_duplicates(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> Counter:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = corpus.split_words(corpus.lower_ascii(text))
        shingle_sets[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_root, max_root = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in component_ids.items()
    )


def test_plan_matches_brute_force(spark, medium_dir):
    assert collect_row_counts(
        plans.near_duplicates(spark, medium_dir), "*"
    ) == brute_force_near_duplicates(corpus.read_texts(medium_dir), 3, 85)


def test_splitting_large_groups_into_blocks_preserves_matches(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    rng = random.Random(3)
    base_words = make_random_words("base", 140)
    chain_words = make_random_words("chain", 100)
    texts = [
        replace_words(
            base_words, rng.sample(range(140), rng.randint(0, 6)), rng.randrange(3)
        )
        for _ in range(150)
    ]
    for step in range(40):
        texts.append(
            chain_words := replace_words(chain_words, rng.sample(range(100), 2), step)
        )
    texts += [
        make_random_words("shared", 70) + make_random_words(i // 2, 30) + [f"tail{i}"]
        for i in range(60)
    ]
    rng.shuffle(texts)
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}
    join = ChosenPathJoin(
        shingle_words=3, threshold=0.85, leaf_size=8, block_documents=16
    )
    assert collect_row_counts(
        join.groups(documents(spark, texts.items())), "*"
    ) == brute_force_near_duplicates(texts, 3, 85)


def test_cross_block_comparison_prunes_templated_pages_that_cannot_match(
    spark, monkeypatch
):
    texts = {
        i: " ".join(make_random_words("template", 182) + make_random_words(i, 19))
        for i in range(120)
    }
    texts |= {200 + i: f"{texts[i]} {make_sentence(('more', i), 20)}" for i in range(3)}
    texts |= {i: f"{texts[i]} {make_sentence(('own', i), 15)}" for i in range(3)}
    compared_ids = []
    original_compare_blocks = ChosenPathJoin._compare_blocks

    def spy_compare_blocks(self, df, *keys):
        compared_ids.append({row.doc_id for row in df.select("doc_id").collect()})
        return original_compare_blocks(self, df, *keys)

    monkeypatch.setattr(ChosenPathJoin, "_compare_blocks", spy_compare_blocks)
    join = ChosenPathJoin(shingle_words=3, threshold=0.85, block_documents=16)
    assert collect_row_counts(
        join.groups(documents(spark, texts.items())), "*"
    ) == brute_force_near_duplicates(texts, 3, 85)
    assert compared_ids == [set(texts), {0, 1, 2, 200, 201, 202}]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = make_random_words("edge", 102)
    long_doc_words = make_random_words("long", 150_000)
    texts = {
        -5: " ".join(words),
        2: " ".join(words[:87]),
        3: " ".join(words[16:]),
        4: None,
        5: "",
        6: " \n\t",
        7: "Two WORDS",
        8: "two\x0bwords ",
        9: "ÉCOLE",
        10: "école",
        11: " ".join(long_doc_words),
        2**62: " ".join(long_doc_words[5:]),
    }
    extra_rows = [
        (7, "Two WORDS"),
        (8, "a lesser text"),
        (None, "two words"),
        (None, None),
    ]
    docs_df = corpus.with_clashing_columns(
        documents(spark, [*texts.items(), *extra_rows]), "component_id", "root"
    )
    join = ChosenPathJoin(shingle_words=3, threshold=0.85)
    expected = brute_force_near_duplicates(texts, 3, 85)
    assert {
        (2, 85, -5, False),
        (3, 84, 3, True),
        (8, 1, 7, False),
        (10, 1, 10, True),
    } <= set(expected)
    assert collect_row_counts(join.groups(docs_df), "*") == expected + Counter(
        [(None, 1, None, True), (None, 0, None, True)]
    )

    deduplicated_df = join.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = -5, 3, 4, 5, 6, 7, 9, 10, 11, None, None
    assert collect_row_counts(deduplicated_df, "doc_id", "kept") == Counter(
        (doc_id, "mine") for doc_id in expected_ids
    )


def test_empty_input_returns_no_groups(spark):
    assert ChosenPathJoin().groups(documents(spark, [])).isEmpty()


def test_trees_achieve_target_recall_at_threshold():
    n_pairs = 400
    texts = [
        text
        for seed in range(n_pairs)
        for text in (make_sentence(seed, 100), make_sentence(seed, 80))
    ]
    hashes, offsets = shingles.build_shingle_sets(pa.array(texts), 1)
    n_trees = shingles.num_trees_for_recall(0.8, recall=0.95, depth=12)
    doc_indices = np.repeat(np.arange(len(texts)), n_trees)
    roots = (
        doc_indices // 2 * n_trees + np.tile(np.arange(1, n_trees + 1), len(texts))
    ).astype(np.uint64)
    nodes, root_indices = shingles.descend_trees(
        roots,
        doc_indices,
        shingles.compute_minhash_signatures(hashes, offsets[:-1]),
        0.8,
        12,
    )
    _, first_indices, counts = np.unique(nodes, return_index=True, return_counts=True)
    assert len(
        set(doc_indices[root_indices[first_indices[counts > 1]]] // 2)
    ) / n_pairs == pytest.approx(0.955, abs=0.035)
    with pytest.raises(ValueError, match="recall"):
        shingles.num_trees_for_recall(0.8, recall=1.0, depth=12)


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 130)],
        (7, 7),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 130), 999)
    ]
    assert collect_row_counts(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")), "*"
    ) == Counter(expected)
