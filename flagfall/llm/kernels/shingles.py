"""Shingle sets, MinHash signatures, Chosen Path tree traversal, and exact Jaccard comparison."""

import math
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from flagfall.llm.kernels.arrays import (
    GOLDEN_RATIO,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    is_run_start,
    uniform,
)
from flagfall.llm.kernels.words import RollingHash, Words

SIGNATURE_SIZE = 128

_PERMUTATIONS = mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct ``width``-word shingles, and per-text offsets.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = Words.split(texts)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    shingles = RollingHash(words.hashes).spans(
        starts, starts + np.repeat(np.minimum(words.counts, width), counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = is_run_start(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(distinct_mask)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_fingerprints(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a 128-bit fingerprint of each non-empty set. Equal sets have equal fingerprints."""
    return np.column_stack(
        [np.add.reduceat(shingles, starts), np.add.reduceat(mix64(shingles), starts)]
    )


def compute_minhash_signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute each non-empty set's MinHash signature, keeping 16 bits for each of 128 permutations."""
    odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
    min_hashes = np.column_stack(
        [np.minimum.reduceat(odd_hashes * factor, starts) for factor in _PERMUTATIONS]
    )
    return (min_hashes >> 1).astype(np.uint16)


def compute_signature_bits(texts: pa.Array, width: int) -> np.ndarray:
    """Compute each text's 1-bit MinHash signature, packed into two 64-bit integers. Texts with no words get zeros.

    Texts with a Jaccard similarity of ``J`` differ in about ``(1 - J) / 2`` of the bits (Li and König, 2010).
    """
    hashes, offsets = build_shingle_sets(texts, width)
    has_words = np.diff(offsets) > 0
    bits = np.zeros((len(texts), SIGNATURE_SIZE), bool)
    bits[has_words] = mix64(
        compute_minhash_signatures(hashes, offsets[:-1][has_words]).astype(np.uint64)
    ) & np.uint64(1)
    return np.packbits(bits, axis=1).view(np.int64)


def descend_trees(
    nodes: np.ndarray,
    set_indices: np.ndarray,
    signatures: np.ndarray,
    threshold: float,
    levels: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes that sets reach ``levels`` below ``nodes``, and the index in ``nodes`` of each one's ancestor.

    ``set_indices`` maps each node to its set's row in ``signatures``. The signature positions that a node
    branches on depend only on its id, so sets in the same node branch consistently across tasks. Each
    node samples ``1 / threshold`` positions on average, so the expected number of nodes shared by a pair
    at the threshold does not decrease with depth.
    """
    ancestors = np.arange(len(nodes))
    for _ in range(levels):
        branch_counts = (1 / threshold + uniform(mix64(nodes))).astype(np.int64)
        ancestors = np.repeat(ancestors, branch_counts)
        branch_hashes = mix64(
            np.repeat(nodes, branch_counts)
            + concat_ranges(1, branch_counts).view(np.uint64) * GOLDEN_RATIO
        )
        nodes = mix64(
            branch_hashes
            ^ signatures[set_indices[ancestors], branch_hashes % SIGNATURE_SIZE]
        )
    return nodes, ancestors


def min_agreement(threshold: float) -> int:
    """Return how many signature positions a candidate pair must match: four standard deviations below the mean."""
    mean = SIGNATURE_SIZE * threshold
    return math.floor(mean - 4 * math.sqrt(mean * (1 - threshold)))


def num_trees_for_recall(threshold: float, recall: float, depth: int) -> int:
    """Return the number of trees needed for a pair at the threshold to collide at ``depth`` with probability ``recall``."""
    agreements = np.arange(max(min_agreement(threshold), 1), SIGNATURE_SIZE + 1)
    binomial_coeffs = np.array(
        [math.comb(SIGNATURE_SIZE, agreement) for agreement in agreements], float
    )
    agreement_probs = (
        binomial_coeffs
        * threshold**agreements
        * (1 - threshold) ** (SIGNATURE_SIZE - agreements)
    )
    if recall >= agreement_probs.sum():
        raise ValueError(
            f"Signatures allow a recall of less than {agreement_probs.sum():.5f} at this threshold."
        )
    extra_branch_prob, min_branches = math.modf(1 / threshold)
    collision_probs = np.ones(len(agreements))
    for _ in range(depth):
        miss_probs = 1 - collision_probs * agreements / SIGNATURE_SIZE
        collision_probs = 1 - miss_probs**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * miss_probs
        )
    return next(
        n_trees
        for n_trees in count(1)
        if agreement_probs @ (1 - (1 - collision_probs) ** n_trees) >= recall
    )


def similar_signatures(signatures: np.ndarray, threshold: float) -> np.ndarray:
    return (signatures[:, None] == signatures).sum(axis=2, dtype=np.uint8) >= max(
        min_agreement(threshold), 1
    )


def similar_sets(
    shingles: np.ndarray, offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets whose exact Jaccard similarity is at least ``threshold``."""
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    is_shared = ~is_first
    is_shared[:-1] |= is_shared[1:]
    rows = parent_indices(sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    block_width = _MATRIX_CELLS // len(sizes)
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(columns // block_width)), len(columns)]
    ):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sizes)
    ratio = Fraction(threshold).limit_denominator(10_000)
    return ratio.denominator * intersection_sizes >= ratio.numerator * (
        sizes[:, None] + sizes - intersection_sizes
    )


def min_reachable_ids(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum id in each id's connected component. ``adjacency`` must be symmetric with a true diagonal."""
    order = np.argsort(ids)
    ranks = np.argsort(order).astype(np.int32)
    while True:
        min_ranks = np.where(adjacency, ranks, np.int32(len(ids))).min(axis=1)
        if np.array_equal(min_ranks, ranks):
            return ids[order[ranks]]
        ranks = min_ranks[order[min_ranks]]
