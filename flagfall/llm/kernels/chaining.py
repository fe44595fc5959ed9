"""Minimizer seeding, collinear chaining with a Fenwick tree, and word-level alignment along a chain."""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice, product
from typing import NamedTuple

import numpy as np

from flagfall.llm.kernels.arrays import is_run_start
from flagfall.llm.kernels.words import Words

REACH = 64
"""Maximum number of words that ``align`` extends beyond a chain's outermost seeds."""

_MAX_GAP_EDITS = 12
_MAX_FRUITLESS_EDITS = 3


class Match(NamedTuple):
    """An exact match of consecutive words between a document and its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def compute_minimizers(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and position of each minimizer.

    A minimizer is a k-mer of ``width`` words with the smallest hash among ``width - 1`` consecutive k-mers.
    Identical passages select the same k-mers, and each selected k-mer overlaps the next.
    """
    hashes, text_indices, starts = words.grams(width)
    stride = width - 1
    n_windows = max(len(hashes) - stride + 1, 0)
    min_hashes = hashes[:n_windows].copy()
    for shift in range(1, stride):
        np.minimum(min_hashes, hashes[shift : shift + n_windows], out=min_hashes)
    min_hashes[text_indices[:n_windows] != text_indices[stride - 1 :]] = 0
    selected = np.zeros(len(hashes), bool)
    for shift in range(stride):
        selected[shift : shift + n_windows] |= (
            hashes[shift : shift + n_windows] == min_hashes
        )
    selected = np.flatnonzero(selected)
    hashes = hashes[selected]
    text_indices = text_indices[selected]
    starts = starts[selected]
    # A short repeating phrase ties for the minimum once per period. Downsample such runs to the minimally
    # overlapping k-mers plus the last one, which together cover the same words.
    periods = np.diff(starts, prepend=-width)
    indices = np.arange(len(starts))
    run_start_mask = is_run_start(hashes) | is_run_start(periods)
    index_in_run = indices - np.maximum.accumulate(indices * run_start_mask)
    keep_mask = (index_in_run % np.maximum(stride // periods, 1) == 0) | np.roll(
        run_start_mask, -1
    )
    return (
        hashes[keep_mask],
        text_indices[keep_mask],
        (starts - words.offsets[text_indices])[keep_mask],
    )


class _MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int):
        self._tree = [(-np.inf, -1)] * (size + 1)

    def raise_to(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], entry)
            index += index & -index

    def greatest(self, prefix_length: int) -> tuple[float, int]:
        best = self._tree[0]
        while prefix_length:
            best = max(best, self._tree[prefix_length])
            prefix_length -= prefix_length & -prefix_length
        return best


def score_chains(
    matches: Sequence[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and the index of its predecessor or -1.

    ``matches`` must be sorted by start. A chain's score is its matched word count minus ``gap_cost`` for each
    word skipped in either sequence. The gap cost separates into one term per match, so the best predecessor
    is a prefix maximum over the source positions of the matches that have ended. Runs in O(n log n).
    """
    source_ends = sorted(match.source_end for match in matches)
    by_end = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    tree = _MaxFenwickTree(len(matches))
    scores, predecessors = [], []
    for match in matches:
        while matches[by_end[-1]].end <= match.start:
            candidate = matches[index := by_end.pop()]
            entry = (
                scores[index] + gap_cost * (candidate.end + candidate.source_end),
                index,
            )
            tree.raise_to(bisect_left(source_ends, candidate.source_end), entry)
        value, index = tree.greatest(bisect_right(source_ends, match.source_start))
        gain = value - gap_cost * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def find_chains(matches: Sequence[Match], gap_cost: float) -> Iterator[list[Match]]:
    """Yield disjoint chains that cover all matches, highest score first."""
    scores, predecessors = score_chains(matches, gap_cost)
    visited = {-1}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    chain: Sequence[Match], words: np.ndarray, source: np.ndarray, min_identity: float
) -> Iterator[Alignment]:
    """Align the gaps of a chain and extend its ends, splitting it where a gap exceeds the edit budget."""

    def extend_ends(first: Match, last: Match, edits: int) -> Alignment:
        left = _extend_alignment(
            words[: first.start][::-1], source[: first.source_start][::-1], min_identity
        )
        right = _extend_alignment(
            words[last.end :], source[last.source_end :], min_identity
        )
        return Alignment(
            first.start - left[0],
            last.end + right[0],
            first.source_start - left[1],
            last.source_end + right[1],
            edits + left[2] + right[2],
        )

    first, last, edits = chain[0], chain[0], 0
    for match in chain[1:]:
        max_edits = min(
            allowed_edits(match.end - first.start, min_identity) - edits, _MAX_GAP_EDITS
        )
        document_gap = words[last.end : match.start]
        source_gap = source[last.source_end : match.source_start]
        gap_edits = edit_distance(document_gap.tolist(), source_gap.tolist(), max_edits)
        if gap_edits is None:
            yield extend_ends(first, last, edits)
            first, edits = match, 0
        else:
            edits += gap_edits
        last = match
    yield extend_ends(first, last, edits)


def allowed_edits(length: int, min_identity: float) -> int:
    return int((1 - min_identity) * length + 1e-9)


def find_passage_through_match(
    match: Match,
    words: np.ndarray,
    source: np.ndarray,
    min_words: int,
    min_identity: float,
) -> Alignment | None:
    """Return the best alignment containing ``match`` that satisfies ``min_words`` and ``min_identity``, or None.

    The alignment must start and end on matching words. Every split of the edits between the left and right
    extensions is tried, so no alignment shorter than ``2 * min_words`` is missed.
    """
    max_length = 2 * min_words - 1
    max_edits = allowed_edits(max_length, min_identity)
    flanks = [
        (
            words[: match.start][::-1][:max_length].tolist(),
            source[: match.source_start][::-1][: max_length + max_edits].tolist(),
        ),
        (
            words[match.end :][:max_length].tolist(),
            source[match.source_end :][: max_length + max_edits].tolist(),
        ),
    ]
    left_bounds, right_bounds = (
        _aligned_length_bounds(*flank, max_edits) for flank in flanks
    )
    lengths = np.add.outer(left_bounds, right_bounds) + match.length
    min_edits = np.add.outer(np.arange(len(left_bounds)), np.arange(len(right_bounds)))
    if not (
        (lengths >= min_words) & (min_edits <= (1 - min_identity) * lengths + 1e-9)
    ).any():
        return None
    best, best_score = None, -np.inf
    for left, right in product(
        *(_find_alignment_endpoints(*flank, max_edits) for flank in flanks)
    ):
        length = left[0] + match.length + right[0]
        edits = left[2] + right[2]
        if (
            length >= min_words
            and edits <= allowed_edits(length, min_identity)
            and length - 2 * edits > best_score
        ):
            span = match.start - left[0], match.end + right[0]
            source_span = match.source_start - left[1], match.source_end + right[1]
            best = Alignment(*span, *source_span, edits)
            best_score = length - 2 * edits
    return best


def _aligned_length_bounds(
    words: list[int], source: list[int], max_edits: int
) -> list[int]:
    """Return upper bounds on the aligned prefix length of ``words`` for 0, 1, 2, ... edits.

    The bounds hold because each word missing from ``source`` requires an edit.
    """
    remaining_counts = Counter(source)
    missing_positions = []
    for position, word in enumerate(words):
        if remaining_counts.get(word):
            remaining_counts[word] -= 1
        else:
            missing_positions.append(position)
            if len(missing_positions) > max_edits:
                return missing_positions
    return [*missing_positions, len(words)]


def _find_alignment_endpoints(
    words: list[int], source: list[int], max_edits: int
) -> list[tuple[int, int, int]]:
    """Return (length, source length, edits) for successively longer prefix alignments ending on a matching word."""
    endpoints = [(0, 0, 0)]
    for edits, wavefront in enumerate(
        islice(_wavefronts(words, source), max_edits + 1)
    ):
        for diagonal, max_offset in wavefront.items():
            for offset in range(max_offset, max(endpoints[-1][0], -diagonal), -1):
                if words[offset - 1] == source[offset + diagonal - 1]:
                    endpoints.append((offset, offset + diagonal, edits))
                    break
    return endpoints


def edit_distance(words: list[int], source: list[int], max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_edits``."""
    for edits, wavefront in enumerate(
        islice(_wavefronts(words, source), max_edits + 1)
    ):
        if wavefront.get(len(source) - len(words)) == len(words):
            return edits
    return None


def _extend_alignment(
    words: np.ndarray, source: np.ndarray, min_identity: float
) -> tuple[int, int, int]:
    """Return (length, source length, edits) for the highest-scoring prefix alignment."""
    best, best_score = (0, 0, 0), 0.0
    words_per_edit = 1 / max(1 - min_identity, 1e-9)
    for edits, wavefront in enumerate(
        _wavefronts(words[:REACH].tolist(), source[:REACH].tolist())
    ):
        for diagonal, offset in wavefront.items():
            score = offset + min(diagonal, 0) - words_per_edit * edits
            if score > best_score:
                best = (offset, offset + diagonal, edits)
                best_score = score
        if edits - best[2] >= _MAX_FRUITLESS_EDITS:
            break
    return best


def _wavefronts(words: list[int], source: list[int]) -> Iterator[dict[int, int]]:
    """Yield the furthest-reaching offset in ``words`` on each diagonal for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    wavefront = {0: 0}
    while wavefront:
        for diagonal, offset in wavefront.items():
            max_offset = min(len(words), len(source) - diagonal)
            while offset < max_offset and words[offset] == source[offset + diagonal]:
                offset += 1
            wavefront[diagonal] = offset
        yield wavefront
        next_wavefront = {}
        for diagonal, offset in wavefront.items():
            for next_diagonal, next_offset in (
                (diagonal, offset + 1),
                (diagonal - 1, offset + 1),
                (diagonal + 1, offset),
            ):
                if (
                    next_wavefront.get(next_diagonal, -1)
                    < next_offset
                    <= min(len(words), len(source) - next_diagonal)
                ):
                    next_wavefront[next_diagonal] = next_offset
        wavefront = next_wavefront
