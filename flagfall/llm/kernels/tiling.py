"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict, deque

import numpy as np

from flagfall.llm.kernels.arrays import lengths_to_offsets
from flagfall.llm.kernels.words import RollingHash


class _MarkedSequence:
    """A word sequence in which positions covered by a tile are marked."""

    def __init__(self, words: np.ndarray):
        self._hash = RollingHash(words)
        self.marked = np.zeros(len(words), bool)

    def open_windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start positions and fingerprints of the windows with no marked words."""
        cumulative_marks = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts.tolist(), self._hash.spans(starts, starts + length).tolist()

    def is_open(self, start: int, length: int) -> bool:
        return not self.marked[start : start + length].any()


def find_greedy_tiles(
    item_words: np.ndarray, text_words: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (item start, text start, length), ordered by descending length and then by item start.

    Each pass finds the longest common run of unmarked words and marks all non-overlapping matches of
    that length. The length is found by binary search using fingerprints, so that repetitive texts
    don't produce a match for every pair of positions.
    """
    item = _MarkedSequence(item_words)
    text = _MarkedSequence(text_words)

    def has_match(length: int) -> bool:
        return not set(item.open_windows(length)[1]).isdisjoint(
            text.open_windows(length)[1]
        )

    tiles = []
    max_length = min(len(item_words), len(text_words))
    while max_length >= min_match and has_match(min_match):
        length, probe_length = min_match, max_length
        while length < max_length:
            length, max_length = (
                (probe_length, max_length)
                if has_match(probe_length)
                else (length, probe_length - 1)
            )
            probe_length = (length + max_length + 1) // 2
        text_starts_by_hash = defaultdict(deque)
        for start, fingerprint in zip(*text.open_windows(length)):
            text_starts_by_hash[fingerprint].append(start)
        for start, fingerprint in zip(*item.open_windows(length)):
            while text_starts_by_hash.get(fingerprint) and item.is_open(start, length):
                text_start = text_starts_by_hash[fingerprint].popleft()
                item_span = item_words[start : start + length]
                text_span = text_words[text_start : text_start + length]
                if text.is_open(text_start, length) and np.array_equal(
                    item_span, text_span
                ):
                    item.marked[start : start + length] = text.marked[
                        text_start : text_start + length
                    ] = True
                    tiles.append((start, text_start, length))
        max_length = length - 1
    return tiles
