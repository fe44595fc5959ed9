"""Term frequencies and a per-shard BM25 inverted index that excludes documents once they are used."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from flagfall.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    is_run_start,
)
from flagfall.llm.kernels.words import Words

# Standard BM25 parameters for term frequency saturation (K1) and length normalisation (B).
K1 = 1.2
B = 0.75


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms as 32-bit hashes, their frequencies, and per-text offsets."""
    words = Words.terms(texts)
    keys = parent_indices(words.counts).view(np.uint64) << np.uint64(
        32
    ) | words.hashes >> np.uint64(32)
    keys.sort()
    run_starts = np.flatnonzero(is_run_start(keys))
    return (
        keys[run_starts].astype(np.uint32),
        np.diff(run_starts, append=len(keys)),
        np.searchsorted(run_starts, words.offsets),
    )


def compute_idf(document_counts: np.ndarray, n_documents: int) -> np.ndarray:
    document_counts = np.minimum(document_counts, n_documents)
    return np.log1p(
        (n_documents - document_counts + 0.5) / (document_counts + 0.5)
    ).astype(np.float32)


def _weights(
    counts: np.ndarray, offsets: np.ndarray, idf: np.ndarray, mean_length: float
) -> np.ndarray:
    """Compute the BM25 weight of each term in each document."""
    length_norm = K1 * (
        1 - B + B * np.diff(lengths_to_offsets(counts)[offsets]) / mean_length
    )
    return (
        idf
        * counts
        * np.float32(K1 + 1)
        / (counts + np.repeat(length_norm.astype(np.float32), np.diff(offsets)))
    )


def _group_by_term(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the terms, and the start of each distinct term in that order."""
    pairs = np.empty(len(terms), [("place", "<i4"), ("term", "<u4")])
    pairs["place"], pairs["term"] = np.arange(len(terms), dtype=np.int32), terms
    pairs.view("<u8").sort()
    return pairs["place"].copy(), np.flatnonzero(is_run_start(pairs["term"]))


class InvertedIndex:
    """A BM25 inverted index that uses 16 bytes per posting, with little extra memory during construction."""

    def __init__(
        self,
        terms: np.ndarray,
        counts: np.ndarray,
        offsets: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
    ):
        """Build the index from the output of ``term_counts`` and each term's corpus-wide ``idf``."""
        sizes = np.diff(offsets)
        self._weights = _weights(counts, offsets, idf, mean_length)
        self._offsets = offsets.tolist()

        order, self._starts = _group_by_term(terms)
        self._lengths = np.diff(self._starts, append=len(terms))
        self._terms = np.empty(len(terms), np.int32)
        self._terms[order] = np.repeat(
            np.arange(len(self._starts), dtype=np.int32), self._lengths
        )
        self._posted_documents = np.repeat(
            np.arange(len(sizes), dtype=np.int32), sizes
        )[order]
        self._posted_weights = self._weights[order]
        self._unused_with = self._lengths.astype(np.int32)
        self.unused = np.ones(len(sizes), bool)

    def use(self, document: int) -> None:
        self.unused[document] = False
        self._unused_with[
            self._terms[self._offsets[document] : self._offsets[document + 1]]
        ] -= 1

    def neighbours(self, seed: int, query_terms: int) -> Iterator[tuple[int, float]]:
        """Yield (document, score) for unused documents matching an already used seed, highest score first.

        The query consists of the seed's highest-weighted terms that still occur in an unused document, so
        the result is empty only if no unused document shares a term with the seed.
        """
        seed_slice = slice(self._offsets[seed], self._offsets[seed + 1])
        terms = self._terms[seed_slice]
        available = self._unused_with.take(terms).nonzero()[0]
        if len(available) > query_terms:
            available = available[
                self._weights[seed_slice]
                .take(available)
                .argpartition(-query_terms)[-query_terms:]
            ]
        query = terms[available]
        postings = concat_ranges(self._starts[query], self._lengths[query])
        scores = np.bincount(
            self._posted_documents[postings],
            self._posted_weights[postings],
            len(self.unused),
        )
        scores *= self.unused
        while score := scores[best := int(scores.argmax())]:
            scores[best] = 0
            yield best, score
