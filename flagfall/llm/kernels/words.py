"""Split a batch of texts into 64-bit word hashes without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flagfall.llm.kernels.arrays import (
    GOLDEN_RATIO,
    from_binary,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_INVERSE_BASE = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the character range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | in_range(data, "A", "Z").view(np.uint8) * np.uint8(32)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    first_blocks = block_view[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
    hashes = mix64(first_blocks) + lengths.view(np.uint64) * GOLDEN_RATIO
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_block_counts = (lengths[long_spans] - 1) >> 3
        span_indices = np.repeat(long_spans, extra_block_counts)
        offsets = concat_ranges(1, extra_block_counts) << 3
        blocks = block_view[starts[span_indices] + offsets] & _BYTE_PREFIX_MASKS.take(
            lengths[span_indices] - offsets, mode="clip"
        )
        block_hashes = mix64(mix64(blocks) + offsets.view(np.uint64))
        hashes[long_spans] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_block_counts)[:-1]
        )
    return hashes


class RollingHash:
    """Karp-Rabin fingerprints of a sequence's windows, in constant time per window regardless of width."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values), GOLDEN_RATIO))
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), _INVERSE_BASE)),
            out=self._prefixes[1:],
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the fingerprint of every sliding window of ``width`` values."""
        sums = self._prefixes[width:] - self._prefixes[:-width]
        return mix64(sums * self._powers[: len(sums)])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts]) * self._powers[starts]
        )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in flat arrays. Null texts have no words."""

    data: np.ndarray
    """The texts' UTF-8 bytes, with each text terminated by a newline."""
    byte_offsets: np.ndarray
    """Start offset of each text in ``data``."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    """Start offset of each text in ``starts``, ``ends`` and ``hashes``."""

    @classmethod
    def split(cls, texts: pa.Array, lower: bool = True) -> "Words":
        """Split texts on ASCII whitespace, lowercasing A-Z unless ``lower`` is false."""
        data, byte_offsets = _to_newline_terminated_bytes(texts)
        return cls._of(
            lower_ascii(data) if lower else data, byte_offsets, ~is_space(data)
        )

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Extract search terms by applying Unicode lowercasing and splitting on ASCII whitespace and punctuation."""
        data, byte_offsets = _to_newline_terminated_bytes(pc.utf8_lower(texts))
        return cls._of(
            data,
            byte_offsets,
            in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80),
        )

    @classmethod
    def _of(
        cls, data: np.ndarray, byte_offsets: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = bounds[0::2].copy()
        ends = bounds[1::2].copy()
        hashes = hash_spans(data, starts, ends - starts)
        return cls(
            data,
            byte_offsets,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, byte_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def grams(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and start index in ``hashes`` of every ``width``-word n-gram within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        ngram_starts = concat_ranges(self.offsets[:-1], counts)
        return (
            RollingHash(self.hashes).windows(width)[ngram_starts],
            parent_indices(counts),
            ngram_starts,
        )


def _to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty_string = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return from_binary(
        pc.binary_join_element_wise(texts.fill_null(""), empty_string, newline),
        np.uint8,
    )
