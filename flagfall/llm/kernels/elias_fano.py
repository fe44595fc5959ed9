"""Elias-Fano coding of a non-decreasing sequence, with constant-time random access.

For ``n`` values up to ``u``, each value's low ``log2(u / n)`` bits are stored verbatim. The high
parts are unary-coded in a bit vector, in which element ``i`` sets bit ``high + i``. This takes at
most ``2 + ceil(log2(u / n))`` bits per value. Reading element ``i`` requires finding the vector's
``i``-th set bit (*select*), so the position of every 256th set bit is stored as a sampled index.
"""

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_EVERY = 256
_HEADER = struct.Struct("<IIB")


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        count = len(values)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs values in ascending order.")
        low_width = (
            min(max((int(values[-1]) // count).bit_length() - 1, 0), 63) if count else 0
        )
        low_bits = np.empty((count, low_width), np.uint8)
        for bit in range(low_width):
            low_bits[:, bit] = (values >> np.uint64(bit)) & np.uint64(1)
        set_bits = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        high_bits = np.zeros(set_bits[-1] + 1 if count else 0, np.uint8)
        high_bits[set_bits] = 1
        lows, highs = (
            np.packbits(bits, bitorder="little") for bits in (low_bits, high_bits)
        )
        return cls(
            count, low_width, set_bits[::SAMPLE_EVERY].astype("<u4"), lows, highs
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the elements in ``[start, stop)``, decoding only the bits between the enclosing samples."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"Elements {start} to {stop} are not among {self.count}.")
        if start == stop:
            return np.zeros(0, np.uint64)
        start_sample, n_skipped = divmod(start, SAMPLE_EVERY)
        end_sample = -(-stop // SAMPLE_EVERY)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        set_bits = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.highs, start_bit, end_bit))[
                n_skipped : n_skipped + stop - start
            ]
        )
        values = (set_bits - np.arange(start, stop)).astype(np.uint64) << np.uint64(
            self.low_width
        )
        low_bits = _unpack_bits(
            self.lows, start * self.low_width, stop * self.low_width
        ).reshape(stop - start, self.low_width)
        return values | low_bits @ (
            np.uint64(1) << np.arange(self.low_width, dtype=np.uint64)
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, len(self.highs), self.low_width)
        return b"".join(
            [header, self.samples.tobytes(), self.lows.tobytes(), self.highs.tobytes()]
        )

    @classmethod
    def read(cls, buffer: bytes, offset: int = 0) -> tuple["EliasFano", int]:
        """Deserialize the ``to_bytes`` output at ``offset``, returning the sequence and the offset after it."""
        count, high_bytes, low_width = _HEADER.unpack_from(buffer, offset)
        offset += _HEADER.size
        arrays = []
        n_samples = -(-count // SAMPLE_EVERY)
        low_bytes = -(-count * low_width // 8)
        for dtype, length in (
            ("<u4", n_samples),
            ("u1", low_bytes),
            ("u1", high_bytes),
        ):
            arrays.append(np.frombuffer(buffer, dtype, length, offset))
            offset += arrays[-1].nbytes
        return cls(count, low_width, *arrays), offset


def _unpack_bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-end // 8)], bitorder="little")[
        start % 8 :
    ][: end - start]
