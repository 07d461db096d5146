"""Elias-Fano code for a non-decreasing sequence of integers.

Each value splits into ``low_bits`` low bits, stored as they are, and a high
part, stored as the gaps of a bit string with one set bit per value.  That
takes about 2 + log2(largest / count) bits a value.  The position of every
``STEP``-th set bit is kept, so one value is found by reading a few bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEP = 256
_SET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1)


@dataclass
class EliasFano:
    """``count`` values; ``low`` and ``high`` are packed bits, ``marks`` the sampled positions."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    marks: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        values = values.astype(np.int64)
        bits = max(0, int(values[-1]) // n).bit_length() - 1 if n else 0
        bits = max(bits, 0)
        low = (values[:, None] >> np.arange(bits)) & 1
        ones = (values >> bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::STEP].astype("<u4"))

    def select(self, i: int) -> int:
        """Value ``i``, read from the nearest mark on."""
        at, left = int(self.marks[i // STEP]), i % STEP
        byte = at // 8
        left += int(_SET_BITS[self.high[byte] & ((1 << at % 8) - 1)])
        while left >= (n := int(_SET_BITS[self.high[byte]])):
            left, byte = left - n, byte + 1
        bit = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))[left]
        first = i * self.low_bits
        span = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        low = span >> first % 8 & (1 << self.low_bits) - 1
        return (byte * 8 + int(bit) - i) << self.low_bits | low

    def values(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Values ``start`` to ``stop``, read from the nearest mark on; all by default."""
        stop = self.count if stop is None else stop
        if start >= stop:
            return np.zeros(0, np.int64)
        mark, end = start // STEP, (stop - 1) // STEP + 1
        first = int(self.marks[mark]) // 8
        last = int(self.marks[end]) // 8 + 1 if end < len(self.marks) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[first:last], bitorder="little")) + 8 * first
        ones = ones[ones >= self.marks[mark]][start - mark * STEP:][:stop - start]
        at = start * self.low_bits
        bits = np.unpackbits(self.low[at // 8:(stop * self.low_bits + 7) // 8], bitorder="little")
        bits = bits[at % 8:][:(stop - start) * self.low_bits].reshape(stop - start, self.low_bits)
        low = bits.astype(np.int64) @ (1 << np.arange(self.low_bits))
        return (ones - np.arange(start, stop)) << self.low_bits | low
