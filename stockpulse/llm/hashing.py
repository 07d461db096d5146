"""Word and word-sequence hashes of whole Arrow text columns.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z on request.  All texts of a batch
are hashed together with NumPy: one pass over the bytes builds a running
polynomial sum modulo 2**64, and the hash of any word is a difference of two
sums.  No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds the
# arrays held at a time; one longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# White space and every other ASCII character that is no letter or digit.
MARKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_BASE = 0x9E3779B97F4A7C15 | 1
_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_STEP_VALUES = _rng.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, SLICE_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class WordSlice:
    """Words of consecutive texts.

    ``data`` holds the bytes of all texts and ``bounds`` where each begins
    (with the end as last entry).  Word ``w`` spans bytes ``starts[w]`` to
    ``ends[w]`` and hashes to ``hashes[w]``; text ``i`` has the words
    ``first[i]`` to ``first[i + 1]``.
    """

    row: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans."""
        return _span_hashes(self.sums, starts, ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's offsets; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    n = len(texts)
    bounds = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8) if n else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def word_slices(texts: pa.Array, lower: bool, breaks: np.ndarray = SPACES) -> Iterator[WordSlice]:
    """All texts of an Arrow column in slices of bounded size, whole texts only.

    ``breaks`` tells for each byte whether it separates words.
    """
    data, bounds = text_bytes(texts)
    row, n = 0, len(bounds) - 1
    while row < n:
        stop = int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), n)
        yield _words(row, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row], lower, breaks)
        row = stop


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    back = _power_table(pow(_BASE, -1, 2**64), len(sums))
    return mix((sums[ends] - sums[starts]) * back[starts])


def _words(row: int, data: np.ndarray, bounds: np.ndarray, lower: bool, breaks: np.ndarray) -> WordSlice:
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    np.cumsum(values * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    return WordSlice(row, data, bounds, starts, ends, _span_hashes(sums, starts, ends),
                     np.searchsorted(starts, bounds), sums)


def windows(words: WordSlice, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within one text, and the first word of each run."""
    total = len(words.hashes)
    if total < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(total - n + 1, np.uint64)
    for k in range(n):
        h += words.hashes[k:total - n + 1 + k] * _STEP_VALUES[k]
    of = words.text_of_word()
    at = np.flatnonzero(of[:total - n + 1] == of[n - 1:])
    return mix(h[at]), at
