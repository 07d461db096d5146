"""Quality rules on how well a document compresses.

Repetitive text compresses too well and noise hardly at all.  The ratio of
natural text grows with its length, so the limits do too.  Fixed chunks find
documents in which long good parts hide repetitive or random ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from stockpulse.llm.hashing import WordSlice, mix, windows, word_slices
from stockpulse.llm.tables import row_filter

LEVEL = 3
# Up to so many bytes: lowest and highest ratio of raw to compressed size.  The
# lowest lies midway between random letters and digits, cut into words, and the
# least compressible prose of that length.  Up to 192 bytes the two overlap.
BANDS = [(192, 0.0, 2.6), (256, 1.14, 2.6), (384, 1.25, 2.6), (512, 1.3, 2.6),
         (768, 1.34, 3.0), (1024, 1.42, 3.0), (1536, 1.49, 3.0), (2048, 1.56, 3.0), (4096, 1.6, 3.5),
         (8192, 1.68, 3.5), (16384, 1.73, 4.0), (32768, 1.78, 4.0), (float("inf"), 1.78, 5.0)]
CHUNK_BYTES = 2048
CHUNK_BAND = (1.56, 3.5)
# A document may have this share of its bytes in chunks outside the band.
STRAY_CHUNKS = 1 / 3

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CHARACTERS = np.arange(256) & 0xC0 != 0x80

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ratio double")


def _sum_by(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(keys: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which (key, text) occur more than once, and which are not the first of theirs."""
    keys = keys ^ mix(of.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    later[order[1:][same]] = True
    return any_, later


def _duplicate_lines(words: WordSlice) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    breaks = np.flatnonzero(words.data == 0x0A)
    starts = np.unique(np.concatenate([words.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(words.data)]
    ends = np.minimum(np.append(starts[1:], len(words.data)), len(words.data))
    ends = ends - (words.data[ends - 1] == 0x0A)
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    of = np.searchsorted(words.bounds, starts, "right") - 1
    _, later = _repeated(words.span_hashes(starts, ends), of)
    return np.bincount(of[later], minlength=len(words.bounds) - 1)


def _repeat_words(words: WordSlice) -> np.ndarray:
    """Words inside windows that the same text has at least twice."""
    keys, at = windows(words, REPEAT_WINDOW)
    repeated, _ = _repeated(keys, words.text_of_word()[at])
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, at[repeated], 1)
    np.add.at(cover, at[repeated] + REPEAT_WINDOW, -1)
    return _sum_by(np.cumsum(cover[:-1]) > 0, words.first)


def _band(size: int) -> tuple[float, float]:
    return next((low, high) for most, low, high in BANDS if size <= most)


def in_band(text: bytes, compress) -> tuple[float, bool]:
    """The compression ratio of a text, and whether it and its chunks are within limits."""
    if not text:
        return 0.0, False
    ratio = len(text) / len(compress(text))
    low, high = _band(len(text))
    if not low <= ratio <= high:
        return ratio, False
    stray = 0
    for chunk in (text[i:i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES) if len(text) > CHUNK_BYTES):
        low, high = CHUNK_BAND if len(chunk) == CHUNK_BYTES else _band(len(chunk))
        if not low <= len(chunk) / len(compress(chunk)) <= high:
            stray += len(chunk)
    return ratio, stray <= STRAY_CHUNKS * len(text)


def judge(texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """Statistics and verdict of each text, in order, with the columns of ``SCHEMA``."""
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    for words in word_slices(texts, lower=False):
        n_words, repeats = words.counts, _repeat_words(words)
        lengths = _sum_by(_CHARACTERS[words.data], np.stack([words.starts, words.ends], 1).ravel())[::2]
        raw = words.data.tobytes()
        failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
        bands = [in_band(raw[a:b], compress) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        ratio, fits = (np.array(x) for x in zip(*bands))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
            n_words, _sum_by(lengths, words.first), _sum_by(_SYMBOLS[words.data], words.bounds),
            _duplicate_lines(words), repeats, failed, fits & ~failed, ratio)], names)


def quality_report(docs: DataFrame) -> DataFrame:
    """doc_id, word statistics, compression ratio and verdict of every document.

    A NULL text counts as empty and fails.  Every row is judged on its own, so
    repeated rows get equal verdicts and a NULL doc_id is passed on.
    """

    def run(batches):
        for batch in batches:
            row = 0
            for found in judge(batch.column(1)):
                ids = batch.column(0).slice(row, found.num_rows)
                yield pa.RecordBatch.from_arrays([ids, *found.columns], ["doc_id", *found.schema.names])
                row += found.num_rows

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {SCHEMA}")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    return row_filter(docs, lambda texts: np.concatenate(
        [found["kept"].to_numpy(zero_copy_only=False) for found in judge(texts)]))
