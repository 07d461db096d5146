"""Token ids of whole texts from a tokenizer file, at the speed of a table lookup.

The tokenizers here never join characters across white space, nor a letter and
a mark after it, so a text can be cut there and each distinct unit encoded
once.  Units repeat a great deal.  All units of about a megabyte of text are
found, hashed and looked up together with NumPy; no Python object is made for
a known one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stockpulse.llm.hashing import SPACES, WordSlice, word_slices

# A unit is a word with the one blank before it, or what other white space there is.
UNITS_WITH_BLANKS = "with blanks"
# A unit is a word; the tokenizer drops white space.
UNITS_WITHOUT_BLANKS = "without blanks"

# White space beyond ASCII.  Texts with such characters are encoded whole.
WIDE_SPACES = "[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_MARKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?|)", np.uint8))
_LETTERS = np.array([chr(i).isalpha() and i < 128 for i in range(256)])

# Slots of the table of known units, and the ids held for them, per worker.
SLOTS = 1 << 22
KEPT_IDS = 1 << 23


def _letter_before(data: np.ndarray) -> np.ndarray:
    """For every byte but the first: whether a letter of ASCII or Latin-1 ends before it."""
    found = _LETTERS[data[:-1]]
    latin = (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
    found[1:] |= latin
    return found


def unit_spans(words: WordSlice, with_blanks: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of all texts begin and end."""
    data, n = words.data, len(words.data)
    white = SPACES[data]
    edge = np.zeros(n + 1, bool)
    edge[words.bounds] = True
    cut, change = edge[:n].copy(), edge[:n].copy()
    change[1:] |= white[1:] != white[:-1]
    if n > 2:
        cut[1:] |= _MARKS[data[1:]] & _letter_before(data)
    if not with_blanks:
        cut |= change
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], n)
        kept = ~white[starts]
        return starts[kept], ends[kept]
    cut |= change & white
    # The last white character before a word: a blank goes with the word, any other is a unit.
    begins = np.flatnonzero(change & ~white & ~edge[:n])
    cut[begins - 1] = True
    cut[begins[data[begins - 1] != 0x20]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], n)


class UnitEncoder:
    """Encodes texts to 32-bit ids with a table of known units.

    ``encode_units`` turns a list of distinct strings into their id lists.  A
    unit is known by a 64-bit hash and its length.  A slot of the table holds
    the unit seen last, and everything is forgotten when the ids held for known
    units reach ``KEPT_IDS``, so memory is bounded.
    """

    def __init__(self, units: str, encode_units: Callable[[list[str]], list[list[int]]]):
        self._with_blanks, self._encode = units == UNITS_WITH_BLANKS, encode_units
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(SLOTS, np.uint64)
        self._first, self._count = np.zeros(SLOTS, np.int32), np.full(SLOTS, -1, np.int32)
        self._ids, self._used = np.zeros(1 << 16, np.uint32), 0

    def _add(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``units`` and keep their ids; returns where each one's begin and how many there are."""
        found = self._encode(units)
        count = np.fromiter(map(len, found), np.int32, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(count.sum()))
        while self._used + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used:self._used + len(flat)] = flat
        first = self._used + np.cumsum(count) - count
        self._used += len(flat)
        return first, count

    def _slice(self, words: WordSlice, end: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of texts, and how many each text has."""
        if self._used > KEPT_IDS:
            self._forget()
        starts, ends = unit_spans(words, self._with_blanks)
        keys = words.span_hashes(starts, ends) + (ends - starts).astype(np.uint64)
        slots = (keys >> np.uint64(40)).astype(np.int64) % SLOTS
        first, count = self._first[slots].astype(np.int64), self._count[slots]
        new = np.flatnonzero((self._keys[slots] != keys) | (count < 0))
        if len(new):
            _, at, inverse = np.unique(keys[new], return_index=True, return_inverse=True)
            at = new[at]
            data = words.data.tobytes()
            added, size = self._add([data[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            first[new], count[new] = added[inverse], size[inverse]
            self._keys[slots[at]], self._first[slots[at]], self._count[slots[at]] = keys[at], added, size
        text_of = np.searchsorted(starts, words.bounds)
        if end:
            place = text_of[1:]
            first = np.insert(first, place, self._end(end))
            count = np.insert(count, place, len(end))
            text_of = text_of + np.arange(len(text_of))
        total = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        at = np.arange(total[-1]) + np.repeat(first - total[:-1], count)
        return self._ids[at], np.diff(total[text_of])

    def _end(self, end: list[int]) -> int:
        if self._used + len(end) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used:self._used + len(end)] = end
        self._used += len(end)
        return self._used - len(end)

    def encode(self, texts: pa.Array, end: list[int] = []) -> Iterator[pa.Array]:
        """Each text's ids and ``end`` as little-endian binary, in consecutive arrays; NULL is empty."""
        wide = pc.fill_null(pc.match_substring_regex(texts, WIDE_SPACES), False)
        plain = pc.if_else(wide, "", texts) if pc.any(wide).as_py() else texts
        for words in word_slices(plain, lower=False):
            ids, count = self._slice(words, end)
            offsets = 4 * np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
            found = pa.Array.from_buffers(pa.large_binary(), len(count), [
                None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))]).cast(pa.binary())
            rows = slice(words.row, words.row + len(count))
            apart = np.flatnonzero(wide[rows].to_numpy(zero_copy_only=False)) if plain is not texts else ()
            if len(apart):
                whole = self._encode([texts[words.row + int(i)].as_py() for i in apart])
                found = found.to_pylist()
                for i, ids in zip(apart, whole):
                    found[i] = np.array([*ids, *end], "<u4").tobytes()
                found = pa.array(found, pa.binary())
            yield found

    def __call__(self, texts: list[str]) -> list[bytes]:
        return [ids for part in self.encode(pa.array(texts, pa.string())) for ids in part.to_pylist()]


def tokenizer_file(folder: str | None, name: str) -> str:
    """``name`` in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def file_encoder(path: str, units: str) -> UnitEncoder:
    """Encoder for a ``tokenizers`` JSON file; strings of special tokens count as plain text."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def as_piece(text: str) -> str:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return "".join(piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))

    # How the model is given each letter of Latin-1, and the blank before a word.
    spelled = {i: as_piece(chr(i)) for i in range(256) if chr(i).isalpha()}
    spelled[ord(" ")] = as_piece(" a").removesuffix(as_piece("a"))
    letters = "".join(chr(i) for i in spelled if i != ord(" "))
    word, split_word = re.compile(f" ?[{letters}]+"), tokenizer.model.tokenize

    def encode(new: list[str]) -> list[list[int]]:
        """A word of letters is one piece, so the model can have it without the steps before."""
        found = [[t.id for t in split_word(unit.translate(spelled))] if word.fullmatch(unit) else None for unit in new]
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(others, tokenizer.encode_batch_fast([new[i] for i in others], add_special_tokens=False)):
            found[i] = e.ids
        return found

    return UnitEncoder(units, encode)


_encoders: dict[object, object] = {}


def per_worker(key: object, make: Callable[[], object]) -> object:
    """The object of this Python worker for ``key``; workers serve many tasks."""
    if key not in _encoders:
        _encoders[key] = make()
    return _encoders[key]


def encoded_batches(encoder: UnitEncoder, batches: Iterator[pa.RecordBatch],
                    end: list[int] = []) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids) from batches of doc_id and text."""
    for batch in batches:
        row = 0
        for ids in encoder.encode(batch.column(1), end):
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(ids)), ids], ["doc_id", "ids"])
            row += len(ids)


def encoded(docs: DataFrame, path: str, units: str, end_id: int | None = None) -> DataFrame:
    """(doc_id, ids): each text's ids as little-endian 32-bit integers, ``end_id`` last."""
    end = [] if end_id is None else [end_id]

    def run(batches):
        return encoded_batches(per_worker((path, units), lambda: file_encoder(path, units)), batches, end)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")
