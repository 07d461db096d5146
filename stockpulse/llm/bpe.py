"""Byte-pair encoding by a lazily determinised finite-state transducer.

Two tokens can stand side by side in an encoding exactly if merging their
joint bytes gives the two back, and every prefix of a text has one encoding
whose neighbours all agree in this way.  A transducer that guesses where
tokens end and keeps only agreeing guesses is therefore unambiguous.  It is
made deterministic as texts need it: a state is the set of open guesses, each
with the tokens it has not yet emitted, and what all guesses share is emitted
at once.  The wait is bounded by the guesses that longer tokens keep open.
"""

from __future__ import annotations

import base64
import codecs
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stockpulse.llm.tokens import UNITS_WITH_BLANKS, UnitEncoder, encoded_batches, per_worker

# The split pattern that belongs to the rank files: contractions, then letters,
# digits or other signs with the blank before them, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# When so many transitions or pairs are known, the transducer starts anew.
KEPT = 1_000_000
DECODED_TOKENS = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merges(ranks: dict[bytes, int], data: bytes) -> Iterator[tuple[float, list[bytes]]]:
    """The definition: join the adjacent pair of lowest rank, leftmost first, while there is one.

    Yields the parts before each merge with the rank of that merge, and at the
    end the parts that remain with an infinite rank.
    """
    parts = [data[i:i + 1] for i in range(len(data))]
    while True:
        found = [ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
        low = min(found, default=math.inf)
        yield low, parts
        if low == math.inf:
            return
        at = found.index(low)
        parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2:]]


class Transducer:
    """Maps the bytes of one pre-split piece to token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._next: dict[int, int] = {}
        self._token: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self._next.setdefault(node << 8 | byte, len(self._next) + 1)
            self._token[node] = rank
        # No token goes on from these places, so a guess that stays in its token ends here.
        self._leaves = frozenset(self._next.values()) - {place >> 8 for place in self._next}
        self._pasts: dict[int, tuple[bool, list[float], list[bytes], list[bytes]]] = {}
        self._forget()

    def _forget(self) -> None:
        # A guess: the token before (-1: none), the place in the token tree, tokens to emit.
        self._states = [((-1, 0, ()),)]
        self._numbers = {self._states[0]: 0}
        self._steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._pairs: dict[int, bool] = {}

    def _past(self, token: int) -> tuple[bool, list[float], list[bytes], list[bytes]]:
        """How a token is merged: whether it comes out whole, the ranks, and its first and last parts."""
        if token not in self._pasts:
            steps = list(merges(self._ranks, self._bytes[token]))
            self._pasts[token] = (len(steps[-1][1]) == 1, [rank for rank, _ in steps],
                                  [parts[0] for _, parts in steps], [parts[-1] for _, parts in steps])
        return self._pasts[token]

    def _agree(self, left: int, right: int) -> bool:
        """Whether merging the joint bytes of two tokens gives the two back.

        The merges inside each token take place in their own order until a
        pair across the border has the lowest rank.
        """
        whole, after, first, _ = self._past(right)
        if left < 0 or not whole:
            return whole
        _, before, _, last = self._past(left)
        i = j = 0
        while True:
            across = self._ranks.get(last[i] + first[j], math.inf)
            if across < before[i] and across <= after[j]:
                return False
            if before[i] == after[j] == math.inf:
                return True
            if before[i] <= after[j]:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and what is emitted on the way, worked out on first use."""
        guesses, follow, tokens, pairs = [], self._next, self._token, self._pairs
        for left, node, waiting in self._states[state]:
            node = follow.get(node << 8 | byte)
            if node is None:
                continue
            if node not in self._leaves:
                guesses.append((left, node, waiting))
            token = tokens.get(node)
            if token is None:
                continue
            pair = left << 32 | token
            agree = pairs.get(pair)
            if agree is None:
                agree = pairs[pair] = self._agree(left, token)
            if agree:
                guesses.append((token, 0, (*waiting, token)))
        emitted = ()
        if guesses[0][2]:
            shared, first = 0, guesses[0][2]
            while all(len(g[2]) > shared and g[2][shared] == first[shared] for g in guesses):
                shared += 1
            if shared:
                emitted = first[:shared]
                guesses = [(left, node, waiting[shared:]) for left, node, waiting in guesses]
        key = tuple(guesses)
        number = self._numbers.setdefault(key, len(self._states))
        if number == len(self._states):
            self._states.append(key)
        self._steps[state << 8 | byte] = number, emitted
        return number, emitted

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece; a piece that is itself a token is that token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        if len(self._steps) > KEPT or len(self._pairs) > KEPT:
            self._forget()
        state, ids, steps = 0, [], self._steps
        for byte in piece:
            state, emitted = steps.get(state << 8 | byte) or self._step(state, byte)
            if emitted:
                ids += emitted
        # The whole piece is read: only the guess that a token ends here is left.
        ids += next((waiting for _, node, waiting in self._states[state] if not node), ())
        return ids


class Encoder:
    """Encodes whole texts; the ids of frequent units are looked up."""

    def __init__(self, ranks: dict[bytes, int]):
        transducer, split = Transducer(ranks), regex.compile(SPLIT)

        def encode(units: list[str]) -> list[list[int]]:
            return [[i for piece in split.findall(unit) for i in transducer.encode(piece.encode())]
                    for unit in units]

        self.encode = UnitEncoder(UNITS_WITH_BLANKS, encode)


def decode(ids: Iterable[np.ndarray], tokens: np.ndarray) -> Iterator[str]:
    """Text of a stream of id arrays as soon as its characters are complete.

    A token can end inside a character.  The incremental decoder is a state
    machine that holds at most three bytes over to the next array; bytes that
    are no UTF-8 become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for part in ids:
        yield machine.decode(b"".join(tokens[part]))
    yield machine.decode(b"", final=True)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) with the ids as little-endian 32-bit integers; a NULL text has none.

    Every row gives a row, repeated ones too; a NULL doc_id is passed on.
    """

    def run(batches):
        encoder = per_worker(("encoder", ranks_path), lambda: Encoder(read_ranks(ranks_path)))
        return encoded_batches(encoder.encode, batches)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def _with_texts(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    """Batches of (doc_id, ids) with the text that the ids stand for."""

    def table() -> np.ndarray:
        ranks = read_ranks(ranks_path)
        tokens = np.full(max(ranks.values()) + 1, b"", object)
        tokens[list(ranks.values())] = list(ranks)
        return tokens

    tokens = per_worker(("tokens", ranks_path), table)
    for batch in batches:
        texts = []
        for ids in batch.column(1):
            ids = np.frombuffer(ids.as_buffer(), "<u4")
            parts = (ids[i:i + DECODED_TOKENS] for i in range(0, len(ids), DECODED_TOKENS))
            texts.append("".join(decode(parts, tokens)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, text): ``encoded`` with the text that its ids stand for."""
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _with_texts(batches, ranks_path), "doc_id long, ids binary, text string")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``decode_ids`` of ``encode_texts`` in one pass, so a task needs one Python worker."""

    def run(batches):
        encoder = per_worker(("encoder", ranks_path), lambda: Encoder(read_ranks(ranks_path)))
        return _with_texts(encoded_batches(encoder.encode, batches), ranks_path)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, text string")
