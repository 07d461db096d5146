"""Phrases whose words belong together, mined from a dictionary of parsed text.

Text is cut into chunks after trigger words, which are chosen by their own
hash, so equal passages are cut alike wherever they stand (prefix-free
parsing, Boucher et al., 2019).  A chunk runs on by as many words as a phrase
may have beyond its first, so every phrase lies whole in the chunk it begins
in and is counted there alone.  Each distinct chunk is kept once with its
frequency, and all phrase counts come from that dictionary.

A phrase is no more frequent than its parts.  Two bit maps of fixed size, of
the frequent words and word pairs, therefore keep most rare phrases from being
shuffled; a bit set by chance only costs work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.hashing import WordSlice, mix, windows, word_slices
from stockpulse.llm.tables import stored

LONGEST = 4
# About one word in so many ends a chunk.
TRIGGER = np.uint64(16)
BLANKS = np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
BORDERS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# 8 MB.  Spark's bitmap functions hold 32,768 bits in a row.
MAP_BITS = 1 << 26
ROW_BITS = 1 << 15
GATHERED_BYTES = 8 << 20
RANK_PARTS = 32


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Strings from byte spans of ``data``, in lower case; spans may overlap."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    text = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(_LOWER[data[at]]))
    return text.cast(pa.string())


def _chunks(words: WordSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and own words (those up to the next chunk's first) of every chunk."""
    n = len(words.hashes)
    borders = np.concatenate([[0], np.cumsum(BORDERS[words.data])])
    piece = np.zeros(n + 1, bool)
    piece[words.first] = True
    piece[1:n] |= borders[words.starts[1:]] != borders[words.starts[:-1]]
    begins = piece.copy()
    begins[1:] |= words.hashes % TRIGGER == 0
    first = np.flatnonzero(begins)
    pieces = np.flatnonzero(piece)
    first, following = first[:-1], first[1:]
    piece_end = pieces[np.searchsorted(pieces, first, "right")]
    return first, np.minimum(following + LONGEST - 1, piece_end), following - first


def parse(docs: DataFrame) -> DataFrame:
    """The dictionary: each distinct (lang, chunk, own_words) with its frequency ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"], lower=True, breaks=BLANKS | BORDERS):
                if not len(words.hashes):
                    continue
                first, end, own = _chunks(words)
                text_of = np.searchsorted(words.first, first, "right") - 1 + words.row
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(pa.array(text_of)),
                     _spans(words.data, words.starts[first], words.ends[end - 1]),
                     pa.array(own, pa.int32())], ["lang", "chunk", "own_words"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = texts.mapInArrow(run, "lang string, chunk string, own_words int")
    return found.groupBy("lang", "chunk", "own_words").agg(F.count(F.lit(1)).alias("n"))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= GATHERED_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _slices(table: pa.Table) -> Iterator[tuple[WordSlice, np.ndarray, np.ndarray]]:
    """The words of consecutive chunks, with the own words and the frequency of each chunk."""
    own, n = table["own_words"].to_numpy(), table["n"].to_numpy()
    for words in word_slices(table["chunk"], lower=False, breaks=BLANKS):
        rows = slice(words.row, words.row + len(words.first) - 1)
        yield words, own[rows], n[rows]


def _phrases(words: WordSlice, own: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and chunk of every phrase of ``length`` words that begins among a chunk's own."""
    keys, at = windows(words, length)
    chunk = words.text_of_word()[at]
    kept = at - words.first[chunk] < own[chunk]
    return keys[kept], at[kept], chunk[kept]


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each occurs first, and the sums of their ``n``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[starts], order[starts], np.add.reduceat(n[order], starts) if len(starts) else n[:0]


def _in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys % np.uint64(MAP_BITS)
    byte = bits[(at >> np.uint64(3)).astype(np.int64)]
    return ((byte >> (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def _frequent(words: WordSlice, at: np.ndarray, length: int, part: int, bits: np.ndarray) -> np.ndarray:
    """Whether all parts of ``part`` words of the phrases at ``at`` are in the bit map."""
    hashes, first = windows(words, part)
    found = np.zeros(len(words.hashes), bool)
    found[first] = _in_map(bits, hashes)
    return np.logical_and.reduce([found[at + i] for i in range(length - part + 1)])


def _map_of(counts: DataFrame, least: int):
    """Broadcast bit map of the hashes in ``counts`` (key, n) that occur ``least`` times or more."""
    spark = counts.sparkSession
    place = F.pmod("key", F.lit(MAP_BITS)) + 1
    rows = (counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .groupBy(F.bitmap_bucket_number(place).alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    # MAP_BITS / ROW_BITS rows at most, whatever the size of the corpus.
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for row in rows:
        start = (row["row"] - 1) * ROW_BITS // 8
        bits[start:start + ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return spark.sparkContext.broadcast(bits)


def _hash_counts(dictionary: DataFrame, length: int, frequent_words=None) -> DataFrame:
    """(key, n): hashes of all phrases of ``length`` words with partial counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            keys, counts = [], []
            for words, own, n in _slices(table):
                hashes, at, chunk = _phrases(words, own, length)
                if frequent_words is not None:
                    kept = _frequent(words, at, length, 1, frequent_words.value)
                    hashes, chunk = hashes[kept], chunk[kept]
                keys.append(hashes)
                counts.append(n[chunk])
            if keys:
                found, _, n = _summed(np.concatenate(keys), np.concatenate(counts))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    return dictionary.select("chunk", "own_words", "n").mapInArrow(run, "key long, n long")


def phrase_counts(dictionary: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, words, n): all phrases of up to four words that occur ``least`` times or more.

    Counts are exact: they are summed by language and text.
    """
    frequent_words = _map_of(_hash_counts(dictionary, 1), least)
    frequent_pairs = _map_of(_hash_counts(dictionary, 2, frequent_words), least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            langs = table["lang"].combine_chunks().dictionary_encode()
            lang_of = langs.indices.to_numpy()
            for words, own, n in _slices(table):
                for length in range(1, LONGEST + 1):
                    part, bits = (1, frequent_words) if length == 1 else (2, frequent_pairs)
                    keys, at, chunk = _phrases(words, own, length)
                    kept = _frequent(words, at, length, part, bits.value)
                    keys, at, chunk = keys[kept], at[kept], chunk[kept]
                    lang = lang_of[words.row + chunk]
                    _, first, sums = _summed(keys ^ mix(lang.astype(np.uint64) + np.uint64(1)), n[chunk])
                    at = at[first]
                    yield pa.RecordBatch.from_arrays(
                        [langs.dictionary.take(pa.array(lang[first])),
                         _spans(words.data, words.starts[at], words.ends[at + length - 1]),
                         pa.array(np.full(len(at), length, np.int32)), pa.array(sums)],
                        ["lang", "phrase", "words", "n"])

    found = dictionary.mapInArrow(run, "lang string, phrase string, words int, n long")
    one_blank = F.regexp_replace("phrase", "[ \t]+", " ").alias("phrase")
    return (found.select("lang", one_blank, "words", "n").groupBy("lang", "phrase", "words")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _part(start, length) -> str:
    return f"array_join(slice(split(phrase, ' '), {start}, {length}), ' ')"


def collocations(docs: DataFrame, least: int = 30, contained_percent: int = 80) -> DataFrame:
    """Score every phrase of 2 to 4 words by how often its parts occur apart.

    Returns (lang, phrase, a, l, r, n, score) for phrases that occur ``least``
    times or more within a sentence part of their language: a, their count;
    l and r, the counts of the two parts at the cut with the lowest score
    (the earliest one of equals); n, all words of the language; score = floor(2,000,000 a / (l + r)).  A
    phrase is left out when a longer one that contains it has at least
    ``contained_percent`` of its count.  ``docs`` has lang (NULL counts as
    ``und``) and text; A-Z count as a-z; NULL and empty texts hold no phrases,
    repeated rows count each time, and other columns are ignored.
    """
    dictionary = stored(parse(docs), "phrase-dictionary")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own_words") * F.col("n")).alias("n"))
    counts = stored(phrase_counts(dictionary, least), "phrase-counts")
    candidates = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("n"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", F.expr(_part("1", "k")).alias("left"), F.expr(_part("k + 1", "words - k")).alias("right"))
    cuts = (cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    # Decimals, as the product can pass 64 bits.
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)")
    lowest = (cuts.groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = (candidates.where("words > 2")
             .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
             .select("lang", F.expr(_part("start", "length")).alias("phrase"), F.col("a").alias("longer"))
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a")))
    return kept.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(found: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` best of each language, with their rank from 1.

    Phrases are first ranked within ``RANK_PARTS`` parts of their language, so
    the task that ranks a language gets no more than the best of each part.
    """
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    in_part = F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*best))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best))
    # The shuffle is stated, as Spark may otherwise bring a whole language together at once.
    parts = found.withColumn("_part", part).repartition("lang", "_part").withColumn("_place", in_part)
    return (parts.where(F.col("_place") <= limit).drop("_part", "_place")
            .withColumn("rank", rank).where(F.col("rank") <= limit))
