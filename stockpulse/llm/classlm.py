"""Class-based bigram language model in the manner of Brown et al.

P(text) is the product of P(class | class before) * P(word | class).  Exchange
clustering gives every word of the training texts its class.  The most
frequent words, and groups of the other words by their last bytes, are first
moved between classes in turn, several rounds over.  Each of the other words
then moves to the class that suits its own neighbours best, in Spark tasks
that need only the counts of class pairs.  The table of words with their
counts and classes grows with the corpus and is never gathered.  A word that
training has not seen takes the class of its last bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.hashing import WordSlice, word_slices
from stockpulse.llm.tables import by_group, group_bounds, stored

# Words whose counts and classes tasks look up; those of all others come by a join.
LOOKED_UP = 1 << 18
# Frequent words that move in turn, and groups for the endings of other words.
FREQUENT = 4096
ENDINGS = 512
CLASSES = 64
ROUNDS = 4
# Added to every count.
SMOOTHING = 0.1
# Rows that a task sums up at a time.
TALLIED = 1 << 21
# Marks the class of an ending, for a word that is still to be joined.
UNKNOWN = 0x80


def _endings(words: WordSlice) -> np.ndarray:
    """The group of each word by its last three bytes."""
    last = words.span_hashes(np.maximum(words.starts, words.ends - 3), words.ends)
    return (last % np.uint64(ENDINGS)).astype(np.int64)


def _find(known: np.ndarray, words: WordSlice) -> tuple[np.ndarray, np.ndarray]:
    """For each word: whether it is among the sorted hashes ``known``, and its place there."""
    at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    return known[at] == words.hashes, at


def _units(frequent: np.ndarray, words: WordSlice) -> np.ndarray:
    """What moves between classes: a frequent word's place in ``frequent``, or after those an ending."""
    found, at = _find(frequent, words)
    return np.where(found, at, len(frequent) + _endings(words))


def _tally(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of parallel columns in order, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    at = np.flatnonzero(new)
    return [c[at] for c in columns], np.diff(np.append(at, len(order)))


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()],
                                      list(columns))


def _tallied(columns: Callable[[WordSlice], dict[str, np.ndarray]]):
    """Distinct rows of what ``columns`` gives for the words of all texts, with their number ``n``."""

    def counted(held):
        found, n = _tally(*(np.concatenate([h[c] for h in held]) for c in held[0]))
        return _batch(**dict(zip(held[0], found)), n=n)

    def run(batches):
        held, rows = [], 0
        for words in (w for batch in batches for w in word_slices(batch["text"], lower=True)):
            held.append(columns(words))
            rows += len(held[-1]["word"])
            if rows >= TALLIED:
                yield counted(held)
                held, rows = [], 0
        if held:
            yield counted(held)

    return run


def _with_ends(values: np.ndarray, words: WordSlice) -> np.ndarray:
    """One value per word, and a 0 for the end of every text."""
    return np.insert(values, words.first[1:], 0)


def _before(sequence: np.ndarray) -> np.ndarray:
    """What stands before each member; 0, an end, before the first."""
    return np.concatenate([sequence[:1] * 0, sequence[:-1]])


def _totals(sequences: DataFrame, places: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """How often ``places`` gives each number below ``size``, over all sequences of 16-bit numbers."""

    def run(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            sequence = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2").astype(np.int64)
            total += np.bincount(places(sequence), minlength=size)
        at = np.flatnonzero(total)
        yield _batch(place=at, n=total[at])

    found = sequences.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[found["place"].to_numpy()] = found["n"].to_numpy()
    return total


def _contexts(sequences: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each class stands before each unit, and after it."""
    units, count = len(classes), int(classes.max()) + 1

    def places(unit):
        before = _before(unit)
        return np.concatenate([unit * count + classes[before], (units + before) * count + classes[unit]])

    return tuple(_totals(sequences, places, 2 * units * count).reshape(2, units, count))


def _entropy(n: np.ndarray) -> np.ndarray:
    """n log n; the likelihood of class pairs is its sum over pairs less that over the totals of both sides."""
    n = np.maximum(n, 0)
    return n * np.log(np.maximum(n, 1e-12))


def _pairs(classes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """How often each class follows each class."""
    pairs = np.zeros((before.shape[1], before.shape[1]))
    np.add.at(pairs.T, classes, before)
    return pairs


def exchange(classes: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Move each unit, most frequent first, to the class that gives the highest likelihood.

    Class 0 is kept for the end of a text.
    """
    classes, pairs, f = classes.copy(), _pairs(classes, before), _entropy
    for unit in np.argsort(-before.sum(1), kind="stable"):
        left, right = before[unit], after[unit]
        if not unit or not left.any():
            continue
        own = classes[unit]
        pairs[:, own] -= left
        pairs[own] -= right
        # Gain of adding the unit's neighbours to each class's column and row.
        gain = (f(pairs + left[:, None]) - f(pairs)).sum(0) + (f(pairs + right) - f(pairs)).sum(1)
        column, row = pairs.sum(0), pairs.sum(1)
        gain -= f(column + left.sum()) - f(column) + f(row + right.sum()) - f(row)
        best = 1 + int(gain[1:].argmax())
        classes[unit] = best
        pairs[:, best] += left
        pairs[best] += right
    return classes


def _neighbours(frequent: np.ndarray, classes: np.ndarray, count: int):
    """For words that are not frequent: ``link`` has their own class and a neighbour's.

    It is ``2 * count * own`` plus the class before, or plus ``count`` and the class after.
    """

    def columns(words: WordSlice) -> dict[str, np.ndarray]:
        units = _units(frequent, words)
        sequence = _with_ends(classes[units], words)
        rare = np.flatnonzero(units >= len(frequent))
        at = rare + words.text_of_word()[rare]
        # Before the first word of a slice stands the end of its last text, which is as good.
        place = np.concatenate([sequence[at - 1], count + sequence[at + 1]])
        return {"word": np.tile(words.hashes[rare].view(np.int64), 2),
                "link": (np.tile(classes[units[rare]], 2) * 2 * count + place).astype(np.int32)}

    return columns


def best_classes(pairs: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """For whole words with their neighbours: each word's count, and the class it should move to.

    ``pairs`` counts class after class, the words in their own classes included.
    All words move at once, so none goes to an empty class: each would fit there
    alone, but not with all the others that do the same.
    """
    count, f = len(pairs), _entropy
    empty = pairs.sum(0) == 0
    links = np.concatenate([pairs, pairs.T])

    def run(table: pa.Table) -> pa.Table:
        word, link, n = (table[c].to_numpy() for c in ("word", "link", "n"))
        order = np.lexsort((link, word))
        word, n = word[order], n[order].astype(float)
        own, place = np.divmod(link[order], 2 * count)
        first = group_bounds(word)[:-1]
        rest = links[place]
        rest[np.arange(len(own)), own] -= n
        gain = np.add.reduceat(f(rest + n[:, None]) - f(rest), first)
        times = np.add.reduceat(n * (place < count), first)
        for side in (pairs.sum(0), pairs.sum(1)):
            rest = np.tile(side, (len(first), 1))
            rest[np.arange(len(first)), own[first]] -= times
            gain -= f(rest + times[:, None]) - f(rest)
        gain[:, empty] = -np.inf
        return pa.table({"word": word[first], "n": times.astype(np.int64), "class": 1 + gain[:, 1:].argmax(1)})

    return run


@dataclass
class WordClasses:
    """Every training word's hash, count and class, and the class of each ending."""

    words: DataFrame
    endings: np.ndarray


def cluster_words(training: DataFrame, frequent_words: int = FREQUENT) -> WordClasses:
    """Assign every word in the ``text`` of ``training`` to a class."""
    spark = training.sparkSession
    training = training.select("text")
    counts = training.mapInArrow(_tallied(lambda words: {"word": words.hashes.view(np.int64)}), "word long, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(frequent_words).toArrow()
    order = np.argsort(top["word"].to_numpy().view(np.uint64))
    # Unit 0 is the end of a text; hash 0 stands for it.
    frequent = np.append(np.uint64(0), top["word"].to_numpy().view(np.uint64)[order])
    times = top["n"].to_numpy()[order]

    def sequences(batches):
        for batch in batches:
            for words in word_slices(batch["text"], lower=True):
                yield _batch(units=pa.array([_with_ends(_units(frequent, words), words).astype("<u2").tobytes()]))

    texts = stored(training.mapInArrow(sequences, "units binary"), "units")
    classes = np.append(0, 1 + np.arange(len(frequent) + ENDINGS - 1) % (CLASSES - 1))
    for _ in range(ROUNDS):
        classes = exchange(classes, *_contexts(texts, classes))
    before, _ = _contexts(texts, classes)

    found = training.mapInArrow(_tallied(_neighbours(frequent, classes, before.shape[1])), "word long, link int, n long")
    found = found.groupBy("word", "link").agg(F.sum("n").alias("n"))
    schema = "word long, n long, class long"
    others = by_group(found, "word", best_classes(_pairs(classes, before)), schema)
    own = spark.createDataFrame(pa.table({
        "word": frequent[1:].view(np.int64), "n": times, "class": classes[1:len(frequent)]}), schema)
    return WordClasses(stored(others.unionByName(own), "words"), classes[len(frequent):])


def _sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.longdouble)])
    return (total[first[1:]] - total[first[:-1]]).astype(float)


def _binary(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """``values`` cut into one binary value per text."""
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [
        None, pa.py_buffer((first * values.itemsize).astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _encode(shared):
    """Each text as the classes of its words, as far as the task knows them.

    ``logs`` sums log10(count + SMOOTHING) over the known words.  Others have
    the class of their ending with a mark; ``words`` are the distinct ones of
    them and ``places`` tells for each mark which it is.
    """

    def run(batches):
        known, counts, classes, endings = shared.value
        for batch in batches:
            for words in word_slices(batch["text"], lower=True):
                found, at = _find(known, words)
                marked = np.where(found, classes[at], UNKNOWN | endings[_endings(words)]).astype("<u2")
                logs = np.where(found, np.log10(counts[at] + SMOOTHING), 0)
                rare, of = np.flatnonzero(~found), words.text_of_word()
                (text, word), n = _tally(of[rare], words.hashes[rare].view(np.int64))
                cuts = np.searchsorted(text, np.arange(len(words.first)))
                places = np.zeros(len(rare), "<u4")
                places[np.lexsort((words.hashes[rare].view(np.int64), of[rare]))] = np.repeat(
                    np.arange(len(text)) - cuts[text], n)
                rows = slice(words.row, words.row + len(words.first) - 1)
                yield _batch(
                    doc_id=batch["doc_id"][rows], held_out=batch["held_out"][rows],
                    classes=_binary(_with_ends(marked, words), words.first + np.arange(len(words.first))),
                    n_known=_sum(found, words.first).round().astype(np.int64), logs=_sum(logs, words.first),
                    words=pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(word)),
                    places=_binary(places, np.searchsorted(of[rare], np.arange(len(words.first)))))

    return run


def _complete(batches):
    """Texts with the joined counts and classes of their marked words put in."""
    for batch in batches:
        if not batch.num_rows:
            continue
        marked = np.frombuffer(b"".join(batch["classes"].to_pylist()), "<u2").astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(marked == 0) + 1])
        distinct = np.concatenate([[0], np.cumsum(batch["distinct"].to_numpy())])
        joined = batch["joined"]
        text = np.repeat(np.arange(batch.num_rows), joined.value_lengths().fill_null(0).to_numpy())
        place, n, own = (c.to_numpy() for c in joined.flatten().flatten())
        counts, classes = np.zeros(distinct[-1], np.int64), np.zeros(distinct[-1], np.int64)
        counts[distinct[text] + place], classes[distinct[text] + place] = n, own
        rare = np.flatnonzero(marked & UNKNOWN)
        of = np.searchsorted(first, rare, "right") - 1
        word = distinct[of] + np.frombuffer(b"".join(batch["places"].to_pylist()), "<u4")
        marked[rare] = np.where(counts[word] > 0, classes[word], marked[rare] & ~UNKNOWN)
        cuts = np.searchsorted(of, np.arange(batch.num_rows + 1))
        yield _batch(
            doc_id=batch["doc_id"], held_out=batch["held_out"], classes=_binary(marked.astype("<u2"), first),
            n_tokens=np.diff(first),
            n_known=batch["n_known"].to_numpy() + _sum(counts[word] > 0, cuts).round().astype(np.int64),
            logs=batch["logs"].to_numpy() + _sum(np.log10(counts[word] + SMOOTHING), cuts))


def classed_texts(docs: DataFrame, model: WordClasses) -> DataFrame:
    """Each text's classes, n_tokens, n_known, and the sum of its words' log10(count + SMOOTHING)."""
    top = model.words.orderBy(F.desc("n"), "word").limit(LOOKED_UP).toArrow()
    order = np.argsort(top["word"].to_numpy().view(np.uint64))
    known, n, classes = (np.append(np.int64(0), top[c].to_numpy()[order]) for c in ("word", "n", "class"))
    shared = docs.sparkSession.sparkContext.broadcast((known.view(np.uint64), n, classes, model.endings))
    texts = stored(docs.mapInArrow(_encode(shared), (
        "doc_id long, held_out boolean, classes binary, n_known long, logs double, words array<long>, places binary"))
        .withColumn("row", F.monotonically_increasing_id()), "classes")
    joined = texts.select("row", F.posexplode("words").alias("place", "word")).join(model.words, "word").groupBy(
        "row").agg(F.collect_list(F.struct("place", "n", "class")).alias("joined"))
    return stored(texts.withColumn("distinct", F.size("words")).drop("words").join(joined, "row", "left").mapInArrow(
        _complete, "doc_id long, held_out boolean, classes binary, n_tokens long, n_known long, logs double"), "texts")


def score_texts(docs: DataFrame, held_out: Column, frequent_words: int = FREQUENT) -> DataFrame:
    """Score every text by a model of those that are not ``held_out``.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those in
    training texts), train_tokens, base_score (log10 probability by smoothed
    word frequencies) and score (by the class model).  A NULL or empty text is
    just an end.  Each row is scored on its own, repeated ones and those with a
    NULL doc_id too; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    model = cluster_words(docs.where("not held_out"), frequent_words)
    texts = classed_texts(docs, model)

    pairs = _totals(texts.where("not held_out").select("classes"), lambda c: _before(c) * CLASSES + c,
                    CLASSES * CLASSES).reshape(CLASSES, CLASSES) + SMOOTHING
    steps = np.log10(pairs / pairs.sum(1, keepdims=True))
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in model.words.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        tokens[row["class"]], distinct[row["class"]] = row["n"], row["words"]
    # A word's share of its class; its own count is in ``logs``.  An end is the only member of class 0.
    steps[:, 1:] -= np.log10(tokens + SMOOTHING * (distinct + 1))[1:]
    ends = docs.where("not held_out").count()
    total, kinds = int(tokens.sum()) + ends, distinct.sum() + (ends > 0)

    def score(batches):
        for batch in batches:
            if batch.num_rows:
                classes = np.frombuffer(b"".join(batch["classes"].to_pylist()), "<u2").astype(np.int64)
                first = np.concatenate([[0], np.flatnonzero(classes == 0) + 1])
                yield _batch(**{c: batch[c] for c in ("doc_id", "held_out", "n_tokens", "n_known", "logs")},
                             steps=_sum(steps[_before(classes), classes], first))

    return texts.mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, steps double").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + SMOOTHING))
         - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (kinds + 1)))).alias("base_score"),
        (F.col("logs") + F.col("steps")).alias("score"))
