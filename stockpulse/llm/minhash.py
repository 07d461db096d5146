"""Near-duplicate documents by an inverted join of MinHash signatures.

Each distinct shingle set gets a signature of ``COORDINATES`` minima.  A set
is posted under its rarest (coordinate, value) pairs only: two sets that agree
in at least ``MATCHES`` coordinates must meet under one of them (the prefix
rule).  The long lists of frequent values are skipped there and only probed
when the collisions of two sets are counted.  Pairs with enough matches are
confirmed on their full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.components import connected_components
from stockpulse.llm.hashing import mix, windows, word_slices
from stockpulse.llm.tables import by_group, documents, group_bounds, stored

COORDINATES = 64
# Two sets of similarity 0.8 agree in 51 coordinates on average and in fewer
# than 36 once in about a million pairs.
MATCHES = 36
PREFIX = COORDINATES - MATCHES + 1
# Counters of the table that orders coordinate values by frequency.  Any order
# gives right results, so its size is fixed and values may share a counter.
COUNTERS = 1 << 18
# Longer posting lists are compared block against block.
BLOCK = 256
# Distinct shingles counted at a time when sets are compared.
COLUMNS = 4096

_FACTORS = np.random.default_rng(7).integers(1, 2**64, COORDINATES, dtype=np.uint64) | np.uint64(1)
_PLACES = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text as 64-bit hashes.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    out: list[np.ndarray] = []
    for words in word_slices(texts, lower=True):
        shingles, at = windows(words, size)
        cut = np.searchsorted(at, words.first)
        for i, n in enumerate(words.counts):
            if n >= size:
                out.append(np.unique(shingles[cut[i]:cut[i + 1]]))
            else:
                own = words.hashes[words.first[i]:words.first[i + 1]]
                steps = mix(np.arange(n, dtype=np.uint64) + np.uint64(n << 8)) | np.uint64(1)
                out.append(mix(np.sum(own * steps, keepdims=True)) if n else own)
    return out


def _set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit name for a whole non-empty set."""
    return int((mix(mix(shingles).sum(keepdims=True) ^ np.uint64(len(shingles)))).view(np.int64)[0])


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of minima (the top 32 bits of rehashed shingles) for each non-empty set."""
    flat = np.concatenate(sets)
    cuts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), COORDINATES), np.uint32)
    for k in range(COORDINATES):
        out[:, k] = np.minimum.reduceat((flat ^ _PLACES[k]) * _FACTORS[k], cuts) >> np.uint64(32)
    return out


def _postings(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit name for every (coordinate, value) pair of the signatures."""
    return mix(signatures.astype(np.uint64) * np.uint64(COORDINATES * 2 + 1) ^ _PLACES)


def _ranks(postings: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The global order of pairs: rarest first, ties by name."""
    n = counts[(postings % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
    return np.minimum(n, np.uint64(0xFFFFFF)) << np.uint64(40) | postings >> np.uint64(24)


def _summaries(size: int):
    """(doc_id, n_shingles, set_key, signature) of each text."""

    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            sets = shingle_sets(texts, size)
            full = [s for s in sets if len(s)]
            rows = iter(_signatures(full)) if full else iter(())
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "set_key", "signature"])

    return run


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How many coordinate values fall on each counter; ``COUNTERS`` numbers in all."""

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount((_postings(_matrix(batch.column(0))) % np.uint64(COUNTERS))
                                     .astype(np.int64).ravel(), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["counter", "n"])

    found = (sets.select("signature").mapInArrow(count, "counter long, n long")
             .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def _posted(counts):
    """(posting, node) for the ``PREFIX`` rarest coordinate values of each set."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            names = _postings(_matrix(batch.column(1)))
            ranks = _ranks(names, counts.value)
            first = np.take_along_axis(names, np.argpartition(ranks, PREFIX - 1, 1)[:, :PREFIX], 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(first.ravel().view(np.int64)),
                 pa.array(np.repeat(batch.column(0).to_numpy(), PREFIX))], ["posting", "node"])

    return run


def _colliding(counts):
    """Members of each list that match another member often enough.

    A pair counts only under the first value that both share in the global
    order, so that most sets are confirmed in one or a few lists.
    """

    def run(table: pa.Table) -> pa.Table | None:
        groups, nodes = table["list"].to_numpy(), table["node"].to_numpy()
        posting = table["posting"].to_numpy().view(np.uint64)
        signatures = _matrix(table["signature"])
        bounds, found = group_bounds(groups), []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            own = signatures[lo:hi]
            same = np.zeros((hi - lo, hi - lo), np.uint8)
            for k in range(COORDINATES) if hi - lo > 16 else ():
                same += own[:, k, None] == own[None, :, k]
            if hi - lo <= 16:
                same = (own[:, None] == own[None]).sum(2)
            a, b = np.nonzero(np.triu(same >= MATCHES, 1))
            members = np.zeros(hi - lo, bool)
            for i in range(0, len(a), 4096):
                x, y = a[i:i + 4096], b[i:i + 4096]
                ranks = np.where(own[x] == own[y], _ranks(_postings(own[x]), counts.value),
                                 np.uint64(2**64 - 1))
                here = ranks.min(1) == _ranks(posting[lo:lo + 1], counts.value)
                members[x[here]] = members[y[here]] = True
            found.append(lo + np.flatnonzero(members))
        at = np.concatenate(found)
        return pa.table({"list": groups[at], "node": nodes[at]}) if len(at) else None

    return run


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have 100 * intersection >= percent * union, as a matrix."""
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column) > 1
    place = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(sets)), sizes)
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        lo, hi = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[row[lo:hi], column[lo:hi] - start] = 1
        both += has @ has.T
    both = both.astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes[None] - both)


def _confirmed(percent: int):
    """A spanning set of the links that full shingle sets confirm in each list."""

    def run(table: pa.Table) -> pa.Table | None:
        nodes, bounds = table["node"].to_numpy(), group_bounds(table["list"].to_numpy())
        shingles, edges = table["shingles"], []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            linked = similar([np.frombuffer(x.as_py(), np.uint64) for x in shingles[lo:hi]], percent)
            label = np.arange(hi - lo)
            while True:  # every member takes the lowest label among those it is linked with
                lower = np.minimum(label, np.where(linked, label[None], hi - lo).min(1))
                lower = lower[lower]
                if (lower == label).all():
                    break
                label = lower
            at = np.flatnonzero(label != np.arange(hi - lo))
            edges.append(np.stack([nodes[lo + at], nodes[lo + label[at]]]))
        a, b = np.concatenate(edges, 1)
        return pa.table({"a": a, "b": b}) if len(a) else None

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``percent`` / 100.
    ``component_id`` is the smallest doc_id reachable over links; ``kept``
    marks the document that has it.

    Equal sets are treated once and cost no pairs.  Texts that are NULL or
    without words link with nothing.  Rows without a doc_id are returned as
    kept with a NULL component_id; they neither link nor name a component.
    Repeated rows share a component, and each of them is returned.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    summary = stored(docs.mapInArrow(
        _summaries(shingle_words),
        "doc_id long, n_shingles long, set_key long, signature binary"), "signatures")
    named = summary.where("doc_id is not null and set_key is not null")
    sets = stored(named.groupBy(F.col("set_key").alias("node")).agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "sets")

    counts = spark.sparkContext.broadcast(_frequencies(sets))
    posted = stored(sets.select("node", "signature").mapInArrow(_posted(counts),
                                                                "posting long, node long"), "postings")
    lists = posted.groupBy("posting").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    block = F.pmod(F.xxhash64("node"), blocks)
    # Block i of a long list meets every block j: the unordered pairs (i, j).
    met = (posted.join(lists, "posting")
           .select("posting", "node", block.alias("i"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("j"))
           .select("posting", "node", F.xxhash64("posting", F.least("i", "j"), F.greatest("i", "j"))
                   .alias("list")))
    with_signature = met.join(sets.select("node", "signature"), "node")
    members = stored(by_group(with_signature, "list", _colliding(counts), "list long, node long"),
                     "collisions")

    wanted = members.select("node").distinct().join(sets.select("node", "doc_id"), "node")

    def shingled(batches):
        for batch in batches:
            # A repeated doc_id can bring another text, which has another key.
            found = [(node, s.tobytes()) for node, s in zip(
                batch.column(0).to_pylist(), shingle_sets(batch.column(1), shingle_words))
                if len(s) and _set_key(s) == node]
            nodes, shingles = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(shingles, pa.binary())], ["node", "shingles"])

    texts = (docs.join(wanted, "doc_id").select("node", "text")
             .mapInArrow(shingled, "node long, shingles binary").dropDuplicates(["node"]))
    edges = by_group(members.join(texts, "node"), "list", _confirmed(percent), "a long, b long")
    labels = connected_components(edges)

    lowest = (sets.select("node", "doc_id").join(labels, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    least = lowest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = lowest.join(least, "component").select(F.col("node").alias("set_key"), "component_id")
    linked = summary.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return linked.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
