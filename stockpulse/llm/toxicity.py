"""Toxicity by FTRL-proximal logistic regression over hashed word features.

Features of a text are its distinct words, pairs of neighbours and pairs with
one word between them, hashed to ``2**FEATURE_BITS`` places.  Each place has a
learning rate of its own, and the L1 penalty leaves few weights other than
zero, so the model that tasks receive is small whatever it was trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.hashing import MARKS, WordSlice, mix, word_slices
from stockpulse.llm.tables import by_group, row_filter, stored

FEATURE_BITS = 20
# About so many labelled documents train the model, chosen by a hash of their doc_id.
TRAINING_ROWS = 12_000
PASSES = 5
# Features of fewer training documents are left out.
LEAST_DOCUMENTS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.0
THRESHOLD = 0.5


@dataclass
class Model:
    """The non-zero weights by feature place, and the intercept."""

    places: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Probabilities of being toxic, slice by slice in the order of ``texts``."""
        dense = np.zeros(1 << FEATURE_BITS, np.float32)
        dense[self.places] = self.weights
        for words in word_slices(texts, lower=True, breaks=MARKS):
            n, found = len(words.first) - 1, []
            for places, of in features(words):
                some = np.flatnonzero(dense[places])
                found.append(of[some] << FEATURE_BITS | places[some])
            of, places = np.divmod(np.unique(np.concatenate(found)), 1 << FEATURE_BITS)
            total = self.intercept + np.bincount(of, dense[places].astype(float), n)
            yield 1 / (1 + np.exp(-total))


def features(words: WordSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words, neighbours and skip-grams, each with the texts they come from."""
    of, top = words.text_of_word(), np.uint64(64 - FEATURE_BITS)
    yield (mix(words.hashes) >> top).astype(np.int64), of
    for apart in (1, 2):
        pair = words.hashes[:-apart] * np.uint64(2 * apart + 1) + mix(words.hashes[apart:])
        inside = np.flatnonzero(of[:-apart] == of[apart:])
        yield (mix(pair[inside]) >> top).astype(np.int64), of[inside]


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """FTRL-proximal over documents given as arrays of distinct places."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    seen = np.bincount(np.concatenate(rows), minlength=len(z)) if rows else z
    rows = [places[seen[places] >= LEAST_DOCUMENTS] for places in rows]
    share = min(max(labels.mean() if len(labels) else 0.5, 0.01), 0.99)
    bias, bias_n = float(np.log(share / (1 - share))), 0.0

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(ns)) / ALPHA + L2)

    for _ in range(PASSES):
        for places, label in zip(rows, labels):
            own_n, w = n[places], weights(z[places], n[places])
            gradient = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - label
            grown = own_n + gradient**2
            z[places] += gradient - (np.sqrt(grown) - np.sqrt(own_n)) / ALPHA * w
            n[places] = grown
            bias_n += gradient**2
            bias -= ALPHA * gradient / (BETA + bias_n**0.5)
    places = np.flatnonzero(np.abs(z) > L1)
    return Model(places, weights(z[places], n[places]).astype(np.float32), bias)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on ``labels`` (doc_id, toxic 0 or 1) and the texts they name.

    Rows with a NULL doc_id or label are left out, repeated ones count once.
    Without any labelled document every score is one half or a little less.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    count = known.count()
    share = int(min(1.0, TRAINING_ROWS / max(count, 1)) * (1 << 20))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share)
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))

    def places(batches):
        for batch in batches:
            for words in word_slices(batch["text"], lower=True, breaks=MARKS):
                found = [np.unique(of << FEATURE_BITS | p) for p, of in features(words)]
                of, p = np.divmod(np.unique(np.concatenate(found)), 1 << FEATURE_BITS)
                cuts = np.searchsorted(of, np.arange(1, len(words.first) - 1))
                rows = slice(words.row, words.row + len(words.first) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][rows], batch["toxic"][rows],
                     pa.array([x.astype("<i4").tobytes() for x in np.split(p, cuts)], pa.binary())],
                    ["doc_id", "toxic", "places"])

    def learn(table: pa.Table) -> pa.Table:
        order = np.argsort(mix(table["doc_id"].to_numpy().astype(np.uint64)), kind="stable")
        rows = [np.frombuffer(x, "<i4") for x in table["places"].to_pylist()]
        model = fit([rows[i] for i in order], table["toxic"].to_numpy()[order])
        return pa.table({"place": np.append(model.places, -1), "weight": np.append(
            model.weights.astype(float), model.intercept)})

    texts = docs.where("doc_id is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = stored(texts.mapInArrow(places, "doc_id long, toxic int, places binary"), "labelled")
    found = by_group(sample.withColumn("model", F.lit(0).cast("long")), "model", learn,
                     "place long, weight double").toArrow()
    place, weight = found["place"].to_numpy(), found["weight"].to_numpy()
    bias = weight[place < 0]
    return Model(place[place >= 0], weight[place >= 0].astype(np.float32), float(bias[0]) if len(bias) else -0.01)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher for toxic) of every document; a NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                score = np.concatenate(list(shared.value.score(batch.column(1))))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def civil_documents(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return row_filter(docs, lambda texts: np.concatenate(list(shared.value.score(texts))) < THRESHOLD)
