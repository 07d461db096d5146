"""The class model against a plain one that walks over words."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockpulse.llm import classlm
from stockpulse.llm.hashing import word_slices

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.mark.parametrize("looked_up", [0, 50, 1 << 18])
def test_scores_equal_a_plain_class_model(spark, docs, texts, monkeypatch, looked_up):
    """However many words tasks look up and however many are joined."""
    monkeypatch.setattr(classlm, "LOOKED_UP", looked_up)
    held_out = F.coalesce(F.col("doc_id").isin(5, 12), F.lit(False))
    model = classlm.cluster_words(docs.where(~held_out), frequent_words=30)
    learnt = {r["word"]: (r["n"], r["class"]) for r in model.words.collect()}
    training = [words_of(t) for i, t in texts if i not in (5, 12)]
    count = Counter(w for ws in training for w in ws)

    def known(word):
        found = next(word_slices(pa.array([word]), lower=True))
        n, own = learnt.get(int(found.hashes.view(np.int64)[0]), (0, int(model.endings[classlm._endings(found)[0]])))
        assert n == count[word]
        return own

    own = {w: known(w) for _, t in texts for w in words_of(t)}
    pairs = Counter(p for ws in training for c in [[0, *(own[w] for w in ws), 0]] for p in zip(c, c[1:]))
    before, tokens, kinds = Counter(), Counter(), Counter(own[w] for w in count)
    for (a, _), n in pairs.items():
        before[a] += n
    for w, n in count.items():
        tokens[own[w]] += n

    def score(text):
        total, last = 0.0, 0
        for w in [*words_of(text), None]:
            c = own[w] if w else 0
            total += math.log10((pairs[last, c] + 0.1) / (before[last] + 0.1 * classlm.CLASSES))
            total += math.log10((count[w] + 0.1) / (tokens[c] + 0.1 * (kinds[c] + 1))) if w else 0
            last = c
        return total

    found = classlm.score_texts(docs, held_out, frequent_words=30).collect()
    assert sorted(r.score for r in found) == pytest.approx(sorted(score(t) for _, t in texts))


def test_words_move_to_the_likeliest_class():
    """Against the likelihood of all pairs, counted anew for every class."""
    rng = np.random.default_rng(5)
    classes, count = np.append(0, rng.integers(1, 5, 40)), 5
    before = rng.integers(0, 6, (41, count))
    pairs = classlm._pairs(classes, before) + rng.integers(40, 90, (count, count))
    rows = []
    for word in range(3):
        left, right = rng.multinomial(9, [1 / count] * count), rng.multinomial(9, [1 / count] * count)
        rows += [(word, 1 + word, p, int(n)) for p, n in enumerate([*left, *right]) if n]
    table = pa.table({"word": [r[0] for r in rows], "link": [r[1] * 2 * count + r[2] for r in rows],
                      "n": [r[3] for r in rows]})

    def likelihood(word, to):
        moved = pairs.copy()
        for _, own, place, n in (r for r in rows if r[0] == word):
            for c, sign in ((own, -1), (to, 1)):
                moved[(place, c) if place < count else (c, place - count)] += sign * n
        f = classlm._entropy
        return f(moved).sum() - f(moved.sum(0)).sum() - f(moved.sum(1)).sum()

    found = classlm.best_classes(pairs)(table)
    assert found["n"].to_pylist() == [9, 9, 9]
    assert found["class"].to_pylist() == [max(range(1, count), key=lambda c: likelihood(w, c)) for w in range(3)]


def test_rare_words_join_the_class_of_their_kind(spark):
    """Two made-up kinds of words take turns and all end alike; only twelve words are frequent."""
    rng = np.random.default_rng(2)
    texts = [(" ".join(f"{'ab'[k % 2]}{min(int(rng.exponential(9)), 40)}xyz" for k in range(60)),) for _ in range(200)]
    found = classlm.cluster_words(spark.createDataFrame(texts, "text string"), frequent_words=12)
    kinds = {int(next(word_slices(pa.array([word]), lower=True)).hashes.view(np.int64)[0]): word[0]
             for word in {w for t, in texts for w in t.split()}}
    tokens = Counter()
    for row in found.words.collect():
        tokens[row["class"], kinds[row["word"]]] += row["n"]
    mixed = sum(min(tokens[c, "a"], tokens[c, "b"]) for c in {c for c, _ in tokens})
    assert mixed < 0.02 * sum(tokens.values())


def test_no_documents_give_no_scores(spark, no_docs):
    assert classlm.score_texts(no_docs, F.lit(False)).count() == 0
