"""Phrase mining against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

from stockpulse.llm import collocations


def plain_collocations(rows, least: int) -> set[tuple]:
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {p: n for p, n in count.items() if len(p[1]) > 1 and n >= least}
    inner = {(lang, p[i:i + k]) for (lang, p), n in found.items() for k in range(2, len(p))
             for i in range(len(p) - k + 1) if 100 * n >= 80 * found[lang, p[i:i + k]]}
    out = set()
    for (lang, p), a in found.items():
        if (lang, p) not in inner:
            parts = [(count[lang, p[:k]], count[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            out.add((lang, " ".join(p), a, left, right, total[lang], score))
    return out


def test_counts_and_scores_equal_plain_counting(spark, docs, no_docs):
    rng = random.Random(11)
    vocabulary = "New york the of a river bank run-of the\tmill É x,y z. q\n".split(" ")
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(vocabulary, k=rng.randrange(80)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("en", "same words again  and\tagain " * 400)] + [("fr", "one copied line here")] * 40
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n long, chunk int").repartition(3)
    found = collocations.collocations(table, least=5)
    assert set(map(tuple, found.collect())) == plain_collocations(rows, 5)
    odd = {tuple(r) for r in collocations.collocations(docs, least=2).collect()}
    assert odd == plain_collocations([(r.lang, r.text) for r in docs.collect()], 2)
    assert collocations.collocations(no_docs).count() == 0


def test_best_phrases_of_each_language_are_ranked(spark):
    rows = [("en", p, a, s) for p, a, s in [("b", 5, 9), ("a", 5, 9), ("c", 7, 9), ("d", 1, 10)]] + [("de", "x", 1, 1)]
    table = spark.createDataFrame(rows, "lang string, phrase string, a long, score long")
    top = collocations.top_collocations(table, 3).collect()
    assert sorted((r.lang, r["rank"], r.phrase) for r in top) == [
        ("de", 1, "x"), ("en", 1, "d"), ("en", 2, "c"), ("en", 3, "a")]
