"""Licence notices against a plain search of the words."""

from __future__ import annotations

import random
import re

from stockpulse.llm import licenses


def plain_scan(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    phrases = {p for _, p, _ in licenses.NOTICES}
    return len(words), sorted((i, p) for p in phrases for i in range(len(words))
                              if words[i:i + len(p.split())] == p.split())


def test_every_key_phrase_is_found(spark, docs, no_docs):
    rng = random.Random(5)
    vocabulary = "MIT license Apache general public GNU lesser software cc by nc 4 0 the bsd mit-license été".split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(300)]
    texts += ["", None, "license", "x." * 50_000 + "MIT License.", "mitK license", "\x1cmit\nLICENSE\x00"]
    rows = spark.createDataFrame([(i % 50, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, notices string")
    found = licenses.scan_licenses(rows).collect()
    assert len(found) == len(texts)
    for text, row in zip(texts, found):
        assert (row.n_words, sorted((n.first_word, n.phrase) for n in row.notices)) == plain_scan(text)
    assert licenses.scan_licenses(docs).count() == docs.count()
    assert licenses.scan_licenses(no_docs).count() == 0


def test_coverage_tells_notices_from_mentions(spark):
    rows = spark.createDataFrame([(1, "Released under the MIT License."), (2, "mit license")], "doc_id long, text string")
    assert [n.coverage for r in licenses.scan_licenses(rows).collect() for n in r.notices] == [1.0, 0.4]
