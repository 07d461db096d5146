"""Near duplicates, quality rules, toxicity and the language model on small tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpulse.llm import classlm, minhash, quality, toxicity
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def groups_by_all_pairs(texts, size):
    sets = [(i, shingles(t, size)) for i, t in texts if i is not None]
    group = {i: i for i, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_equal_all_pairs(spark, docs, texts):
    copies = [(100 + i, " ".join(w for k, w in enumerate(prose(3, 80).split()) if k % 80 != i * 3))
              for i in range(25)]
    more = spark.createDataFrame(copies, "doc_id long, text string")
    found = minhash.near_duplicates(docs.select("doc_id", "text").union(more), 4).collect()
    want = groups_by_all_pairs(texts + copies, 4)
    assert len(found) == len(texts) + len(copies)
    for row in found:
        assert row.component_id == want.get(row.doc_id)
        assert row.kept == (row.doc_id is None or row.component_id == row.doc_id)
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id} == {
        i: len(shingles(t, 4)) for i, t in texts + copies if i}


def test_long_posting_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 4)
    words = prose(8, 100).split()
    rows = [(i, " ".join(words[:i] + ["changed"] + words[i + 1:])) for i in range(40)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_quality_statistics_equal_a_plain_count(docs, texts):
    found = sorted(quality.quality_report(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.n_words))
    assert len(found) == len(texts)
    for row, (_, text) in zip(found, sorted(texts, key=lambda r: (r[0] is None, r[0], len(r[1] or "")))):
        text = text or ""
        words = WORD.findall(text)
        lines, duplicates = set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                duplicates += line in lines
                lines.add(line)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), duplicates, len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_quality_bands_reject_repeats_and_noise():
    import zstandard

    compress = zstandard.ZstdCompressor(level=quality.LEVEL).compress
    noise = np.random.default_rng(1).integers(33, 126, 6000, dtype=np.uint8).tobytes()
    assert quality.in_band(prose(1, 900).encode(), compress)[1]
    assert not quality.in_band(b"the same words again " * 300, compress)[1]
    assert not quality.in_band(noise, compress)[1]


def test_quality_bands_reject_random_words_of_any_length():
    import zstandard

    compress = zstandard.ZstdCompressor(level=quality.LEVEL).compress
    # Random words made up for the test; they stand for encoded data in a text.
    digits = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
    noise = digits[np.random.default_rng(2).integers(0, 64, 20_000)]
    noise[::9] = 0x20
    noise, good = noise.tobytes(), prose(3, 4000).encode()
    assert not any(quality.in_band(noise[:n], compress)[1] for n in (250, 400, 1000, 1500, 2000, 5000, 20_000))
    assert not quality.in_band(good[:10_240] + noise[:10_240], compress)[1]
    assert not quality.in_band(good[:2048] + noise[:1900], compress)[1]
    assert all(quality.in_band(good[:n], compress)[1] for n in (150, 400, 1000, 2000, 2100, 5000, 20_000))


def test_filters_keep_all_columns_and_accept_empty_tables(docs, no_docs):
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality.good_documents(no_docs).count() == 0
    assert minhash.near_duplicates(no_docs).count() == 0


def test_toxicity_model_finds_held_out_documents(spark, docs, no_docs):
    # The insults stand for a vocabulary that only toxic texts have.
    rows = [(i, prose(i, 60) + (" idiot, you Moron! " if i % 4 == 0 else " ") + prose(-i, 30), int(i % 4 == 0))
            for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.scored(table, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 400)
    assert right >= 198
    assert all(0 <= r.score <= 1 for r in toxicity.scored(docs, model).collect())
    assert toxicity.civil_documents(docs, model).columns == docs.columns
    empty = toxicity.train(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.5 for r in toxicity.scored(docs, empty).collect())


@pytest.mark.parametrize("looked_up", [50, 1 << 18])
def test_language_model_base_score_and_gain(spark, docs, texts, monkeypatch, looked_up):
    monkeypatch.setattr(classlm, "LOOKED_UP", looked_up)
    found = classlm.score_texts(docs, F.coalesce(F.col("doc_id") == 5, F.lit(False))).collect()
    tokens = [(i, [*WORD.findall((t or "").translate(LOWER)), None]) for i, t in texts]
    count = Counter(w for i, ws in tokens if i != 5 for w in ws)
    total, distinct = sum(count.values()), len(count)
    want = sorted((len(ws), sum(count[w] > 0 for w in ws),
                   sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws)) for _, ws in tokens)
    got = sorted((r.n_tokens, r.n_known, r.base_score) for r in found)
    assert {r.train_tokens for r in found} == {total}
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want])
    assert all(r.score < 0 for r in found)


def test_exchange_clusters_words_of_one_language_together():
    rng = np.random.default_rng(3)
    units = np.concatenate([np.append(rng.integers(1, 20, 50) + 20 * (k % 2), 0) for k in range(400)])
    before = np.append(0, units[:-1])
    classes = np.append(0, 1 + np.arange(40) % 2)
    for _ in range(6):
        left, right = np.zeros((41, 3)), np.zeros((41, 3))
        np.add.at(left, (units, classes[before]), 1)
        np.add.at(right, (before, classes[units]), 1)
        classes = classlm.exchange(classes, left, right)
    assert len(set(classes[1:20])) == 1 and len(set(classes[21:40])) == 1 and classes[1] != classes[21]
