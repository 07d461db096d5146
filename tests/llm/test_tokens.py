"""Encoding, token files, packing and sharding: exact round trips on small tables."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockpulse.llm import bpe, packing, sharding, tokenfiles
from stockpulse.llm.eliasfano import EliasFano
from stockpulse.llm.tables import number_within, stored
from stockpulse.llm.tokens import UNITS_WITH_BLANKS, UNITS_WITHOUT_BLANKS, file_encoder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")


def numbers(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def byte_pairs():
    ranks = bpe.read_ranks(RANKS)
    return bpe.Encoder(ranks), tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aaabcdeinrst  \n'-=0é漢\U0001f642\x1c "), max_size=60))
def test_transducer_equals_the_merge_loop(byte_pairs, text):
    assert numbers(byte_pairs[0].encode([text])[0]) == byte_pairs[1].encode_ordinary(text)


@pytest.mark.parametrize("name, units", [
    ("byte_bpe_50k.json", UNITS_WITH_BLANKS), ("word_bpe_49k.json", UNITS_WITHOUT_BLANKS)])
def test_unit_encoding_equals_whole_texts(name, units, texts):
    path = os.path.join(FOLDER, name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    found = [t or "" for _, t in texts] + ["  a  b \n\n c", "\t\tx\r\ny  \n", "a,b.c ,. |"]
    rng = random.Random(2)
    parts = [" ", " ", "\n", "\u2003", "\xa0", "word", "Éte", "ß", "x", "9", ".", ",", "'s", "|", "…", "ı", "İ", "漢", "\x1c", "×"]
    found += ["".join(rng.choices(parts if n % 2 else parts[:3] + parts[5:], k=30)) for n in range(400)]
    for text, ids in zip(found, file_encoder(path, units)(found)):
        assert numbers(ids) == whole.encode(text, add_special_tokens=False).ids


def test_decoded_ids_give_the_texts_back(docs, no_docs, texts):
    rows = bpe.decode_ids(bpe.encode_texts(docs, RANKS), RANKS).collect()
    assert sorted(r.text for r in rows) == sorted(t or "" for _, t in texts)
    assert sorted(map(tuple, bpe.round_trip(docs, RANKS).collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert bpe.encode_texts(no_docs, RANKS).count() == 0


@given(st.lists(st.integers(0, 5000), max_size=700))
def test_elias_fano_returns_every_value(steps):
    values = np.cumsum(steps, dtype=np.int64)
    code = EliasFano.encode(values)
    assert code.values().tolist() == values.tolist()
    assert [code.select(i) for i in range(0, len(values), 7)] == values[::7].tolist()
    for start in range(0, len(values), 97):
        assert code.values(start, start + 300 if start + 300 < len(values) else None).tolist() == values[start:start + 300].tolist()


def test_token_files_hold_all_documents_in_order(docs, no_docs, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    manifest = tokenfiles.write_corpus(docs, path, end_id=2)
    rows = sorted(tokenfiles.read_corpus(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    ends = np.cumsum([len(r.ids) // 4 for r in rows]).tolist()
    assert [r.start for r in rows] == [0, *ends[:-1]]
    file = tokenfiles.TokenFile(manifest.orderBy("file").first()["path"])
    assert file.document(0).tolist() == numbers(rows[0].ids)
    assert tokenfiles.read_corpus(tokenfiles.write_corpus(no_docs, path, end_id=2)).count() == 0


def test_packing_places_every_token_once(spark):
    rng = np.random.default_rng(4)
    rows = [(i % 900, bytes(4 * int(n))) for i, n in enumerate(rng.integers(1, 260, 1000))] + [(None, bytes(40))]
    documents = spark.createDataFrame(rows, "doc_id long, ids binary")
    pieces = packing.pack(packing.cut(documents, 100).drop("ids"), 100).collect()
    assert sum(r.length for r in pieces) == sum(len(ids) // 4 for _, ids in rows)
    bins: dict[int, list] = {}
    for r in pieces:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in bins.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    assert len(bins) <= 1.01 * sum(r.length for r in pieces) / 100 + 1


def test_a_bin_takes_two_pieces_for_its_smallest():
    counts = np.bincount([60, 30, 22, 17], minlength=101)
    # Greedy: 60 + 30 leaves 10; 22 + 17 fill the gap of 40 better than 30.
    assert packing.fill_bin(counts, 100) == [60, 22, 17]


def test_shards_are_even_and_slots_gapless(spark, docs, no_docs):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 20)).alias("source"),
        F.when(F.col("id") % 3 == 0, "same text").otherwise(F.repeat(F.lit("é"), (F.col("id") % 90).cast("int")))
        .alias("text"))
    found = sharding.shard_documents(rows, 7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * found["size"].max()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard_documents(docs, 3).count() == docs.count()
    assert sharding.shard_documents(no_docs, 3).count() == 0


def test_a_large_group_is_numbered_in_many_tasks(spark):
    """The numbering window runs on a shuffle by group and bucket, whatever Spark may broadcast by itself."""
    rows = stored(spark.range(20_000).select("id", (F.col("id") % 3 == 7).cast("int").alias("one")), "numbered")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        numbered = number_within(rows, ["one"], [F.col("id")], "n")
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        places = [r.n for r in numbered.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search(r"row_number.*?Exchange hashpartitioning\(one#\d+, _bucket#", plan, re.S)
    assert sorted(places) == list(range(20_000))
