"""Shards of near-equal bytes from a k-d tree over document metadata.

Every document is a point of metadata ranks (document id, source, language and
length).  A node that has to hold k shards is cut at the weighted median, or
at the fitting share for odd k, of its widest dimension.  Cuts are found for
all nodes of a level together by histograms of a few thousand bins that are
refined where the cut falls; only these reach the driver.  The finished tree
is one expression over the row's own columns, so documents get their shard
without a join or a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tables import number_within, stored

# Keys are cut digit by digit: a histogram has 4096 bins for each node.
DIGIT_BITS = 12
KEY_BITS = 60
# The leading bits of a key are the metadata value; the others split ties.
VALUE_BITS = 24


@dataclass
class Node:
    """A part of the corpus that will hold ``shards`` shards, the first being ``first``."""

    first: int
    shards: int
    key: int = -1
    cut: int = 0
    low: Node | None = None
    high: Node | None = None

    def leaves(self) -> list[Node]:
        return [self] if self.low is None else self.low.leaves() + self.high.leaves()

    def expression(self, keys: list[Column]) -> Column:
        if self.low is None:
            return F.lit(self.first)
        return F.when(keys[self.key] < F.lit(self.cut), self.low.expression(keys)).otherwise(
            self.high.expression(keys))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text and eight for its doc_id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def _points(docs: DataFrame) -> DataFrame:
    """doc_id, size, text_crc32 and the tree's keys k0.. of every document."""
    ends = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    low, span = ends[0] or 0, max(1, (ends[1] or 0) - (ends[0] or 0))
    top = (1 << VALUE_BITS) - 1
    values = [
        (F.coalesce(F.col("doc_id") - low, F.lit(0)) / F.lit(float(span)) * top).cast("long"),
        F.pmod(F.xxhash64(F.coalesce("source", F.lit(""))), F.lit(top)),
        F.pmod(F.xxhash64(F.coalesce("lang", F.lit(""))), F.lit(top)),
        (F.least(F.log2(F.col("size").cast("double")) / 40, F.lit(1.0)) * F.lit(top)).cast("long"),
    ]
    rest = KEY_BITS - VALUE_BITS
    ties = F.shiftrightunsigned(F.xxhash64("doc_id", "size", "text_crc32"), 64 - rest)
    checksum = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", "lang", text_size(F.col("text")).alias("size"),
                       checksum.alias("text_crc32"))
    return rows.select("doc_id", "size", "text_crc32", *[
        F.shiftleft(v, rest).bitwiseOR(ties).alias(f"k{i}") for i, v in enumerate(values)])


def _by_node(nodes: list[Node], value: Callable[[Node], Column]) -> Column:
    """``value(node)`` for the node that the row lies in."""
    out = F.lit(None)
    for node in nodes:
        out = F.when(F.col("node") == node.first, value(node)).otherwise(out)
    return out


def _cut(level: DataFrame, nodes: list[Node], goals: dict[int, float]) -> None:
    """Set each node's cut so that about ``goals[first]`` bytes have a lower key."""
    key = _by_node(nodes, lambda n: F.col(f"k{n.key}"))
    below = dict.fromkeys(goals, 0)
    for shift in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        # node.cut is the prefix found so far.
        inside = F.shiftright(key, shift + DIGIT_BITS) == _by_node(nodes, lambda n: F.lit(n.cut))
        digit = F.shiftright(key, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
        bins = (level.where(inside).groupBy("node", digit.alias("digit"))
                .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).toArrow().to_pylist())
        bins.sort(key=lambda r: (r["node"], r["digit"]))
        left = []
        for node in nodes:
            digit = size = n = 0
            for digit, size, n in ((r["digit"], r["size"], r["n"]) for r in bins if r["node"] == node.first):
                if below[node.first] + size > goals[node.first]:
                    break
                below[node.first] += size
            node.cut = node.cut << DIGIT_BITS | digit
            if n > 1 and shift:
                left.append(node)
            else:
                # The last bin goes where it brings the cut closer to the goal.
                node.cut += goals[node.first] - below[node.first] > size / 2
                node.cut <<= shift
        if not (nodes := left):
            break
        key = _by_node(nodes, lambda n: F.col(f"k{n.key}"))


def build_tree(points: DataFrame, shards: int) -> Node:
    """The k-d tree that splits ``points`` (k0.. and size) into ``shards`` shards."""
    root, names = Node(0, shards), [c for c in points.columns if c.startswith("k")]
    while nodes := [n for n in root.leaves() if n.shards > 1]:
        level = points.withColumn("node", root.expression([F.col(k) for k in names]))
        found = {r["node"]: r for r in level.groupBy("node").agg(
            F.sum("size").alias("size"), *[(F.max(k) - F.min(k)).alias(k) for k in names],
        ).toArrow().to_pylist()}
        goals = {}
        for node in nodes:
            row = found.get(node.first, dict.fromkeys(["size", *names], 0))
            node.key = max(range(len(names)), key=lambda i: row[names[i]])
            goals[node.first] = row["size"] * (node.shards // 2) / node.shards
        _cut(level, nodes, goals)
        for node in nodes:
            half = node.shards // 2
            node.low, node.high = Node(node.first, half), Node(node.first + half, node.shards - half)
    return root


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    Shards are numbered from 0 and get near-equal sums of ``size``; slots are
    gapless from 0 in each.  A NULL text has no bytes and checksum 0; NULL
    metadata count as a value of their own.  Rows that agree in doc_id, size
    and text can't be told apart and share a shard.  Equal texts under other
    doc_ids may go to different shards.
    """
    points = stored(_points(docs), "points")
    keys = [F.col(c) for c in points.columns if c.startswith("k")]
    tree = build_tree(points, shards)
    placed = stored(points.select("doc_id", "size", "text_crc32", tree.expression(keys).alias("shard")), "shards")
    return number_within(placed, ["shard"], [F.col("doc_id"), F.col("text_crc32"), F.col("size")], "slot")
