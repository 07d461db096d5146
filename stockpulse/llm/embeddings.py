"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

A vector is compared inside the cell of its nearest centre.  Vectors close to
the border of another cell visit that cell too: if two vectors within the
linking distance have different cells, each lies no farther than that distance
from the plane between the two centres.  So no link is lost to the cells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.components import connected_components
from stockpulse.llm.tables import by_group, group_bounds, stored

# Centres are fitted on about so many vectors, chosen by a hash.
FIT_ROWS = 20_000
FIT_ROUNDS = 10
# Vectors of one label that a cell should hold, and the most centres that are
# sent to tasks.  Larger cells only mean more blocks.
CELL_ROWS = 4096
MAX_CELLS = 2048
BLOCK = 1024


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _vectors(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of equally long lists."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return _unit(rows / np.abs(rows).max(1, keepdims=True))


def spherical_kmeans(rows: np.ndarray, cells: int) -> np.ndarray:
    """Unit centres that maximise the cosine to their vectors; empty cells vanish."""
    centres = rows[:cells]
    for _ in range(FIT_ROUNDS):
        nearest = (rows @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = _unit(sums[np.linalg.norm(sums, axis=1) > 1e-9])
    return centres


def _fitted(sample: pa.Table, largest: dict[int, int]) -> dict[int, np.ndarray]:
    """Centres for the vectors of each length, from a sample of all."""
    lengths = pc.list_value_length(sample["embedding"]).to_numpy()
    return {n: spherical_kmeans(_vectors(sample["embedding"].filter(pa.array(lengths == n)).combine_chunks()),
                                min(MAX_CELLS, -(-largest[n] // CELL_ROWS)))
            for n in np.unique(lengths).tolist()}


def _cells(centres_of: dict[int, np.ndarray], reach: float):
    """A row for each cell that a vector has to be compared in."""
    apart_of = {n: np.linalg.norm(c[:, None] - c[None], axis=2) for n, c in centres_of.items()}

    def of_one_length(batches):
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for n in np.unique(lengths).tolist():
                yield n, batch.filter(pa.array(lengths == n))

    def run(batches):
        for n, batch in of_one_length(batches):
            # A length that the sample missed is rare and has one cell.
            centres, apart = centres_of.get(n, np.eye(1, n)), apart_of.get(n, np.zeros((1, 1)))
            near = _vectors(batch["embedding"]) @ centres.T
            home = near.argmax(1)
            margin = near.max(1, keepdims=True) - near
            # Of two cells, the lower one compares the pair, so only higher homes visit.
            visits = (margin <= reach * apart[home] + 1e-9) & (np.arange(len(centres)) <= home[:, None])
            row, cell = np.nonzero(visits)
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(pa.array(row)), batch["label"].take(pa.array(row)),
                 pa.array(cell), pa.array(cell == home[row])], ["node", "label", "cell", "home"])

    return run


def _linked(cosine: float):
    """For every vector with links in a block pair: how many, and the lowest member it hangs on."""

    def run(table: pa.Table) -> pa.Table | None:
        bounds, found = group_bounds(table["pair"].to_numpy()), []
        nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        first, mixed = table["first"].to_numpy(), table["mixed"].to_numpy()
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            left = np.flatnonzero(first[lo:hi])
            right = np.flatnonzero(~first[lo:hi]) if mixed[lo] else left
            if not len(left) or not len(right):
                continue
            rows = _vectors(table["embedding"].slice(lo, hi - lo).combine_chunks())
            a, b = np.nonzero(rows[left] @ rows[right].T >= cosine)
            a, b = left[a], right[b]
            if mixed[lo]:
                a, b = np.concatenate([a, b]), np.concatenate([b, a])
            a, b = a[a != b], b[a != b]
            some = np.unique(a)
            if not len(some):
                continue
            linked = np.zeros((len(some), len(some)), bool)
            linked[np.searchsorted(some, a), np.searchsorted(some, b)] = True
            label = np.arange(len(some))
            while True:
                lower = np.minimum(label, np.where(linked, label[None], len(some)).min(1))
                lower = lower[lower]
                if (lower == label).all():
                    break
                label = lower
            member = nodes[lo + some]
            found.append(np.stack([member, linked @ copies[lo + some], member[label]]))
        if not found:
            return None
        node, links, root = np.concatenate(found, 1)
        return pa.table({"node": node, "links": links, "root": root})

    return run


def near_duplicates(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``vectors`` has vec_id, embedding and label; only vectors of equal label
    and length are compared.  ``n_links`` counts the other rows with a cosine of at least
    ``cosine``, ``component_id`` is the smallest vec_id reachable over links
    and ``kept`` marks the row that has it.  Vectors that are NULL, empty, zero
    or have NULL or non-finite components link with nothing.  Equal vectors are compared once, whatever their
    number.  Rows without a vec_id count as links and are always kept.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    sound = ("embedding is not null and label is not null and "
             "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
             "and exists(embedding, x -> x <> 0)")
    node = F.when(F.expr(sound), F.xxhash64("label", "embedding"))
    rows = stored(vectors.withColumn("node", node), "vectors")
    # Vectors are told apart by label and length together.
    kind = F.shiftleft(F.col("label").cast("long"), 32) + F.size("embedding")
    distinct = stored(rows.where("node is not null").groupBy("node", kind.alias("label"), "embedding")
                      .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("vec_id")), "distinct")
    of_label = distinct.groupBy("label", F.size("embedding").alias("n")).count()
    sizes = of_label.groupBy("n").agg(F.sum("count").alias("total"), F.max("count").alias("largest")).collect()
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    share = int(min(1.0, FIT_ROWS / sum(s.total for s in sizes)) * (1 << 20))
    sample = distinct.where(F.pmod("node", F.lit(1 << 20)) < share).select("node", "embedding").toArrow()
    sample = (sample if sample.num_rows else distinct.limit(1).select("node", "embedding").toArrow()).sort_by("node")
    centres = _fitted(sample, {s.n: s.largest for s in sizes})
    reach = float(np.sqrt(2 - 2 * cosine))

    placed = stored(distinct.select("node", "label", "embedding").mapInArrow(
        _cells(centres, reach), "node long, label long, cell long, home boolean"), "cells")
    # A cell's own vectors meet each other and its visitors; visitors never meet each other.
    sizes = placed.groupBy("label", "cell").agg(
        F.ceil(F.count_if("home") / BLOCK).alias("own"),
        F.ceil(F.count_if(~F.col("home")) / BLOCK).alias("visiting")).where("own > 0")
    block = F.when(F.col("home"), F.pmod(F.xxhash64("node"), F.col("own"))).otherwise(
        F.col("own") + F.pmod(F.xxhash64("node"), F.col("visiting")))
    partners = F.col("own") + F.when(F.col("home"), F.col("visiting")).otherwise(0)
    pairs = (placed.join(sizes, ["label", "cell"]).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), partners - 1)))
             .select("node", (F.col("block") <= F.col("other")).alias("first"),
                     (F.col("block") != F.col("other")).alias("mixed"),
                     F.xxhash64("label", "cell", F.least("block", "other"), F.greatest("block", "other"))
                     .alias("pair")))
    compared = pairs.join(distinct.select("node", "embedding", "copies"), "node")
    links = stored(by_group(compared, "pair", _linked(cosine), "node long, links long, root long"), "links")

    labels = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    member = (distinct.select("node", "copies", "vec_id").join(counted, "node", "left")
              .join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = member.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    of_node = member.join(lowest, "component").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return rows.select("vec_id", "node").join(of_node, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
