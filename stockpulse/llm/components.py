"""Connected components of an edge table, computed wholly inside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tables import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with the lowest of each a's neighbours and a itself."""
    low = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return edges.join(low, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component), ``component`` being the smallest node reachable.

    ``edges`` has integer columns ``a`` and ``b``.  Rounds of large-star and
    small-star steps (Kiveris et al., 2014) link every node to lower nodes
    until each hangs directly on the lowest of its component, in about
    log(n) rounds.  Minima are aggregated before they are shuffled, and a hub
    with many edges meets them in a join that adaptive execution can split.
    Nodes without an edge to another node are not returned.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        large = large.distinct()
        met = _lowest(large)
        small = met.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            met.select("a", F.col("low").alias("b")))
        edges = stored(small.where("a <> b").distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
