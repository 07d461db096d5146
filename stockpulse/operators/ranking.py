"""Ordering helpers: top-k with a deterministic tie-break, full sorts and a
distributed global rank with a running total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import checkpoint_root


def _key(c: str | Column, descending: bool) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.desc_nulls_last() if descending else col.asc_nulls_last()


def ordered(df: DataFrame, by: Sequence[str | Column], tiebreak: Sequence[str] = (),
            descending: bool = True) -> DataFrame:
    """Sort by ``by`` (NULLs last) and then ascending by the tie-break keys."""
    return df.orderBy(*[_key(c, descending) for c in by], *[F.col(t).asc() for t in tiebreak])


def top_k(df: DataFrame, by: Sequence[str | Column], tiebreak: Sequence[str],
          k: int | None, descending: bool = True) -> DataFrame:
    """The first ``k`` rows by ``by`` then ``tiebreak``; all rows when k is None.

    ``orderBy`` directly followed by ``limit`` plans as TakeOrderedAndProject:
    each partition keeps its own k best rows and only those reach the final
    merge, so no full sort or single-task shuffle of the input happens.
    """
    out = ordered(df, by, tiebreak, descending)
    return out if k is None else out.limit(k)


def global_rank(df: DataFrame, order: Sequence[Column], value: str,
                rank_col: str = "rank", running_col: str = "running_total",
                total_col: str | None = None) -> DataFrame:
    """Add a 1-based global rank and a running total of ``value`` in ``order``.

    A window without ``partitionBy`` would pull every row into one task.
    Instead the rows are range-partitioned and sorted by ``order``; each
    range partition numbers its own rows and sums its own values, the
    per-partition counts and sums (one row per partition) are turned into
    offsets, and the offsets are joined back by partition id.  ``order``
    must be a total order (end it with a unique key) for ranks to be unique.
    With ``total_col`` the grand total of ``value`` is added to every row,
    taken from the same per-partition sums.

    The sorted rows are checkpointed with their partition number, since the
    numbering and the offsets must see the same ranges and two sorts of one
    table need not draw them alike.
    """
    value_type = df.schema[value].dataType
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    in_part = Window.partitionBy("_pid").orderBy(*order)
    local = sorted_df.withColumns({
        "_local_rank": F.row_number().over(in_part),
        "_local_sum": F.sum(value).over(in_part.rowsBetween(Window.unboundedPreceding, 0)),
    })
    parts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                          F.sum(value).alias("_s"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding,
                                               Window.unboundedFollowing)
    offsets = parts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rank_offset"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_sum_offset"),
        F.sum("_s").over(whole).cast(value_type).alias("_grand_total"))
    # One row per partition: the offsets table is bounded by the partition count.
    out = local.join(F.broadcast(offsets), "_pid")
    out = out.withColumns({
        rank_col: (F.col("_rank_offset") + F.col("_local_rank")).cast("bigint"),
        running_col: (F.col("_sum_offset") + F.col("_local_sum")).cast(value_type),
    })
    if total_col:
        out = out.withColumnRenamed("_grand_total", total_col)
    return out.drop("_pid", "_local_rank", "_local_sum", "_rank_offset", "_sum_offset",
                    "_grand_total")
