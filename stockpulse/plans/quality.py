"""Data-quality reports over the source tables: load statistics and
referential integrity.

Each table's statistics come from one scan: rows are first collapsed to
distinct rows with their multiplicity, then to distinct keys, then to one
row.  Each step is an aggregation with a map-side partial step, so a key or
a row repeated very often does not load one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.sources.schemas import LINKS, TABLE_NAMES, key_column

Tables = Mapping[str, DataFrame]


def table_statistics(df: DataFrame, name: str) -> DataFrame:
    """One row: rows, distinct rows, NULL keys and repeated keys of a table."""
    key = key_column(name)
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    keys = rows.groupBy(key).agg(F.sum("_n").alias("_rows"),
                                 F.count(F.lit(1)).alias("_distinct_rows"))
    k = F.col(key)
    return keys.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_row_count"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_rows"))), F.lit(0)).cast("bigint")
         .alias("null_key_count"),
        (F.coalesce(F.sum(F.when(k.isNotNull(), F.col("_rows"))), F.lit(0))
         - F.count(k)).cast("bigint").alias("duplicate_key_count"),
    ).select(F.lit(name).alias("table_name"), "*")


def load_statistics(t: Tables, names: Sequence[str] = TABLE_NAMES) -> DataFrame:
    """Load statistics of every table, one row per table."""
    out = None
    for name in names:
        s = table_statistics(t[name], name)
        out = s if out is None else out.unionByName(s)
    return out


def link_integrity(child: DataFrame, child_table: str, column: str, parent: DataFrame,
                   parent_table: str) -> DataFrame:
    """One row: NULL and dangling references from ``child.column`` to the
    parent's key.

    Child references are counted per value before they are matched with the
    parent keys, so the join carries one row per distinct value however
    often a value repeats; one aggregate then sums the matched counts.
    """
    pkey = key_column(parent_table)
    per_value = child.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    known = (parent.select(F.col(pkey).alias(column)).where(F.col(column).isNotNull())
             .distinct().withColumn("_found", F.lit(True)))
    matched = per_value.join(known, column, "left")
    dangling = F.col(column).isNotNull() & F.col("_found").isNull()
    zero = F.lit(0).cast("bigint")
    return matched.agg(
        F.coalesce(F.sum("_n"), zero).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), zero).cast("bigint")
         .alias("null_count"),
        F.coalesce(F.sum(F.when(dangling, F.col("_n"))), zero).cast("bigint")
         .alias("missing_count"),
        F.count_if(dangling).alias("missing_distinct"),
    ).select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
             F.lit(parent_table).alias("parent_table"),
             "child_rows", "null_count", "missing_count", "missing_distinct")


def referential_integrity_report(t: Tables) -> DataFrame:
    """NULL and dangling references for every link between the tables."""
    out = None
    for child, column, parent in LINKS:
        r = link_integrity(t[child], child, column, t[parent], parent)
        out = r if out is None else out.unionByName(r)
    return out
