"""Helpers that several corpus operators share: intermediate tables in the
shared work folder, whole groups out of sorted Arrow batches, and gapless
numbers within groups of any size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.session import work_dir


def documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    The result is computed once, has no lineage to recompute and survives
    lost executors.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that never cut a group, from batches sorted by the integer column ``key``."""
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        keys = table[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if last:
            yield table.slice(0, last)
        held = table.slice(last)
    if held is not None:
        yield held.combine_chunks()


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def by_group(df: DataFrame, key: str, work: Callable[[pa.Table], pa.Table | None],
             schema: str) -> DataFrame:
    """Apply ``work`` to tables of whole groups of equal ``key``.

    Many small groups reach Python together, so the cost per group stays low.
    Groups must be of bounded size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key):
            out = work(table)
            if out is not None:
                yield from out.to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def number_within(df: DataFrame, group: Sequence[str], identity: Sequence[Column], name: str,
                  rows_per_bucket: int = 1000) -> DataFrame:
    """Add a gapless number from 0 within each ``group``, however large it is.

    Rows of a group are dealt by a hash of ``identity`` into buckets of about
    ``rows_per_bucket`` rows.  Buckets are numbered on their own and start
    where the buckets before them end.  ``df`` is read more than once and must
    be stable (a stored table); columns of ``group`` are not NULL and have few
    distinct values (lengths or shards), whose sizes every task gets.
    """
    sizes = df.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / rows_per_bucket).alias("_buckets"))
    # With a shuffled join, a whole group would land in the task that numbers its buckets.
    dealt = df.join(F.broadcast(sizes), list(group)).withColumn(
        "_bucket", F.pmod(F.xxhash64(*identity), F.col("_buckets")))
    keys = [*group, "_bucket"]
    before = (Window.partitionBy(*group).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*identity)) - 1
    return dealt.withColumn("_place", place).join(starts, keys).select(
        *df.columns, (F.col("_start") + F.col("_place")).cast("long").alias(name))


def row_filter(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` for whose ``text`` ``keep`` is true, with all columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(keep(batch["text"])))

    return docs.mapInArrow(run, docs.schema)
