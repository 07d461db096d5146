"""Publishing checked, typed copies of the raw extracts.

``load_source_tables`` checks all ten files against their declared schemas
before anything is written, so a missing or mistyped column fails the load
as a whole.  Each table is then written as Parquet with its declared types
into a fresh run folder; the run is published by appending a commit record
only after every table was written, so readers never see half a load.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.plans.quality import load_statistics
from stockpulse.sources.commits import append_commit
from stockpulse.sources.schemas import SCHEMAS, TABLE_NAMES
from stockpulse.sources.tables import SourceTables, check_schema, table_path

RUN_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def check_files(spark: SparkSession, base: str, names: Sequence[str] = TABLE_NAMES) -> None:
    """Raise ``SchemaMismatch`` if any file lacks a declared column or
    stores one with an incompatible type.  Reads file footers only."""
    for name in names:
        check_schema(name, spark.read.parquet(table_path(base, name)).schema)


def publish_tables(spark: SparkSession, base: str, target: str,
                   names: Sequence[str] = TABLE_NAMES) -> str:
    """Write typed copies of the tables under ``target`` and return the run
    folder.  Nothing is published when any table fails its check."""
    check_files(spark, base, names)
    t = SourceTables(spark, base)
    run = uuid.uuid4().hex
    run_dir = os.path.join(target, "runs", run)
    for name in names:
        t[name].write.mode("errorifexists").parquet(os.path.join(run_dir, name))
    append_commit(spark, os.path.join(target, "_runs"), RUN_SCHEMA, run)
    return run_dir


def current_run(spark: SparkSession, target: str) -> str:
    """Folder of the most recently published load under ``target``."""
    runs = spark.read.schema(RUN_SCHEMA).json(os.path.join(target, "_runs"))
    latest = runs.agg(F.max_by("run", "committed_at").alias("run")).first()
    if latest is None or latest["run"] is None:
        raise FileNotFoundError(f"no published load under {target}")
    return os.path.join(target, "runs", latest["run"])


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(current_run(spark, target), name))


def load_source_tables(spark: SparkSession, base: str, target: str | None = None,
                       names: Sequence[str] = TABLE_NAMES) -> DataFrame:
    """Check the raw files, optionally publish typed copies, and return one
    row of load statistics per table."""
    check_files(spark, base, names)
    if target is not None:
        run_dir = publish_tables(spark, base, target, names)
        frames = {n: spark.read.schema(SCHEMAS[n]).parquet(os.path.join(run_dir, n))
                  for n in names}
        return load_statistics(SourceTables(spark, frames=frames), names)
    return load_statistics(SourceTables(spark, base), names)
