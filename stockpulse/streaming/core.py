"""Building blocks of the streaming jobs: sources, replay de-duplication,
keyed results and a helper that runs a query to its end.

Sources are Parquet folders (or a glob) read with the table's declared
schema; every new file is a new arrival.  Progress (which files were read)
and operator state (aggregates, remembered ids) live in the query's
checkpoint folder, so a stopped job restarts where it left off.

Results are keyed rows: each micro-batch is written to its own folder,
``batch_id=N``.  A batch that runs again after a failure overwrites what it
had written, so no batch counts twice.  The current result is the row of the
newest batch for each key.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockpulse.session import DEFAULT_CONF
from stockpulse.sources.files import glob, size
from stockpulse.sources.schemas import SCHEMAS
from stockpulse.sources.tables import conform

# Every file counts, whatever its date; the source remembers the names of all it has read.
MAX_FILE_AGE = "36500d"
ARRIVED = "_arrived_at"
# Bytes of source files whose rows one task puts into its part of the state; much larger parts slow down.
STATE_PART_BYTES = 8 * 2**20


def table_source_path(base: str, name: str) -> str:
    """Stream path of table ``name`` stored as ``{base}/{name}.parquet``.

    A file stream source needs a folder or a glob; the glob below matches
    exactly that file, or that folder when the table is stored as one.
    """
    path = os.path.join(base, f"{name}.parquet")
    if os.path.isdir(path):
        return path
    return os.path.join(base, f"{name}[.]parquet")


@contextmanager
def state_settings(spark: SparkSession, *paths: str) -> Iterator[None]:
    """Let a query started inside keep its state on disk, in enough parts for what lies at ``paths``.

    Spark's own default holds all state in the executors' memory.  Adaptive
    execution doesn't size the shuffles of stateful streams, so with a fixed
    number of parts each task would grow with the table.  A query that restarts
    keeps the settings in its checkpoint.
    """
    parts, store = "spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass"
    usual = {name: spark.conf.get(name) for name in (parts, store)}
    needed = math.ceil(sum(size(spark, path) for path in paths) / STATE_PART_BYTES)
    spark.conf.set(parts, str(max(int(usual[parts]), needed)))
    spark.conf.set(store, DEFAULT_CONF[store])
    try:
        yield
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


def watermark(spark: SparkSession, checkpoint: str | None) -> int:
    """How far the event time of the query behind ``checkpoint`` has come, in milliseconds."""
    logs = [log for log in ("offsets", "commits") if checkpoint and glob(spark, os.path.join(checkpoint, log, "[0-9]*"))]
    if not logs:
        return 0
    lines = spark.read.text([os.path.join(checkpoint, log) for log in logs])
    found = F.regexp_extract("value", r'atchWatermarkMs":(\d+)', 1)
    return lines.agg(F.max(F.when(found != "", found).cast("long"))).first()[0] or 0


def table_stream(spark: SparkSession, path: str, table: str,
                 max_files_per_trigger: int | None = None, checkpoint: str | None = None) -> DataFrame:
    """Read ``path`` as an unbounded stream of rows of ``table``.

    Rows carry the time they arrived: when their file was written, but no
    earlier than what the query behind ``checkpoint`` already treats as past.
    So a file that keeps an old date counts like any other.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Watermarks start at 1970-01-01, the date of files whose time was not kept.
    floor = F.timestamp_millis(F.lit(max(watermark(spark, checkpoint) + 1, 86_400_000)))
    rows = reader.parquet(path)
    arrived = F.greatest("_metadata.file_modification_time", floor)
    return conform(rows, table).withColumn(ARRIVED, arrived)


def drop_replays(df: DataFrame, keys: Sequence[str], replay_delay: str = "8 days") -> DataFrame:
    """Drop rows whose ``keys`` were already seen, remembering each key for
    at least ``replay_delay`` after it arrived.

    Keys age with the files' times, not with the clock: after a long stop the
    backlog is handled as if it had been read on time.  No date in the data
    matters, so only true repeats are dropped, however the rows are ordered.
    On a batch DataFrame this is a plain ``dropDuplicates``, so a job's
    transform runs unchanged in batch.
    """
    if not df.isStreaming:
        return df.dropDuplicates(list(keys))
    return df.withWatermark(ARRIVED, replay_delay).dropDuplicatesWithinWatermark(list(keys)).drop(ARRIVED)


def latest_rows(spark: SparkSession, folder: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the newest batch under ``folder``."""
    if not glob(spark, os.path.join(folder, "batch_id=*")):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(folder)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, "_v.*").select(*schema.fieldNames())


def start_keyed(result: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                interval: str | None = None) -> StreamingQuery:
    """Start ``result``, writing the changed rows of each micro-batch under ``folder``.

    With ``available_now`` the query reads everything present at start and
    stops; otherwise it runs until stopped, one micro-batch per ``interval``
    (for example ``"1 minute"``) or back to back when no interval is given.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))

    writer = (result.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for ``query`` to end and raise its error, if any.

    Rows that arrive with an older date than the query remembers, while it
    runs, can't be told from repeats.  They stop it with an error instead of
    being lost unseen.
    """
    ended = False
    while not ended:
        ended = query.awaitTermination(30)
        late = sum(s.numRowsDroppedByWatermark for p in query.recentProgress for s in p.stateOperators)
        if late:
            query.stop()
            raise RuntimeError(f"{late} rows came in files dated before what the stream remembers; "
                               "copy these files in again and restart")
    if query.exception() is not None:
        raise query.exception()
