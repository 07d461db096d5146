"""Spark session settings and the shared work folder of a job.

Jobs that persist intermediate tables, stream checkpoints or outputs write
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), read
from the session.  Only when it is unset (a laptop or a test) does
``work_dir`` choose a local folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (remembered ids, per-key aggregates) on local disk
    # through RocksDB rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # The streaming aggregates have no event-time watermark to advance, and
    # remembered ids are evicted on the next batch with data, so batches
    # without new rows would only add state commits.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "stockpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Session with UTC time zone and adaptive execution switched on."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` when the cluster names one, else the folder set
    on the Spark context.  When neither is set, a session on one machine gets
    a fresh local folder through ``SparkContext.setCheckpointDir``; on a
    cluster, whose machines would not see it, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockpulse-"))
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "stockpulse", job, uuid.uuid4().hex)
