"""File-system queries through the cluster's Hadoop file system, so paths on
HDFS, object stores and local disks behave alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching ``pattern`` (empty when nothing matches)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(conf).globStatus(path)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses)


def modified(spark: SparkSession, path: str) -> int:
    """Modification time of ``path`` in milliseconds (0 when it is missing)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return int(fs.getFileStatus(p).getModificationTime()) if fs.exists(p) else 0


def size(spark: SparkSession, pattern: str) -> int:
    """Bytes of all files and folders matching ``pattern``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(p) for p in glob(spark, pattern)]
    return sum(int(p.getFileSystem(conf).getContentSummary(p).getLength()) for p in paths)
