"""What users do, from the event log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_sessions(t: Mapping[str, DataFrame], gap: str = "30 minutes") -> DataFrame:
    """Sessions of each user: runs of events with no more than ``gap`` between neighbours.

    Events without a user or a time belong to no session; an event delivered
    twice (equal event_id) counts once.  The same aggregate runs on a stream.
    """
    events = t["events"].where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).dropDuplicates(["event_id"])
    sessions = events.groupBy("user_id", F.session_window("ts", gap).alias("session")).agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("event_type") == "error").alias("error_count"), F.sum("value").alias("total_value"))
    return sessions.select("user_id", F.col("session.start").alias("session_start"), "session_end", "event_count",
                           "error_count", "total_value")
