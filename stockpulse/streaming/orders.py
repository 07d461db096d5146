"""Streams that follow single orders: receipts of purchase orders, and work
orders that pass their due date.

Both keep one state entry per order and write the changed ones batch by
batch.  What depends on the time of asking (is an order overdue by now?) is
worked out when the result is read, so it needs no further row to arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockpulse.functions.periods import parse_as_of, ts_lit
from stockpulse.functions.stock import QTY_SUM_TYPE
from stockpulse.sources.files import glob
from stockpulse.sources.schemas import SCHEMAS
from stockpulse.streaming.core import drop_replays, latest_rows, start_keyed, state_settings, table_stream
from stockpulse.streaming.jobs import REPLAY_DELAY, Job, JobPaths

# Purchase orders and their receipts --------------------------------------------


def purchase_state(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per purchase order id: the order, if it is known, and the totals of its receipts.

    Orders and receipts share one aggregate instead of a join of two streams:
    either may come first by any length of time, and no receipt is held back.
    """
    ordered = F.struct("item_id", "status", "quantity_ordered")
    known = orders.select("purchase_order_id", ordered.alias("order"))
    received = drop_replays(receipts, ["receipt_id"], REPLAY_DELAY).select(
        "purchase_order_id", "quantity_received", "received_at")
    return (known.unionByName(received, allowMissingColumns=True).groupBy("purchase_order_id")
            .agg(F.max("order").alias("order"),
                 F.coalesce(F.sum("quantity_received"), F.lit(0)).cast(QTY_SUM_TYPE).alias("received_quantity"),
                 F.count("received_at").alias("receipt_count"),
                 F.max("received_at").alias("last_received_at")))


def purchase_progress(state: DataFrame) -> DataFrame:
    """Per known purchase order: what was received and what is still to come."""
    outstanding = F.col("order.quantity_ordered") - F.col("received_quantity")
    return state.where(F.col("order").isNotNull()).select(
        "purchase_order_id", "order.*", "received_quantity", "receipt_count", "last_received_at",
        F.greatest(outstanding, F.lit(0)).cast(QTY_SUM_TYPE).alias("outstanding_quantity"))


def unmatched_receipts(state: DataFrame) -> DataFrame:
    """Receipts so far without a purchase order, summed per missing order id."""
    return state.where(F.col("order").isNull()).drop("order")


def start_purchase_receipts(spark: SparkSession, orders: str, receipts: str, paths: JobPaths,
                            available_now: bool = True, max_files: int | None = None,
                            interval: str | None = None) -> StreamingQuery:
    """Read both folders as streams and keep the state of every purchase order."""
    state = purchase_state(table_stream(spark, orders, "purchase_order", max_files, paths.checkpoint),
                           table_stream(spark, receipts, "purchase_receipt", max_files, paths.checkpoint))
    with state_settings(spark, orders, receipts):
        return start_keyed(state, paths.output, paths.checkpoint, available_now, interval)


def read_purchase_state(spark: SparkSession, paths: JobPaths) -> DataFrame:
    tables = (spark.createDataFrame([], SCHEMAS[name]) for name in ("purchase_order", "purchase_receipt"))
    return latest_rows(spark, paths.output, purchase_state(*tables).schema, ["purchase_order_id"])


# Overdue work orders ------------------------------------------------------------


def work_order_versions(work_orders: DataFrame) -> DataFrame:
    """Per work order: all its versions, repeated deliveries once."""
    version = F.struct("modified_at", "status", "due_date", "item_id", "quantity_required")
    return work_orders.groupBy("work_order_id").agg(F.collect_set(version).alias("versions"))


def overdue_work_orders(versions: DataFrame, as_of) -> DataFrame:
    """One alert per work order that passed its due date while open, by ``as_of``.

    A version holds until the order's next one, the last one until ``as_of``.
    The first version that was open past its due date gives the alert, even if
    the order was closed or postponed later.
    """
    as_of = ts_lit(parse_as_of(as_of))
    known = F.array_sort(F.filter("versions", lambda v: v["modified_at"] <= as_of))
    late = F.filter("known", lambda v, i: (v["status"] == 2) & (
        v["due_date"] < F.coalesce(F.get("known", i + 1)["modified_at"], as_of)))
    return (versions.select("work_order_id", known.alias("known"))
            .select("work_order_id", F.get(late, F.lit(0)).alias("v")).where(F.col("v").isNotNull())
            .select("work_order_id", "v.item_id", "v.due_date", "v.quantity_required",
                    F.greatest("v.due_date", "v.modified_at").alias("overdue_since")))


WORK_ORDER_VERSIONS = Job("work_order", work_order_versions, ("work_order_id",))


def send_new_alerts(spark: SparkSession, paths: JobPaths, as_of) -> DataFrame:
    """Append alerts for orders that have had none to the ``alerts`` table, and return that table.

    Call it as often as alerts are wanted.  A call that failed has appended
    nothing, and a repeated call appends nothing twice.
    """
    folder = os.path.join(paths.root, "alerts")
    found = overdue_work_orders(WORK_ORDER_VERSIONS.read(spark, paths), as_of)
    if glob(spark, os.path.join(folder, "_SUCCESS")):
        sent = spark.read.schema(found.schema).parquet(folder)
        found = found.join(sent.select("work_order_id"), "work_order_id", "left_anti")
    found.write.mode("append").parquet(folder)
    return spark.read.schema(found.schema).parquet(folder)
