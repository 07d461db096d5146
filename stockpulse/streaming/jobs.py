"""Streaming jobs over the movement, invoice and work-order extracts.

Each job is a transform that applies equally to a stream or a batch
DataFrame of its table.  ``Job.start`` runs it as a Structured Streaming
query (``available_now`` reads what is there and stops; otherwise it runs
continuously) and ``Job.read`` returns the current result table.  The result
never depends on arrival order or batching, and a restart from the same
checkpoint neither loses nor repeats rows.

* Movements are de-duplicated by ``transaction_id`` with ``drop_replays``:
  ids are remembered for the replay delay counted from their file's arrival, so late
  movements (recorded long after they happened) and rows dated ahead are
  always counted.
* Aggregates run in update mode without an event-time watermark: a movement
  counts in its own day or week however late it arrives.  Their state holds
  one entry per output row.
* Work orders keep their current version per id in the state store
  (``max(struct(modified_at, ...))``), which is order-independent and
  idempotent: an older version never replaces a newer one.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockpulse.functions.stock import QTY_SUM_TYPE
from stockpulse.sources.schemas import SCHEMAS
from stockpulse.streaming.core import drop_replays, latest_rows, start_keyed, state_settings, table_stream

REPLAY_DELAY = "8 days"


@dataclass(frozen=True)
class JobPaths:
    """Where one streaming job keeps its checkpoint and its output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def output(self) -> str:
        return os.path.join(self.root, "output")


def _movements(tx: DataFrame) -> DataFrame:
    return drop_replays(tx, ["transaction_id"], REPLAY_DELAY).where(F.col("item_id").isNotNull())


def _qty_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(QTY_SUM_TYPE)


# Transforms: each applies to a stream or to a batch DataFrame of the table.

def daily_item_movements(tx: DataFrame) -> DataFrame:
    """Per item and day: inbound, outbound and net units and movements."""
    q = F.col("quantity")
    return (_movements(tx).groupBy("item_id", F.to_date("transaction_date").alias("day"))
            .agg(_qty_sum(F.when(q > 0, q)).alias("inbound_units"),
                 _qty_sum(F.when(q < 0, -q)).alias("outbound_units"),
                 _qty_sum(q).alias("net_quantity"),
                 F.count(F.lit(1)).alias("movement_count")))


def stock_balance(tx: DataFrame) -> DataFrame:
    """Per item: running net movement, receipts, issues and latest date."""
    q = F.col("quantity")
    return (_movements(tx).groupBy("item_id")
            .agg(_qty_sum(q).alias("net_quantity"),
                 _qty_sum(F.when(q > 0, q)).alias("receipts"),
                 _qty_sum(F.when(q < 0, -q)).alias("issues"),
                 F.max("transaction_date").alias("last_movement_date"),
                 F.count(F.lit(1)).alias("movement_count")))


def weekly_outbound(tx: DataFrame) -> DataFrame:
    """Outbound units per item in tumbling Monday-started weeks."""
    # Tumbling 7-day windows; the epoch is a Thursday, so a 4-day offset
    # starts every window on Monday 00:00.
    w = F.window("transaction_date", "7 days", "7 days", "4 days")
    return (_movements(tx).where(F.col("quantity") < 0)
            .groupBy("item_id", w.alias("w"))
            .agg(_qty_sum(-F.col("quantity")).alias("outbound_units"),
                 F.count(F.lit(1)).alias("movement_count"))
            .select("item_id", F.col("w.start").alias("window_start"), "outbound_units",
                    "movement_count"))


def daily_customer_revenue(inv: DataFrame) -> DataFrame:
    """Revenue and invoices per day of invoice creation and customer."""
    rev = inv.where(F.col("status").isin(2, 5) & (F.col("is_credit") == F.lit(False))
                    & F.col("create_date").isNotNull())
    return (rev.groupBy(F.to_date("create_date").alias("day"), "customer_id")
               .agg(F.sum("total_amount").cast(QTY_SUM_TYPE).alias("revenue"),
                    F.count(F.lit(1)).alias("invoice_count")))


def daily_revenue_totals(per_customer: DataFrame) -> DataFrame:
    """Per day: revenue, invoices and distinct (non-NULL) customers.

    Distinct counts are not available on streams, so the stream keeps one
    state entry per (day, customer) and the day totals are summed from the
    published rows; no set of customers is ever held in one place.
    """
    return (per_customer.groupBy("day")
            .agg(F.sum("revenue").cast(QTY_SUM_TYPE).alias("revenue"),
                 F.sum("invoice_count").cast("bigint").alias("invoice_count"),
                 F.count("customer_id").alias("customer_count")))


def daily_revenue(inv: DataFrame) -> DataFrame:
    """Revenue, invoices and distinct customers per day of invoice creation."""
    return daily_revenue_totals(daily_customer_revenue(inv))


WORK_ORDER_COLUMNS = tuple(SCHEMAS["work_order"].fieldNames())


def _latest_version(wo: DataFrame) -> DataFrame:
    others = [c for c in WORK_ORDER_COLUMNS if c not in ("work_order_id", "modified_at")]
    packed = F.struct(F.col("modified_at"), *[F.col(c) for c in others])
    return (wo.groupBy("work_order_id").agg(F.max(packed).alias("v"))
              .select("work_order_id", *[F.col(f"v.{c}").alias(c) for c in others],
                      F.col("v.modified_at").alias("modified_at")))


def work_order_state(wo: DataFrame) -> DataFrame:
    """Current version (latest ``modified_at``) of every work order."""
    return _latest_version(wo)


def open_work_orders_by_item(state: DataFrame) -> DataFrame:
    """Open count and quantity per item from the current work-order state."""
    return (state.where(F.col("status") == 2).groupBy("item_id")
                 .agg(F.count(F.lit(1)).alias("open_count"),
                      _qty_sum(F.col("quantity_required")).alias("open_quantity")))


def clean_transactions(tx: DataFrame) -> DataFrame:
    """Movements with repeated deliveries dropped, columns unchanged."""
    return drop_replays(tx, ["transaction_id"], REPLAY_DELAY)


@dataclass(frozen=True)
class Job:
    """A keyed streaming aggregate whose changed rows are written batch by batch."""

    table: str
    transform: object
    keys: tuple[str, ...]
    finish: object = None

    def schema(self, spark: SparkSession):
        empty = spark.createDataFrame([], SCHEMAS[self.table])
        return self.transform(empty).schema

    def start(self, spark: SparkSession, source: str, paths: JobPaths,
              available_now: bool = True, max_files: int | None = None,
              interval: str | None = None) -> StreamingQuery:
        stream = self.transform(table_stream(spark, source, self.table, max_files, paths.checkpoint))
        with state_settings(spark, source):
            return start_keyed(stream, paths.output, paths.checkpoint, available_now, interval)

    def read(self, spark: SparkSession, paths: JobPaths) -> DataFrame:
        """The current result: per key, the newest published row, passed
        through ``finish`` when the job has one."""
        rows = latest_rows(spark, paths.output, self.schema(spark), self.keys)
        return self.finish(rows) if self.finish is not None else rows

    def batch(self, df: DataFrame) -> DataFrame:
        """The same result computed in batch from the whole table."""
        out = self.transform(df)
        return self.finish(out) if self.finish is not None else out


DAILY_ITEM_MOVEMENTS = Job("inventory_transaction", daily_item_movements, ("item_id", "day"))
STOCK_BALANCE = Job("inventory_transaction", stock_balance, ("item_id",))
WEEKLY_OUTBOUND = Job("inventory_transaction", weekly_outbound, ("item_id", "window_start"))
DAILY_REVENUE = Job("invoice", daily_customer_revenue, ("day", "customer_id"),
                    daily_revenue_totals)
WORK_ORDER_STATE = Job("work_order", work_order_state, ("work_order_id",))


def read_work_order_state(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """Current state table: the latest version per work order."""
    return WORK_ORDER_STATE.read(spark, paths)


# Clean movement table ---------------------------------------------------------

def start_transaction_ingest(spark: SparkSession, source: str, paths: JobPaths,
                             available_now: bool = True,
                             max_files: int | None = None) -> StreamingQuery:
    """Append first deliveries to a Parquet table (the file sink's commit log
    makes each batch visible exactly once)."""
    clean = clean_transactions(table_stream(spark, source, "inventory_transaction", max_files, paths.checkpoint))
    writer = (clean.writeStream.format("parquet").outputMode("append")
              .option("path", paths.output).option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_settings(spark, source):
        return writer.start()


def read_clean_transactions(spark: SparkSession, paths: JobPaths) -> DataFrame:
    return spark.read.schema(SCHEMAS["inventory_transaction"]).parquet(paths.output)


JOBS = {
    "daily_item_movements": DAILY_ITEM_MOVEMENTS,
    "stock_balance": STOCK_BALANCE,
    "weekly_outbound": WEEKLY_OUTBOUND,
    "daily_revenue": DAILY_REVENUE,
    "work_order_state": WORK_ORDER_STATE,
}


def main(argv: list[str] | None = None) -> None:
    """Run one streaming job from the command line.

    python -m stockpulse.streaming.jobs JOB --source FOLDER --root FOLDER
           [--once] [--interval "1 minute"] [--max-files N]
    """
    import argparse

    from stockpulse.session import build_session
    from stockpulse.streaming.core import run_to_end

    parser = argparse.ArgumentParser(description="Run a streaming job.")
    parser.add_argument("job", choices=sorted(JOBS) + ["clean_transactions"])
    parser.add_argument("--source", required=True, help="folder the feed's files land in")
    parser.add_argument("--root", required=True, help="folder for checkpoint and output")
    parser.add_argument("--once", action="store_true", help="process what is there and stop")
    parser.add_argument("--interval", default=None, help="micro-batch interval")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    args = parser.parse_args(argv)
    spark = build_session()
    paths = JobPaths(args.root)
    if args.job == "clean_transactions":
        query = start_transaction_ingest(spark, args.source, paths, args.once, args.max_files)
    else:
        query = JOBS[args.job].start(spark, args.source, paths, args.once, args.max_files,
                                     args.interval)
    run_to_end(query)


if __name__ == "__main__":
    main()
