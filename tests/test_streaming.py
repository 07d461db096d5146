"""Streaming jobs: results equal the batch transform of the whole table,
whatever the arrival order and batching, and a stop and restart neither
loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockpulse.sources import files
from stockpulse.sources.schemas import SCHEMAS
from stockpulse.sources.tables import load_table
from stockpulse.streaming import core, jobs, orders
from stockpulse.streaming.core import run_to_end, table_source_path
from tests.oracle import compare


def _rows(df):
    return df.orderBy(*df.columns).collect()


@pytest.fixture(scope="module")
def arrivals(spark, odd):
    """The odd movement and work-order tables split into arrival files.

    Every tenth movement is delivered again in a later file, on top of the
    copies the table already holds.
    """
    folder = tempfile.mkdtemp(prefix="run-")
    tx = load_table(spark, odd, "inventory_transaction")
    tagged = tx.withColumn("_part", (F.abs(F.hash("transaction_id")) % 4).cast("int"))
    replays = tagged.where(F.col("transaction_id") % 10 == 0).withColumn("_part", F.lit(4))
    out = {}
    for name, df, parts in [("inventory_transaction", tagged.unionByName(replays), 5)]:
        base = os.path.join(folder, name)
        for p in range(parts):
            df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
                os.path.join(base, f"arrival={p:03d}"))
        out[name] = base
    wo = load_table(spark, odd, "work_order")
    base = os.path.join(folder, "work_order")
    # Newest versions first: an older version must not replace a newer one.
    ranked = wo.withColumn("_part", F.when(F.col("modified_at") > "2024-06-01", 0).otherwise(1))
    for p in range(2):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            os.path.join(base, f"arrival={p:03d}"))
    out["work_order"] = base
    return out


def _glob(base):
    return os.path.join(base, "arrival=*")


def _land(spark, arrivals, landing, parts):
    """Move arrival files into the landing folder the stream reads."""
    for p in parts:
        src = os.path.join(arrivals["inventory_transaction"], f"arrival={p:03d}")
        spark.read.parquet(src).coalesce(1).write.parquet(os.path.join(landing, f"a{p:03d}"))


@pytest.mark.parametrize("job", [jobs.DAILY_ITEM_MOVEMENTS, jobs.STOCK_BALANCE,
                                 jobs.WEEKLY_OUTBOUND])
def test_movement_stream_with_restart_equals_batch(spark, odd, arrivals, job):
    run = tempfile.mkdtemp(prefix="run-")
    paths = jobs.JobPaths(os.path.join(run, "job"))
    landing = os.path.join(run, "landing")
    source = os.path.join(landing, "a*")
    # The first run sees two arrival files and stops; after three more land,
    # the restart continues from the checkpoint, one file per batch.
    _land(spark, arrivals, landing, [0, 1])
    run_to_end(job.start(spark, source, paths, max_files=1))
    _land(spark, arrivals, landing, [2, 3, 4])
    run_to_end(job.start(spark, source, paths, max_files=1))
    streamed = job.read(spark, paths)
    batch = job.batch(load_table(spark, odd, "inventory_transaction"))
    problems = compare(_rows(streamed), streamed.columns,
                       _FakeRel(batch.select(*streamed.columns)), ordered=False)
    assert not problems, problems[:3]


def test_work_order_merge_is_order_independent(spark, odd, arrivals):
    paths = jobs.JobPaths(tempfile.mkdtemp(prefix="run-"))
    run_to_end(jobs.WORK_ORDER_STATE.start(spark, _glob(arrivals["work_order"]), paths,
                                           max_files=1))
    state = jobs.read_work_order_state(spark, paths)
    batch = jobs.work_order_state(load_table(spark, odd, "work_order"))
    assert _rows(state) == _rows(batch.select(*state.columns))
    # Re-running over the same files changes nothing.
    run_to_end(jobs.WORK_ORDER_STATE.start(spark, _glob(arrivals["work_order"]), paths))
    assert _rows(jobs.read_work_order_state(spark, paths)) == _rows(state)


def test_clean_movements_keep_first_deliveries(spark, odd, arrivals):
    paths = jobs.JobPaths(tempfile.mkdtemp(prefix="run-"))
    run_to_end(jobs.start_transaction_ingest(spark, _glob(arrivals["inventory_transaction"]),
                                             paths, max_files=1))
    clean = jobs.read_clean_transactions(spark, paths)
    want = load_table(spark, odd, "inventory_transaction").dropDuplicates(["transaction_id"])
    assert clean.count() == want.count()
    assert clean.select("transaction_id").distinct().count() == clean.count()
    assert _rows(clean) == _rows(want)


def land(spark, landing, name, ids, day):
    """Movements of one unit in a file dated ``day`` days from now."""
    target = os.path.join(landing, name)
    rows = [(i, 1, "ISSUE", Decimal(-1), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)) for i in ids]
    spark.createDataFrame(rows, SCHEMAS["inventory_transaction"]).coalesce(1).write.parquet(target)
    for file in os.listdir(target):
        os.utime(os.path.join(target, file), (time.time() + day * 86400,) * 2)


class _FakeRel:
    """Expose a Spark DataFrame through the DuckDB result interface."""

    def __init__(self, df):
        self.description = [(c,) for c in df.columns]
        self._rows = [tuple(r) for r in df.collect()]

    def fetchall(self):
        return self._rows


def test_daily_revenue_stream_equals_batch(spark, odd):
    run = tempfile.mkdtemp(prefix="run-")
    inv = load_table(spark, odd, "invoice")
    landing = os.path.join(run, "landing")
    inv.repartition(3).write.parquet(landing)
    paths = jobs.JobPaths(os.path.join(run, "job"))
    run_to_end(jobs.DAILY_REVENUE.start(spark, landing, paths, max_files=1))
    streamed = jobs.DAILY_REVENUE.read(spark, paths)
    assert _rows(streamed) == _rows(jobs.DAILY_REVENUE.batch(inv).select(*streamed.columns))


def test_repeats_after_a_long_stop_count_once(spark):
    """Twenty days without the stream, then a backlog read file by file in
    which every file repeats movements of the one a week before."""
    run = tempfile.mkdtemp(prefix="run-")
    landing, paths = os.path.join(run, "landing"), jobs.JobPaths(os.path.join(run, "job"))

    def totals():
        source = os.path.join(landing, "d*")
        run_to_end(jobs.STOCK_BALANCE.start(spark, source, paths, max_files=1))
        return [(r.movement_count, r.net_quantity) for r in jobs.STOCK_BALANCE.read(spark, paths).collect()]

    land(spark, landing, "d0", range(10), -27)
    assert totals() == [(10, -10)]
    for week, day in enumerate([-20, -13, -6], start=1):
        land(spark, landing, f"d{week}", range(week * 10 - 10, week * 10 + 10), day)
    assert totals() == [(40, -40)]


def test_files_without_a_date_are_read(spark, odd):
    run = tempfile.mkdtemp(prefix="run-")
    landing, paths = os.path.join(run, "landing"), jobs.JobPaths(os.path.join(run, "job"))
    tx = load_table(spark, odd, "inventory_transaction")
    tx.repartition(3).write.parquet(landing)
    for name in os.listdir(landing):
        os.utime(os.path.join(landing, name), (0, 0))
    run_to_end(jobs.start_transaction_ingest(spark, landing, paths, max_files=1))
    want = tx.select("transaction_id").distinct().count()
    assert jobs.read_clean_transactions(spark, paths).count() == want


def test_a_batch_that_runs_again_counts_once(spark):
    """The stop comes after the last batch was written but before it was noted as done."""
    run = tempfile.mkdtemp(prefix="run-")
    landing, paths = os.path.join(run, "landing"), jobs.JobPaths(os.path.join(run, "job"))
    land(spark, landing, "a", range(10), -2)
    run_to_end(jobs.STOCK_BALANCE.start(spark, os.path.join(landing, "*"), paths, max_files=1))
    land(spark, landing, "b", range(5, 25), -1)
    run_to_end(jobs.STOCK_BALANCE.start(spark, os.path.join(landing, "*"), paths, max_files=1))
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(paths.checkpoint, "commits", name))
    run_to_end(jobs.STOCK_BALANCE.start(spark, os.path.join(landing, "*"), paths, max_files=1))
    assert [r.movement_count for r in jobs.STOCK_BALANCE.read(spark, paths).collect()] == [25]


def test_files_with_an_old_date_count(spark):
    run = tempfile.mkdtemp(prefix="run-")
    landing, paths = os.path.join(run, "landing"), jobs.JobPaths(os.path.join(run, "job"))
    for name, ids, day in [("a", range(10), 0), ("b", range(10, 20), -10), ("c", range(15, 25), -400)]:
        land(spark, landing, name, ids, day)
        run_to_end(jobs.start_transaction_ingest(spark, os.path.join(landing, "*"), paths))
    assert jobs.read_clean_transactions(spark, paths).count() == 25


@pytest.mark.parametrize("first", [["purchase_order"], ["purchase_receipt"]])
def test_receipts_meet_their_orders_whichever_comes_first(spark, odd, first):
    """One table lands whole, the stream stops, then the other lands and some files repeat."""
    run = tempfile.mkdtemp(prefix="run-")
    paths = jobs.JobPaths(os.path.join(run, "job"))
    tables = {n: load_table(spark, odd, n) for n in ("purchase_order", "purchase_receipt")}
    folders = {n: os.path.join(run, n) for n in tables}

    def read(names):
        for name in names:
            tables[name].repartition(2).write.mode("append").parquet(folders[name])
        run_to_end(orders.start_purchase_receipts(spark, *folders.values(), paths, max_files=1))

    for folder in folders.values():
        os.makedirs(folder)
    read(first)
    read([n for n in tables if n not in first])
    read(["purchase_receipt"])
    streamed, whole = orders.read_purchase_state(spark, paths), orders.purchase_state(*tables.values())
    for view in (orders.purchase_progress, orders.unmatched_receipts):
        assert _rows(view(streamed)) == _rows(view(whole).select(*view(streamed).columns))
    assert orders.unmatched_receipts(whole).count() > 0


def test_each_overdue_order_gives_one_alert(spark):
    """An alert needs no new row, is not repeated, and outlives the order's closing."""
    run = tempfile.mkdtemp(prefix="run-")
    landing, paths = os.path.join(run, "landing"), jobs.JobPaths(os.path.join(run, "job"))

    def day(n):
        return dt.datetime(2025, 3, n)

    def arrive(name, *versions):
        rows = [(i, 7, status, Decimal(i), due, changed) for i, status, due, changed in versions]
        spark.createDataFrame(rows, SCHEMAS["work_order"]).coalesce(1).write.parquet(os.path.join(landing, name))
        run_to_end(orders.WORK_ORDER_VERSIONS.start(spark, os.path.join(landing, "*"), paths))

    def alerts(as_of):
        return sorted((r.work_order_id, r.overdue_since) for r in orders.send_new_alerts(spark, paths, as_of).collect())

    arrive("a", (1, 2, day(10), day(1)), (2, 2, day(20), day(1)), (3, 2, None, day(1)), (4, 1, day(2), day(1)))
    assert alerts(day(9)) == []
    assert alerts(day(12)) == [(1, day(10))]
    arrive("b", (1, 3, day(10), day(13)), (2, 2, day(25), day(15)), (4, 2, day(2), day(14)), (1, 2, day(10), day(1)))
    assert alerts(day(21)) == [(1, day(10)), (4, day(14))]
    assert alerts(day(26)) == alerts(day(26)) == [(1, day(10)), (2, day(25)), (4, day(14))]


def test_state_is_on_disk_in_parts_that_fit_the_table(spark, odd, monkeypatch):
    """Whatever the session sets; the session's own settings come back."""
    source = os.path.join(odd, "inventory_transaction.parquet")
    monkeypatch.setattr(core, "STATE_PART_BYTES", -(-files.size(spark, source) // 11))
    parts, store = "spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass"
    usual = {name: spark.conf.get(name) for name in (parts, store)}
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(store, in_memory)
    try:
        paths = jobs.JobPaths(tempfile.mkdtemp(prefix="run-"))
        run_to_end(jobs.DAILY_ITEM_MOVEMENTS.start(spark, table_source_path(odd, "inventory_transaction"), paths))
        assert (spark.conf.get(parts), spark.conf.get(store)) == (usual[parts], in_memory)
    finally:
        spark.conf.set(store, usual[store])
    with open(os.path.join(paths.checkpoint, "offsets", "0")) as log:
        used = json.loads(log.read().splitlines()[1])["conf"]
    assert used[parts] == "11" and used[store].endswith("RocksDBStateStoreProvider")
