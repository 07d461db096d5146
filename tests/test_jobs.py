"""Failure and restart behaviour of the document writer and the daily refresh."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stockpulse import jobs
from stockpulse.plans import inventory
from stockpulse.sources import sinks
from stockpulse.sources.tables import SourceTables

AS_OF = dt.datetime(2025, 11, 14, 12, 0, 0)


def test_document_fails_as_a_whole(spark, sf001):
    t = SourceTables(spark, sf001)
    good = inventory.stockouts(t)
    bad = inventory.overstock(t).withColumn(
        "excess_qty", F.when(F.col("item_id") > 0, F.raise_error("section failed")))
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "doc")
    with pytest.raises(Exception, match="section failed"):
        sinks.write_json_document(spark, [sinks.Section("a", good, [F.col("item_id")]),
                                          sinks.Section("b", bad, [F.col("item_id")])],
                                  folder, dt.datetime.now(dt.timezone.utc))
    assert not glob.glob(os.path.join(folder, "part-*"))
    assert not os.path.exists(os.path.join(folder, "_SUCCESS"))


def test_refresh_resumes_after_a_failed_report(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    calls = []

    def broken(t, a, stock=None):
        calls.append("broken")
        return inventory.stockouts(t).withColumn("item_id", F.raise_error("stopped"))

    first = {"inventory_summary": jobs.SERVICE_REPORTS["inventory_summary"],
             "stockouts": broken}
    with pytest.raises(Exception, match="stopped"):
        jobs.daily_report_refresh(spark, sf001, out, AS_OF, first)
    root = jobs.run_folder(out, AS_OF)
    done_first = jobs.completed_attempt(spark, os.path.join(root, "inventory_summary"))
    assert done_first is not None
    assert jobs.completed_attempt(spark, os.path.join(root, "stockouts")) is None

    assert jobs.unfinished_run(spark, out, first, AS_OF.date()) == AS_OF
    second = {"inventory_summary": jobs.SERVICE_REPORTS["inventory_summary"],
              "stockouts": jobs.SERVICE_REPORTS["stockouts"]}
    counts = {r.report_name: r.row_count
              for r in jobs.daily_report_refresh(spark, sf001, out, AS_OF, second).collect()}
    # The completed report was skipped, not written again.
    assert glob.glob(os.path.join(root, "inventory_summary", "attempt=*")) == [
        done_first.replace("file:", "")]
    assert jobs.unfinished_run(spark, out, second, AS_OF.date()) is None
    again = jobs.daily_report_refresh(spark, sf001, out, AS_OF, second).collect()
    assert {r.report_name: r.row_count for r in again} == counts
    t = SourceTables(spark, sf001)
    assert counts == {"inventory_summary": inventory.inventory_summary(t, AS_OF).count(),
                      "stockouts": inventory.stockouts(t).count()}


def test_one_failing_document_does_not_stop_the_others(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")

    def broken(t, a, stock):
        raise ValueError("no such table")

    rows = jobs.publish_report_documents(spark, sf001, out, AS_OF, jobs.SERVICE_DOCUMENTS | {"overstock": broken})
    found = {(r.document_name, r.section): r.row_count for r in rows.collect()}
    t = SourceTables(spark, sf001)
    want = {(n, "data"): jobs.SERVICE_REPORTS[n](t, AS_OF).count()
            for n in jobs.SERVICE_DOCUMENTS if n in jobs.SERVICE_REPORTS and n != "overstock"}
    want[("overstock", "error")] = 0
    for name, build in jobs.SERVICE_DOCUMENTS.items():
        if name.endswith("_bundle"):
            want |= {(name, s.name): s.rows.count() for s in build(t, AS_OF, inventory.stock_position(t))}
    assert found == want
    root = jobs.run_folder(out, AS_OF)
    assert jobs.completed_attempt(spark, os.path.join(root, "overstock")) is None
    error = spark.read.json(os.path.join(root, "overstock", "error=*")).first()
    assert error.error == "no such table" and error.timestamp.endswith("Z")
    for name in ("stockouts", "sales_bundle"):
        path = jobs.completed_attempt(spark, os.path.join(root, name)).replace("file:", "")
        text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(path, "part-*"))))
        document = json.loads(text)
        assert set(document) == {"timestamp"} | {s for n, s in want if n == name}
