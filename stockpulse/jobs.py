"""Scheduled jobs: the daily refresh of every report.

``daily_report_refresh`` computes the ten service reports for one as-of
time, taken once for the whole run (the current time by default), and
writes each as one JSON document, whose part files in name order make up the
text, to its own folder under that time:

    {out}/as_of=YYYYMMDDTHHMMSS.ffffff/{report}/attempt=<id>/part-*.txt

A report counts as complete when one of its attempts holds the ``_SUCCESS``
marker, which Spark's commit protocol writes only after every part is in
place.  A restarted run skips complete reports and writes a fresh attempt for
the others; incomplete attempts are left alone and never read.  Without an
as-of time, a start on the day of an unfinished run takes up that run's time.

Run from the command line:

    python -m stockpulse.jobs --tables /data/erp --out /reports [--as-of ...]
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from stockpulse.functions.periods import parse_as_of
from stockpulse.plans import bundles, customers, inventory, planning, sales
from stockpulse.sources.files import glob
from stockpulse.sources.sinks import Section, document_rows, iso_utc, section_rows
from stockpulse.sources.tables import SourceTables

# The reports of the reporting service, in delivery order.  Each takes the
# tables, the as-of time and, optionally, a shared stock position.
SERVICE_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "inventory_summary": lambda t, a, s=None: inventory.inventory_summary(t, a, stock=s),
    "stockouts": lambda t, a, s=None: inventory.stockouts(t, stock=s),
    "overstock": lambda t, a, s=None: inventory.overstock(t, stock=s),
    "slow_movers": lambda t, a, s=None: inventory.slow_movers(t, a, stock=s),
    "demand_clarity": lambda t, a, s=None: planning.demand_clarity(t, a, stock=s),
    "reorder_recommendations":
        lambda t, a, s=None: planning.reorder_recommendations(t, a, stock=s),
    "sales_summary": lambda t, a, s=None: sales.sales_summary(t, a),
    "sales_by_class": lambda t, a, s=None: sales.sales_by_class(t, a),
    "top_customers": lambda t, a, s=None: customers.top_customers(t, a),
    "inactive_customers": lambda t, a, s=None: customers.inactive_customers(t, a),
}


def _one_section(name: str) -> Callable[..., list[Section]]:
    return lambda t, a, s: [bundles.report_section(name, SERVICE_REPORTS[name](t, a, s))]


# The documents that clients of the reporting service read, as their sections.
SERVICE_DOCUMENTS: dict[str, Callable[..., list[Section]]] = {
    name: _one_section(name) for name in SERVICE_REPORTS if not name.startswith("sales_")
} | {
    "inventory_bundle": bundles.inventory_sections,
    "sales_bundle": lambda t, a, s: bundles.sales_sections(t, a),
}

log = logging.getLogger(__name__)

RUN_FORMAT = "as_of=%Y%m%dT%H%M%S.%f"


def run_folder(out: str, as_of: dt.datetime) -> str:
    return os.path.join(out, as_of.strftime(RUN_FORMAT))


def completed_attempt(spark: SparkSession, report_dir: str) -> str | None:
    """The first attempt folder of a report that was fully written."""
    done = glob(spark, os.path.join(report_dir, "attempt=*", "_SUCCESS"))
    return done[0].rsplit("/", 1)[0] if done else None


def unfinished_run(spark: SparkSession, out: str, reports: Iterable[str],
                   day: dt.date) -> dt.datetime | None:
    """The as-of time of the latest run of ``day`` if some of its reports are incomplete."""
    runs = glob(spark, os.path.join(out, day.strftime("as_of=%Y%m%dT*")))
    if not runs or all(completed_attempt(spark, os.path.join(runs[-1], r)) for r in reports):
        return None
    return dt.datetime.strptime(os.path.basename(runs[-1]), RUN_FORMAT)


def _refresh_one(spark: SparkSession, t: SourceTables, as_of: dt.datetime, root: str,
                 name: str, build, stock: DataFrame) -> tuple[str, int]:
    report_dir = os.path.join(root, name)
    done = completed_attempt(spark, report_dir)
    if done is not None:
        return name, document_rows(spark, done)
    target = os.path.join(report_dir, f"attempt={uuid.uuid4().hex}")
    written = bundles.deliver_report(spark, name, build(t, as_of, stock), target)
    return name, written.first().row_count


def daily_report_refresh(spark: SparkSession, base: str, out: str, as_of=None,
                         reports: dict | None = None, parallel: int = 4) -> DataFrame:
    """Write every service report for one as-of time; return one row per
    report with the number of rows written.

    The reports are independent, so up to ``parallel`` of them run as
    concurrent Spark jobs; the stock position they share is computed once
    and kept until the run ends.  A failed report fails the run after the
    others finish; completed reports stay complete and are skipped on
    restart.
    """
    reports = reports or SERVICE_REPORTS
    as_of = parse_as_of(as_of or unfinished_run(spark, out, reports, dt.date.today()))
    t = SourceTables(spark, base)
    root = run_folder(out, as_of)
    stock = inventory.stock_position(t).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = [pool.submit(_refresh_one, spark, t, as_of, root, name, build, stock)
                       for name, build in reports.items()]
            wait(futures)
        counts = [f.result() for f in futures]
    finally:
        stock.unpersist()
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def _publish_one(spark: SparkSession, t: SourceTables, as_of: dt.datetime, root: str, name: str,
                 build: Callable[..., list[Section]], stock: DataFrame) -> list[tuple[str, str, int]]:
    generated_at = dt.datetime.now(dt.timezone.utc)
    folder = os.path.join(root, name)
    try:
        target = os.path.join(folder, f"attempt={uuid.uuid4().hex}")
        bundles.deliver(spark, build(t, as_of, stock), target, generated_at, [])
        return [(name, section, rows) for section, rows in section_rows(spark, target)]
    except Exception as error:
        log.exception("document %s failed", name)
        text = json.dumps({"timestamp": iso_utc(generated_at), "error": str(error).split("\n")[0]})
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(
            os.path.join(folder, f"error={uuid.uuid4().hex}"))
        return [(name, "error", 0)]


def publish_report_documents(spark: SparkSession, base: str, out: str, as_of=None,
                             documents: dict | None = None, parallel: int = 4) -> DataFrame:
    """Write every document of the reporting service for one as-of time.

    Returns (document_name, section, row_count), counted in the documents as
    written.  A document that fails does not stop the others: an error
    document ``{"timestamp": ..., "error": ...}`` is written beside its
    attempts, and its only row has the section ``error``.
    """
    as_of = parse_as_of(as_of)
    t = SourceTables(spark, base)
    stock = inventory.stock_position(t).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = [pool.submit(_publish_one, spark, t, as_of, run_folder(out, as_of), name, build, stock)
                       for name, build in (documents or SERVICE_DOCUMENTS).items()]
            rows = [row for f in futures for row in f.result()]
    finally:
        stock.unpersist()
    return spark.createDataFrame(rows, "document_name string, section string, row_count bigint")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Refresh every report for one as-of time.")
    parser.add_argument("--tables", required=True, help="folder of the source tables")
    parser.add_argument("--out", required=True, help="folder to write the reports under")
    parser.add_argument("--as-of", default=None, help="report time; default: today's unfinished run, else now")
    args = parser.parse_args(argv)
    from stockpulse.session import build_session
    spark = build_session()
    daily_report_refresh(spark, args.tables, args.out, args.as_of).show(truncate=False)


if __name__ == "__main__":
    main()
