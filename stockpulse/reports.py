"""One entry point per report: read the tables under a folder and run it.

Each function takes a Spark session and the folder holding the ten source
tables as ``{name}.parquet`` and returns a lazy DataFrame; nothing is
computed until the caller writes or collects it.  Reports that depend on the
report time take ``as_of``; it defaults to ``REPORT_AS_OF``, a fixed instant,
so that repeated runs over the same tables agree.  Pass ``as_of`` explicitly
(or use ``stockpulse.jobs``, which defaults to the current time) for
production runs.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from stockpulse.functions.periods import parse_as_of
from stockpulse.plans import (
    activity, analytics, backtest, customers, inventory, planning, quality, sales, sequences, similar_names, supply)
from stockpulse import jobs as scheduled
from stockpulse.plans import bundles
from stockpulse.sources import loading, sinks
from stockpulse.session import work_dir
from stockpulse.sources.tables import SourceTables
from stockpulse.streaming import jobs, orders
from stockpulse.streaming.core import run_to_end, table_source_path

REPORT_AS_OF = "2025-11-14 12:00:00"


def _t(spark: SparkSession, base: str) -> SourceTables:
    return SourceTables(spark, base)


# Stock health ---------------------------------------------------------------

def stock_position(spark: SparkSession, base: str) -> DataFrame:
    return inventory.stock_position(_t(spark, base))


def class_divisions(spark: SparkSession, base: str) -> DataFrame:
    return inventory.class_divisions(_t(spark, base))


def item_health_flags(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return inventory.item_health_flags(_t(spark, base), as_of)


def class_summary(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return inventory.class_summary(_t(spark, base), as_of)


def inventory_summary(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return inventory.inventory_summary(_t(spark, base), as_of)


def stockouts(spark: SparkSession, base: str) -> DataFrame:
    return inventory.stockouts(_t(spark, base))


def overstock(spark: SparkSession, base: str) -> DataFrame:
    return inventory.overstock(_t(spark, base))


def slow_movers(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return inventory.slow_movers(_t(spark, base), as_of)


def slow_mover_aging(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return inventory.slow_mover_aging(_t(spark, base), as_of)


def inventory_valuation(spark: SparkSession, base: str) -> DataFrame:
    return inventory.inventory_valuation(_t(spark, base))


def overstock_by_division(spark: SparkSession, base: str) -> DataFrame:
    return inventory.overstock_by_division(_t(spark, base))


# Planning -------------------------------------------------------------------

def consumption_velocity(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return planning.consumption_velocity(_t(spark, base), as_of)


def work_order_horizons(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return planning.work_order_horizons(_t(spark, base), as_of)


def demand_clarity(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return planning.demand_clarity(_t(spark, base), as_of)


def reorder_points_all(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return planning.reorder_points_all(_t(spark, base), as_of)


def reorder_recommendations(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return planning.reorder_recommendations(_t(spark, base), as_of)


def reorder_status_by_class(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return planning.reorder_status_by_class(_t(spark, base), as_of)


def near_term_shortfalls(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return planning.near_term_shortfalls(_t(spark, base), as_of)


def days_of_cover(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return planning.days_of_cover(_t(spark, base), as_of)


def work_order_backlog_by_division(spark: SparkSession, base: str,
                                   as_of=REPORT_AS_OF) -> DataFrame:
    return planning.work_order_backlog_by_division(_t(spark, base), as_of)


def work_order_due_calendar(spark: SparkSession, base: str) -> DataFrame:
    return planning.work_order_due_calendar(_t(spark, base))


def demand_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return planning.demand_reconciliation(_t(spark, base))


def abc_classification(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return planning.abc_classification(_t(spark, base), as_of)


def stock_level_as_of(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return planning.stock_level_as_of(_t(spark, base), as_of)


def inventory_turnover(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return planning.inventory_turnover(_t(spark, base), as_of)


def stock_value_history(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return planning.stock_value_history(_t(spark, base), as_of)


def last_movement_check(spark: SparkSession, base: str) -> DataFrame:
    return planning.last_movement_check(_t(spark, base))


def late_transactions(spark: SparkSession, base: str) -> DataFrame:
    return planning.late_transactions(_t(spark, base))


def reorder_point_backtest(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return backtest.reorder_point_backtest(_t(spark, base), as_of)


# Sales ----------------------------------------------------------------------

def revenue_invoices(spark: SparkSession, base: str) -> DataFrame:
    return sales.revenue_invoices(_t(spark, base))


def invoice_periods(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return sales.invoice_periods(_t(spark, base), as_of)


def sales_summary(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return sales.sales_summary(_t(spark, base), as_of)


def open_order_lines(spark: SparkSession, base: str) -> DataFrame:
    return sales.open_order_lines(_t(spark, base))


def open_order_value_by_customer(spark: SparkSession, base: str) -> DataFrame:
    return sales.open_order_value_by_customer(_t(spark, base))


def classified_invoice_lines(spark: SparkSession, base: str) -> DataFrame:
    return sales.classified_invoice_lines(_t(spark, base))


def sales_by_class(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return sales.sales_by_class(_t(spark, base), as_of)


def division_sales(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return sales.division_sales(_t(spark, base), as_of)


def customer_class_revenue(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return sales.customer_class_revenue(_t(spark, base), as_of)


def monthly_revenue_by_division(spark: SparkSession, base: str) -> DataFrame:
    return sales.monthly_revenue_by_division(_t(spark, base))


def item_sales_margin(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return sales.item_sales_margin(_t(spark, base), as_of)


def items_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return sales.items_bought_together(_t(spark, base))


def top_items_by_revenue(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return sales.top_items_by_revenue(_t(spark, base), as_of)


def credit_invoice_summary(spark: SparkSession, base: str) -> DataFrame:
    return sales.credit_invoice_summary(_t(spark, base))


def sales_order_backlog_aging(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return sales.sales_order_backlog_aging(_t(spark, base), as_of)


def invoice_line_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return sales.invoice_line_reconciliation(_t(spark, base))


def approx_customers_by_class(spark: SparkSession, base: str) -> DataFrame:
    return sales.approx_customers_by_class(_t(spark, base))


def approx_distinct_items_sold(spark: SparkSession, base: str) -> DataFrame:
    return sales.approx_distinct_items_sold(_t(spark, base))


def revenue_cube(spark: SparkSession, base: str) -> DataFrame:
    return sales.revenue_cube(_t(spark, base))


def monthly_gross_margin(spark: SparkSession, base: str) -> DataFrame:
    return sales.monthly_gross_margin(_t(spark, base))


# Customers ------------------------------------------------------------------

def top_customers(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return customers.top_customers(_t(spark, base), as_of)


def inactive_customers(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return customers.inactive_customers(_t(spark, base), as_of)


def customer_recency(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return customers.customer_recency(_t(spark, base), as_of)


def customer_period_revenue(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return customers.customer_period_revenue(_t(spark, base), as_of)


def customer_revenue_yoy(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return customers.customer_revenue_yoy(_t(spark, base), as_of)


def new_customers(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return customers.new_customers(_t(spark, base), as_of)


def duplicate_customers(spark: SparkSession, base: str) -> DataFrame:
    return customers.duplicate_customers(_t(spark, base))


def similar_customer_names(spark: SparkSession, base: str) -> DataFrame:
    return similar_names.similar_customer_names(_t(spark, base))


def purchase_sequences(spark: SparkSession, base: str) -> DataFrame:
    return sequences.purchase_sequences(_t(spark, base))


def customer_survival(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return customers.customer_survival(_t(spark, base), as_of)


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    return activity.user_sessions(_t(spark, base))


# Analytics ------------------------------------------------------------------

def consumption_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return analytics.consumption_quantiles(_t(spark, base))


def approx_top_consumed_items(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_top_consumed_items(_t(spark, base))


def smoothed_weekly_demand(spark: SparkSession, base: str) -> DataFrame:
    return analytics.smoothed_weekly_demand(_t(spark, base))


def demand_change_points(spark: SparkSession, base: str) -> DataFrame:
    return analytics.demand_change_points(_t(spark, base))


def demand_forecast(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return analytics.demand_forecast(_t(spark, base), as_of)


def customer_lapse_model(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return analytics.customer_lapse_model(_t(spark, base), as_of)


def customer_lapse_model_evaluation(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return analytics.customer_lapse_model_evaluation(_t(spark, base), as_of)


# Supply ---------------------------------------------------------------------

def purchase_proposals(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return supply.purchase_proposals(_t(spark, base), as_of)


def work_order_allocation(spark: SparkSession, base: str) -> DataFrame:
    return supply.work_order_allocation(_t(spark, base))


def stock_age_layers(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return supply.stock_age_layers(_t(spark, base), as_of)


def stock_projection(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return supply.stock_projection(_t(spark, base), as_of)


def supplier_lead_time_check(spark: SparkSession, base: str) -> DataFrame:
    return supply.supplier_lead_time_check(_t(spark, base))


# Streaming ------------------------------------------------------------------
# Each runs its stream over the table as it stands (available-now trigger),
# with checkpoint and output in a fresh folder under the checkpoint root, and
# returns the published result.

def _run(spark: SparkSession, base: str, job: jobs.Job, name: str) -> DataFrame:
    paths = jobs.JobPaths(work_dir(spark, name))
    run_to_end(job.start(spark, table_source_path(base, job.table), paths))
    return job.read(spark, paths)


def daily_item_movements(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, jobs.DAILY_ITEM_MOVEMENTS, "daily_item_movements")


def streaming_stock_balance(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, jobs.STOCK_BALANCE, "streaming_stock_balance")


def weekly_outbound_windows(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, jobs.WEEKLY_OUTBOUND, "weekly_outbound_windows")


def streaming_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base, jobs.DAILY_REVENUE, "streaming_daily_revenue")


def work_order_merge(spark: SparkSession, base: str) -> DataFrame:
    paths = jobs.JobPaths(work_dir(spark, "work_order_merge"))
    run_to_end(jobs.WORK_ORDER_STATE.start(spark, table_source_path(base, "work_order"), paths))
    return jobs.read_work_order_state(spark, paths)


def open_work_order_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.open_work_orders_by_item(work_order_merge(spark, base))


def transaction_ingest_dedup(spark: SparkSession, base: str) -> DataFrame:
    paths = jobs.JobPaths(work_dir(spark, "transaction_ingest_dedup"))
    source = table_source_path(base, "inventory_transaction")
    run_to_end(jobs.start_transaction_ingest(spark, source, paths))
    return jobs.read_clean_transactions(spark, paths)


def purchase_receipt_stream(spark: SparkSession, base: str) -> DataFrame:
    paths = jobs.JobPaths(work_dir(spark, "purchase_receipt_stream"))
    sources = (table_source_path(base, name) for name in ("purchase_order", "purchase_receipt"))
    run_to_end(orders.start_purchase_receipts(spark, *sources, paths))
    return orders.purchase_progress(orders.read_purchase_state(spark, paths))


def overdue_work_order_alerts(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    paths = jobs.JobPaths(work_dir(spark, "overdue_work_order_alerts"))
    run_to_end(orders.WORK_ORDER_VERSIONS.start(spark, table_source_path(base, "work_order"), paths))
    return orders.send_new_alerts(spark, paths, as_of)


# Data quality ---------------------------------------------------------------

def load_source_tables(spark: SparkSession, base: str) -> DataFrame:
    """Check the ten files, publish typed copies under the checkpoint root,
    and return their load statistics."""
    return loading.load_source_tables(spark, base, work_dir(spark, "load_source_tables"))


def referential_integrity_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.referential_integrity_report(_t(spark, base))


# Bundles, documents and the daily refresh -----------------------------------

def inventory_bundle(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Write the six inventory reports as one document; return section counts."""
    path = work_dir(spark, "inventory_bundle")
    return bundles.inventory_bundle(spark, _t(spark, base), as_of, path)


def sales_bundle(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Write the sales summary and sales by class as one document."""
    path = work_dir(spark, "sales_bundle")
    return bundles.sales_bundle(spark, _t(spark, base), as_of, path)


def report_envelope(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The sales bundle as one JSON document in one row, generated now."""
    sections = bundles.sales_sections(_t(spark, base), as_of)
    return sinks.json_envelope(spark, sections, dt.datetime.now(dt.timezone.utc))


def report_json_export(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Export every service report as JSON records; return rows written."""
    out = work_dir(spark, "report_json_export")
    t = _t(spark, base)
    at = parse_as_of(as_of)

    def export(name: str, build) -> tuple[str, int]:
        path = os.path.join(out, name)
        sinks.write_json_records(build(t, at), path)
        return name, spark.read.text(path).count()

    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(lambda kv: export(*kv), scheduled.SERVICE_REPORTS.items()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def publish_report_documents(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Write every document of the reporting service; return rows per section."""
    return scheduled.publish_report_documents(spark, base, work_dir(spark, "publish_report_documents"), as_of)


def daily_report_refresh(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return scheduled.daily_report_refresh(spark, base, work_dir(spark, "daily_report_refresh"),
                                          as_of)
