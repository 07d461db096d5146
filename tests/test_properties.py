"""Relations that must hold between reports, and independence from how the
input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockpulse import reports
from stockpulse.plans import customers, inventory, planning, sales
from stockpulse.sources.schemas import TABLE_NAMES
from stockpulse.sources.tables import SourceTables, load_table

AS_OF = reports.REPORT_AS_OF


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(request, spark, sf001, odd):
    return SourceTables(spark, {"sf0.01": sf001, "odd": odd}[request.param])


def test_summary_counts_are_uncapped_list_lengths(t):
    s = inventory.inventory_summary(t, AS_OF).agg(
        F.sum("stockout_count"), F.sum("overstock_count"), F.sum("slow_mover_count"),
        F.sum("total_parts")).first()
    assert s[0] == inventory.stockouts(t, limit=None).count()
    assert s[1] == inventory.overstock(t, limit=None).count()
    assert s[2] == inventory.slow_movers(t, AS_OF, limit=None).count()
    assert s[3] == inventory.stock_position(t).count()


def test_aging_and_valuation_reconcile_with_summary(t):
    summary = {r.division_name: r for r in inventory.inventory_summary(t, AS_OF).collect()}
    aging = {r.division_name: r.n for r in inventory.slow_mover_aging(t, AS_OF)
             .groupBy("division_name").agg(F.sum("item_count").alias("n")).collect()}
    for d, r in summary.items():
        assert aging.get(d, 0) == r.slow_mover_count
    for r in inventory.inventory_valuation(t).collect():
        assert r.value_at_average_cost == summary[r.division_name].total_inventory_value
    for r in inventory.overstock_by_division(t).collect():
        assert r.item_count == summary[r.division_name].overstock_count


def test_horizon_buckets_add_up_to_dated_open_orders(t):
    h = planning.work_order_horizons(t, AS_OF).agg(
        F.sum("due_30d"), F.sum("due_31_90d"), F.sum("due_beyond_90d"), F.sum("open_count")).first()
    dated = planning.open_work_orders(t).where(F.col("due_date").isNotNull()).count()
    assert h[0] + h[1] + h[2] == dated
    assert h[3] == planning.open_work_orders(t).count()


def test_recommendations_are_the_not_ok_reorder_points(t):
    rows = planning.reorder_recommendations(t, AS_OF, limit=None)
    assert rows.where(F.col("rop_status") == "OK").count() == 0
    assert rows.count() == planning.reorder_points_all(t, AS_OF).where(
        F.col("rop_status") != "OK").count()


def test_division_sales_are_sums_of_class_rows(t):
    by_class = sales.sales_by_class(t, AS_OF).groupBy("division_name").agg(
        F.sum("revenue_ytd").alias("ytd"), F.sum("revenue_mtd").alias("mtd"))
    got = {r.division_name: (r.revenue_ytd, r.revenue_mtd)
           for r in sales.division_sales(t, AS_OF).collect()}
    assert got == {r.division_name: (r.ytd, r.mtd) for r in by_class.collect()}


def test_open_lines_sum_to_open_order_value(t):
    total = sales.open_order_lines(t).agg(F.sum("unshipped_amount")).first()[0]
    assert sales.sales_summary(t, AS_OF).first().open_order_value == total


def test_customer_period_revenue_adds_up_to_summary(t):
    s = sales.sales_summary(t, AS_OF).first()
    per = customers.customer_period_revenue(t, AS_OF).agg(F.sum("revenue_ytd")).first()[0] or 0
    null_customer = sales.revenue_invoices(t).where(
        F.col("customer_id").isNull() & (F.year("create_date") == int(AS_OF[:4]))).agg(
        F.sum("total_amount")).first()[0] or 0
    assert per + null_customer == s.revenue_ytd


@pytest.mark.parametrize("name", ["inventory_summary", "reorder_recommendations",
                                  "sales_by_class", "top_customers", "abc_classification",
                                  "demand_clarity"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    plain = getattr(reports, name)(spark, sf001).collect()
    frames = {n: load_table(spark, sf001, n).repartition(7, F.rand(seed=3)) for n in TABLE_NAMES}
    t = SourceTables(spark, frames=frames)
    fn = {"inventory_summary": lambda: inventory.inventory_summary(t, AS_OF),
          "reorder_recommendations": lambda: planning.reorder_recommendations(t, AS_OF),
          "sales_by_class": lambda: sales.sales_by_class(t, AS_OF),
          "top_customers": lambda: customers.top_customers(t, AS_OF),
          "abc_classification": lambda: planning.abc_classification(t, AS_OF),
          "demand_clarity": lambda: planning.demand_clarity(t, AS_OF)}[name]
    shuffled = fn().collect()
    if name == "abc_classification":
        plain, shuffled = sorted(plain), sorted(shuffled)
    assert shuffled == plain


def test_stock_value_history_matches_stock_level_rebuild(t):
    import datetime as dt
    as_of = dt.datetime.fromisoformat(AS_OF)
    month_start = dt.datetime(as_of.year, as_of.month, 1)
    hist = planning.stock_value_history(t, as_of)
    last_end = (month_start - dt.timedelta(days=1)).date()
    got = hist.where(F.col("month_end") == F.lit(last_end)).agg(
        F.sum("on_hand_units"), F.sum("item_count")).first()
    rebuilt = (planning.stock_level_as_of(t, month_start - dt.timedelta(microseconds=1))
               .join(inventory.stock_position(t).select("item_id"), "item_id"))
    want = rebuilt.agg(F.sum("on_hand_as_of"), F.count(F.lit(1))).first()
    assert got[0] == want[0] and got[1] == want[1]
