"""Accuracy of the estimating reports against exact or held-out answers."""

from __future__ import annotations

import datetime as dt
import itertools
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from stockpulse import reports
from stockpulse.plans import analytics, customers, sales
from stockpulse.plans.planning import movements_once
from stockpulse.sources.tables import SourceTables
from tests.tables import make_tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return SourceTables(spark, sf001)


def _close(estimate: float, exact: int) -> bool:
    if exact < 20:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_approx_customers_by_class(spark, t):
    exact = {r.class_code: r for r in sales.sales_by_class(t, reports.REPORT_AS_OF).collect()}
    approx = {r.class_code: r for r in sales.approx_customers_by_class(t).collect()}
    assert set(approx) == set(exact)
    for code, r in approx.items():
        assert _close(r.approx_customers, exact[code].unique_customers_ytd), code
        assert _close(r.approx_invoices, exact[code].invoice_count_ytd), code


def test_approx_distinct_items_sold(spark, t):
    heads = sales.revenue_invoices(t).where(F.col("create_date").isNotNull()).select(
        "invoice_id", F.trunc(F.to_date("create_date"), "month").alias("month_start"))
    exact = {r.month_start: r.n for r in t["invoice_line"].where(F.col("item_id").isNotNull())
             .join(heads, "invoice_id").groupBy("month_start")
             .agg(F.count_distinct("item_id").alias("n")).collect()}
    approx = {r.month_start: r.approx_distinct_items
              for r in sales.approx_distinct_items_sold(t).collect()}
    assert set(approx) == set(exact)
    assert all(_close(approx[m], exact[m]) for m in exact)


def test_consumption_quantiles_rank_condition(spark, t):
    rows = analytics.consumption_quantiles(t).collect()
    moves = (movements_once(t, F.col("quantity") < 0)
             .join(t["item"].select("item_id", "class_id"), "item_id")
             .join(t["item_class"].select("class_id", "class_code"), "class_id")
             .select("class_code", (-F.col("quantity")).alias("size"))).toPandas()
    from stockpulse.functions.divisions import CLASS_TO_DIVISION
    moves["division"] = moves["class_code"].map(CLASS_TO_DIVISION).fillna("Other")
    for r in rows:
        sizes = moves.loc[moves["division"] == r.division_name, "size"].astype(float)
        n = len(sizes)
        assert r.movement_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            v = float(v)
            assert (sizes == v).any()
            assert (sizes <= v).sum() >= (q - 0.01) * n
            assert (sizes >= v).sum() >= (1 - q - 0.01) * n


def test_top_consumed_items(spark, t):
    out = {r.item_id: r.estimated_share for r in analytics.approx_top_consumed_items(t).collect()}
    moves = movements_once(t, (F.col("quantity") < 0) & F.col("item_id").isNotNull())
    counts = {r.item_id: r["count"] for r in moves.groupBy("item_id").count().collect()}
    n = sum(counts.values())
    for item, c in counts.items():
        share = c / n
        if share >= 0.01:
            assert item in out and abs(out[item] - share) <= 0.0025
        if share < 0.005:
            assert item not in out


def test_demand_forecast_beats_recent_mean_on_later_weeks(spark, t):
    as_of = dt.datetime(2025, 9, 3, 12, 0, 0)
    fc = analytics.demand_forecast(t, as_of).toPandas()
    weeks = sorted(fc["week_start"].unique())
    assert len(weeks) == 4 and (fc["forecast_units"] >= 0).all()
    moves = movements_once(t, (F.col("quantity") < 0) & F.col("item_id").isNotNull()).select(
        "item_id", "transaction_date", (-F.col("quantity")).cast("double").alias("units"),
        F.date_trunc("week", "transaction_date").cast("date").alias("week")).toPandas()
    later = moves[moves["week"].isin(weeks)].groupby("item_id")["units"].sum()
    year = moves[(moves["transaction_date"] < as_of)
                 & (moves["transaction_date"] >= as_of - dt.timedelta(weeks=52))]
    busy = year.groupby("item_id").size()
    busy = busy[busy >= 20].index
    this_monday = (as_of - dt.timedelta(days=as_of.weekday())).date()
    recent = moves[(moves["week"] >= this_monday - dt.timedelta(weeks=12))
                   & (moves["week"] < this_monday)]
    baseline = recent.groupby("item_id")["units"].sum() / 12 * 4
    total = fc.groupby("item_id")["forecast_units"].sum()
    items = pd.Index(busy)
    err_model = (total.reindex(items, fill_value=0) - later.reindex(items, fill_value=0)).abs().sum()
    err_base = (baseline.reindex(items, fill_value=0)
                - later.reindex(items, fill_value=0)).abs().sum()
    assert len(items) > 10
    assert err_model <= err_base


def _brute_normalize(name):
    if name is None:
        return None
    s = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", name).casefold())
    s = " ".join(s.split())
    return s or None


def test_duplicate_customers_match_brute_force(spark, odd):
    t = SourceTables(spark, odd)
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in customers.duplicate_customers(t).collect()}
    party = t["party"].toPandas()
    party["norm"] = party["customer_name"].map(_brute_normalize)
    groups = party.dropna(subset=["norm"]).groupby("norm")["customer_id"]
    want = {}
    for _, ids in groups:
        if len(ids) >= 2:
            for i in ids:
                want[i] = (ids.min(), len(ids))
    assert got == want


def test_duplicate_customers_ignore_case_blanks_and_accent_form(spark):
    # Made-up firm names for the test.
    names = ["Acme  Heaters", "acme heaters ", "ACME\tHEATERS", "Café Parts",
             "Café parts", "Other Firm", None, "   "]
    party = [{"customer_id": i, "customer_name": n} for i, n in enumerate(names, start=1)]
    rows = customers.duplicate_customers(make_tables(spark, party=party)).collect()
    got = {r.customer_id: (r.group_id, r.group_size) for r in rows}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2)}


def test_lapse_model_ranks_held_out_customers(spark, t):
    # Score customers at a cut-off whose next 60 days are known, using only
    # what came before it, and check the ranking against what happened.
    at = dt.datetime(2025, 8, 1, 12, 0, 0)
    model = analytics.fit_lapse_model(analytics.lapse_training_set(t, at, 60))
    feats = analytics.customer_features(t, at)
    labels = analytics.lapse_labels(t, at, 60)
    scored = (model.transform(feats).join(labels, "customer_id", "left")
              .withColumn("label", F.when(F.col("_bought").isNull(), 1.0).otherwise(0.0)))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction",
                                        labelCol="label").evaluate(scored)
    assert scored.count() > 50
    assert auc > 0.65


def test_lapse_model_without_history_lists_customers_with_unknown_risk(spark):
    # Made-up invoices for the test: one customer, one invoice, no history.
    t = make_tables(spark, invoice=[{"invoice_id": 1, "customer_id": 7, "status": 2,
                                     "is_credit": False, "create_date": "2025-11-01 00:00:00",
                                     "total_amount": 10}],
                    party=[{"customer_id": 7, "customer_name": "Solo"}])
    rows = analytics.customer_lapse_model(t, reports.REPORT_AS_OF).collect()
    assert [(r.customer_id, r.lapse_risk) for r in rows] == [(7, None)]


def test_planted_level_shifts_are_found(spark):
    """One item doubles its demand after 30 weeks and stops after 60; another is steady, a third is new."""
    monday = dt.datetime(2024, 1, 1)
    levels = {1: [10 + w % 3 for w in range(30)] + [20 + w % 3 for w in range(30)] + [0] * 20,
              2: [5 + w % 2 for w in range(80)], 3: [0] * 70 + [w for w in range(10)]}
    rows = [{"transaction_id": 100 * i + w, "item_id": i, "quantity": -q, "transaction_date": monday + dt.timedelta(weeks=w)}
            for i, units in levels.items() for w, q in enumerate(units) if q]
    found = analytics.demand_change_points(make_tables(spark, inventory_transaction=rows + rows[:9]))
    assert [tuple(r) for r in found.orderBy("change_week").collect()] == [
        (1, (monday + dt.timedelta(weeks=30)).date(), 11.0, 21.0), (1, (monday + dt.timedelta(weeks=60)).date(), 21.0, 0.0)]


def test_level_shifts_are_the_cheapest_split():
    def cost(units, bounds):
        parts = [units[a:b] for a, b in zip(bounds, bounds[1:])]
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + (len(parts) - 1) * 3 * np.log(len(units)) * units.var()

    rng = np.random.default_rng(6)
    for n in range(30):
        units = rng.poisson(np.repeat(rng.integers(0, 12, 3), 5) + 1).astype(float)
        splits = [[0, *inner, 15] for k in range(4) for inner in itertools.combinations(range(1, 15), k)
                  if all(b - a >= 4 for a, b in zip([0, *inner], [*inner, 15]))]
        found = [0, *(s for s, _, _ in analytics.level_shifts(units, 4)), 15]
        assert cost(units, found) == pytest.approx(min(cost(units, s) for s in splits))
