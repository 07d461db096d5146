"""The held-out evaluation of the lapse scores: who is judged, what they did, and how well the scores rank them."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from stockpulse import reports


def test_lapse_evaluation_judges_recent_customers_by_what_they_did(spark, sf001):
    found = reports.customer_lapse_model_evaluation(spark, sf001).toPandas()
    as_of = dt.datetime.fromisoformat(reports.REPORT_AS_OF)
    start, early = as_of - dt.timedelta(days=60), as_of - dt.timedelta(days=120)
    inv = pd.read_parquet(os.path.join(sf001, "invoice.parquet"))
    inv = inv[inv.status.isin([2, 5]) & inv.is_credit.eq(False) & inv.customer_id.notna()]
    active = set(inv[(inv.create_date >= early) & (inv.create_date < start)].customer_id.astype(int))
    bought = set(inv[(inv.create_date >= start) & (inv.create_date < as_of)].customer_id.astype(int))
    assert dict(zip(found.customer_id, found.lapsed)) == {c: c not in bought for c in active}
    assert len(found) == len(active) and found.lapse_score.between(0, 1).all()
    lapsed, kept = (found[found.lapsed == x].lapse_score.to_numpy() for x in (True, False))
    above = (lapsed[:, None] > kept).mean() + (lapsed[:, None] == kept).mean() / 2
    assert above >= 0.55
