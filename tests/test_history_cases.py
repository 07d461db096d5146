"""Small hand-made histories: as-of joins, the reorder point backtest and sessions, against plain loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from stockpulse.plans.activity import user_sessions
from stockpulse.plans.backtest import reorder_point_backtest
from stockpulse.plans.customers import customer_survival
from stockpulse.plans.sales import revenue_cube
from tests.tables import TS_CLASS, item, make_tables, stock

START = dt.datetime(2024, 1, 1)


def hours(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def plain_backtest(movements, on_hand, lead, as_of):
    """Stock of one item at every midnight, day by day."""
    def at(time):
        return on_hand - sum(q for when, q in movements if when >= time)

    first, found = min(when for when, _ in movements), []
    day = dt.datetime.combine(first.date(), dt.time())
    while day + dt.timedelta(days=1) <= as_of:
        test = day - dt.timedelta(days=lead)
        if at(day) > 0 >= at(day + dt.timedelta(days=1)) and test >= first + dt.timedelta(days=90):
            used = -sum(q for when, q in movements if q < 0 and test - dt.timedelta(days=90) <= when < test)
            found.append(at(test) <= int(used * lead * 1.5 / 90 + 0.5))
        day += dt.timedelta(days=1)
    return len(found), sum(found)


def test_backtest_equals_a_plain_loop(spark):
    rng = random.Random(8)
    as_of, rows, expected = START + dt.timedelta(days=420, hours=12), [], {}
    items = [item(i, lead_time=lead) for i, lead in enumerate([0, 5, 20, None, 7], start=1)]
    for part in items[:4]:
        level, moves = 10, []
        for hour in sorted(rng.sample(range(440 * 24), 160), reverse=True) + [0]:
            moves.append((hours(hour), rng.choice([9, 12]) if level > 5 else rng.choice([-5, -8, -11])))
            level -= moves[-1][1]
        lead = 14 if part["lead_time"] is None else part["lead_time"]
        expected[part["item_id"]] = plain_backtest(moves, 10, lead, as_of)
        rows += [{"transaction_id": len(rows) + n, "item_id": part["item_id"], "quantity": q, "transaction_date": when}
                 for n, (when, q) in enumerate(moves)]
    rows += rows[:50]
    t = make_tables(spark, item=items, item_class=[TS_CLASS], inventory_transaction=rows,
                    item_inventory=[stock(i, quantity_on_hand=10) for i in range(1, 5)] + [stock(5)])
    found = {r.item_id: (r.stockout_count, r.prevented_count) for r in reorder_point_backtest(t, as_of).collect()}
    assert found == {i: e for i, e in expected.items() if e[0]}
    assert sum(e[0] for e in expected.values()) > 5


def test_sessions_split_at_gaps(spark):
    times = [(1, 0), (1, 0.5), (1, 1.1), (1, 1.2), (2, 0.2), (1, 0.0), (None, 1), (1, None)]
    rows = [{"event_id": n, "user_id": user, "ts": None if at is None else hours(at), "value": 1.0}
            for n, (user, at) in enumerate(times)]
    found = sorted(map(tuple, user_sessions(make_tables(spark, events=rows + rows[:1])).select(
        "user_id", "session_start", "session_end", "event_count").collect()))
    assert found == [(1, hours(0), hours(0.5), 3), (1, hours(1.1), hours(1.2), 2), (2, hours(0.2), hours(0.2), 1)]


def test_survival_counts_active_customers_only_while_seen(spark):
    """Ten customers start; two lapse at day 0 and one at day 10, one is still active on day 395."""
    as_of = START + dt.timedelta(days=400)
    last = [0, 0, 10, 395] + [20] * 6
    rows = [{"invoice_id": 2 * c + k, "customer_id": c, "status": 2, "is_credit": False, "total_amount": 1,
             "create_date": START + dt.timedelta(days=days * k)} for c, days in enumerate(last) for k in (0, 1)]
    found = [(r.days_active, r.at_risk, r.lapsed_count, pytest.approx(r.survival_rate))
             for r in customer_survival(make_tables(spark, invoice=rows), as_of).orderBy("days_active").collect()]
    assert found == [(0, 10, 2, 0.8), (10, 8, 1, 0.7), (20, 7, 6, 0.1), (395, 1, 0, 0.1)]


def test_cube_of_no_lines_is_empty(spark):
    assert revenue_cube(make_tables(spark)).count() == 0
