"""Hand-worked cases at the edges of every rule, with as_of 2001-06-15 12:00.

Cut-offs at that time: minus 2 years 1999-06-15, minus 90 days 2001-03-17,
minus 60 days 2001-04-16, plus 30 days 2001-07-15, plus 90 days 2001-09-13,
all at 12:00:00.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockpulse.plans import customers, inventory, planning, sales
from tests.tables import AS_OF, TS_CLASS, item, make_tables, stock, ts


def by_id(rows, key="item_id"):
    return {r[key]: r for r in rows}


# Stock flags and value ---------------------------------------------------------

FLAG_CASES = [
    # id, on hand, reorder point, max, cost, last movement
    (1, 0, 5, 10, 2, None),
    (2, -3, 5, 10, 2, "2001-06-15 12:00:00"),
    (3, 0, 0, 10, 2, "2001-06-15 12:00:00"),
    (4, 0, None, 10, 2, "2001-06-15 12:00:00"),
    (5, None, 5, 10, 2, None),
    (6, 10, 5, 10, 2, "2001-03-17 12:00:00"),
    (7, 11, 5, 10, 0, "2001-03-17 11:59:59"),
    (8, 50, 5, 0, 2, None),
]


@pytest.fixture(scope="module")
def flag_tables(spark):
    items = [item(i, reorder_point=rp, maximum_quantity_on_hand=mx)
             for i, _, rp, mx, _, _ in FLAG_CASES]
    inv = [stock(i, quantity_on_hand=q, average_cost=c, last_transaction_date=last)
           for i, q, _, _, c, last in FLAG_CASES]
    return make_tables(spark, item=items, item_inventory=inv, item_class=[TS_CLASS])


def test_stock_flags(flag_tables):
    rows = by_id(inventory.item_health_flags(flag_tables, AS_OF).collect())
    flags = {i: (r.is_stockout, r.is_overstock, r.is_slow_mover) for i, r in rows.items()}
    assert flags == {
        1: (True, False, False), 2: (True, False, False), 3: (False, False, False),
        4: (False, False, False), 5: (False, False, False), 6: (False, False, False),
        7: (False, True, True), 8: (False, False, True)}
    assert rows[1].inventory_value == 0 and rows[2].inventory_value == -6
    assert rows[5].inventory_value is None and rows[7].inventory_value is None
    assert rows[8].inventory_value == 100
    assert rows[7].days_since_last_transaction == 90
    assert rows[8].days_since_last_transaction is None


def test_class_summary_counts_items_with_unknown_stock(flag_tables):
    (row,) = inventory.class_summary(flag_tables, AS_OF).collect()
    assert row.total_parts == 8
    assert row.total_inventory_value == Decimal("114")
    assert (row.stockout_count, row.overstock_count, row.slow_mover_count) == (2, 1, 2)


def test_overstock_excess_value_is_zero_for_zero_cost(flag_tables):
    (row,) = inventory.overstock(flag_tables).collect()
    assert row.item_id == 7 and row.excess_qty == 1 and row.excess_value == 0


def test_stockouts_rank_by_reorder_point_then_item(flag_tables):
    assert [r.item_id for r in inventory.stockouts(flag_tables).collect()] == [1, 2]
    assert [r.item_id for r in inventory.stockouts(flag_tables, limit=1).collect()] == [1]


def test_slow_movers_by_value_nulls_last(flag_tables):
    rows = inventory.slow_movers(flag_tables, AS_OF).collect()
    assert [r.item_id for r in rows] == [8, 7]


# Reorder points -----------------------------------------------------------------

ROP_CASES = [
    # id, used, lead time, current, recommended, safety, gap, status
    (1, 180, 10, None, 30, 10, 30, "NOT_SET"),
    (2, 180, 10, 24, 30, 10, 6, "TOO_LOW"),
    (3, 180, 10, 25, 30, 10, 5, "OK"),
    (4, 180, 8, 30, 24, 8, -6, "OK"),
    (5, 180, 10, 40, 30, 10, -10, "TOO_HIGH"),
    (6, 90, None, 0, 21, 7, 21, "NOT_SET"),
    (7, 90, 0, 0, 0, 0, 0, "NOT_SET"),
    (8, 90, 3, 10, 5, 2, -6, "TOO_HIGH"),
    (9, None, 10, 5, 0, 0, -5, "TOO_HIGH"),
    (10, None, 10, None, 0, 0, 0, "OK"),
    (11, None, 10, -5, 0, 0, 5, "TOO_LOW"),
    (12, 30, 1, 5, 1, 0, -5, "TOO_HIGH"),
]


@pytest.fixture(scope="module")
def rop_tables(spark):
    items = [item(i, lead_time=lt, reorder_point=cur) for i, _, lt, cur, *_ in ROP_CASES]
    inv = [stock(i, quantity_on_hand=1) for i, *_ in ROP_CASES]
    moves = []
    for i, used, *_ in ROP_CASES:
        if used is not None:
            moves.append({"transaction_id": 100 + i, "item_id": i, "transaction_type": "ISSUE",
                          "quantity": -used, "transaction_date": "2001-06-14 12:00:00",
                          "entered_at": "2001-06-14 12:00:00"})
    # A receipt, an old issue and a repeated delivery must not change "used".
    moves += [
        {"transaction_id": 900, "item_id": 1, "transaction_type": "RECEIPT", "quantity": 500,
         "transaction_date": "2001-06-01 00:00:00", "entered_at": "2001-06-01 00:00:00"},
        {"transaction_id": 901, "item_id": 1, "transaction_type": "ISSUE", "quantity": -70,
         "transaction_date": "2001-03-17 11:59:59", "entered_at": "2001-03-17 11:59:59"},
        dict(moves[0]),
    ]
    return make_tables(spark, item=items, item_inventory=inv, item_class=[TS_CLASS],
                       inventory_transaction=moves)


def test_reorder_points(rop_tables):
    rows = by_id(planning.reorder_points_all(rop_tables, AS_OF).collect())
    got = {i: (r.recommended_rop, r.recommended_safety_stock, r.rop_gap, r.rop_status)
           for i, r in rows.items()}
    want = {i: (rec, ss, gap, st) for i, _, _, _, rec, ss, gap, st in ROP_CASES}
    assert got == want
    assert rows[6].lead_time_days == 14 and rows[7].lead_time_days == 0
    assert rows[1].current_rop is None


def test_reorder_recommendations_leave_out_ok(rop_tables):
    rows = planning.reorder_recommendations(rop_tables, AS_OF).collect()
    listed = {r.item_id for r in rows}
    assert listed == {i for i, *_, st in ROP_CASES if st != "OK"}
    assert all(r.rop_status != "OK" for r in rows)
    # Largest unrounded gap first: item 1 (30), item 6 (21), then 5 (10).
    assert [r.item_id for r in rows][:3] == [1, 6, 5]


# Work-order horizons ---------------------------------------------------------------

@pytest.fixture(scope="module")
def wo_tables(spark):
    orders = [
        (1, 2, "2001-01-01 00:00:00", 10), (2, 2, "2001-07-15 12:00:00", 20),
        (3, 2, "2001-07-15 12:00:01", 40), (4, 2, "2001-09-13 12:00:00", 80),
        (5, 2, "2001-09-13 12:00:01", 160), (6, 2, None, 320),
        (7, 3, "2001-06-20 00:00:00", 640),
    ]
    wo = [{"work_order_id": w, "item_id": 1, "status": s, "quantity_required": q,
           "due_date": due, "modified_at": "2001-05-01 00:00:00"} for w, s, due, q in orders]
    # Order 8 was open, then closed: only the later version counts.  Order 2
    # is delivered twice.
    wo += [{"work_order_id": 8, "item_id": 1, "status": 2, "quantity_required": 1000,
            "due_date": "2001-06-16 00:00:00", "modified_at": "2001-05-01 00:00:00"},
           {"work_order_id": 8, "item_id": 1, "status": 3, "quantity_required": 1000,
            "due_date": "2001-06-16 00:00:00", "modified_at": "2001-05-02 00:00:00"},
           dict(wo[1])]
    return make_tables(spark, item=[item(1), item(2)], item_class=[TS_CLASS],
                       item_inventory=[stock(1, quantity_on_hand=100, quantity_demand=1),
                                       stock(2, quantity_on_hand=5, quantity_demand=1)],
                       work_order=wo)


def test_work_order_horizons(wo_tables):
    (h,) = planning.work_order_horizons(wo_tables, AS_OF).collect()
    assert (h.open_count, h.due_30d, h.due_31_90d, h.due_beyond_90d) == (6, 2, 2, 1)
    assert h.near_term_quantity == 30
    assert h.earliest_due == ts("2001-01-01 00:00:00")
    assert h.latest_due == ts("2001-09-13 12:00:01")


def test_demand_clarity_nets_only_near_term(wo_tables):
    rows = by_id(planning.demand_clarity(wo_tables, AS_OF).collect())
    assert rows[1].near_term_adjusted_qoh == 70
    assert (rows[1].wos_due_in_30d, rows[1].wos_due_31_to_90d, rows[1].wos_beyond_90d) == (2, 2, 1)
    assert rows[2].near_term_adjusted_qoh == 5
    assert (rows[2].wos_due_in_30d, rows[2].earliest_wo_due) == (0, None)


# Invoices, customers and periods ----------------------------------------------------

INVOICES = [
    # id, customer, status, credit, created, amount
    (1, 1, 2, False, "2001-06-01 00:00:00", 1),
    (2, 1, 5, False, "2001-01-10 00:00:00", 2),
    (3, 2, 2, False, "2001-12-01 00:00:00", 4),
    (4, 3, 2, False, "2000-06-30 00:00:00", 8),
    (5, 3, 2, False, "2000-07-01 00:00:00", 16),
    (6, 3, 2, False, "1998-01-01 00:00:00", 32),
    (7, 3, 2, True, "2001-06-10 00:00:00", 64),
    (8, 3, 1, False, "2001-06-10 00:00:00", 128),
    (9, 4, 2, False, "1999-06-15 12:00:00", 256),
    (10, 5, 2, False, "1999-06-15 11:59:59", 512),
    (11, 6, 2, False, "2001-04-16 12:00:00", 1024),
]


def _sales_tables(spark, invoices=INVOICES, orders=(), lines=()):
    inv = [{"invoice_id": i, "customer_id": c, "status": s, "is_credit": cr,
            "create_date": d, "total_amount": a} for i, c, s, cr, d, a in invoices]
    il = [{"invoice_line_id": i, "invoice_id": i, "item_id": 1, "quantity": 1, "unit_price": a,
           "extended_amount": a} for i, _, _, _, _, a in invoices]
    party = [{"customer_id": c, "customer_name": n, "short_name": n}
             for c, n in enumerate("ABCDEF", start=1)]
    return make_tables(spark, invoice=inv, invoice_line=il, party=party, item=[item(1)],
                       item_class=[TS_CLASS], sales_order=list(orders),
                       sales_order_line=list(lines))


OPEN_ORDERS = [{"sales_order_id": 1, "status": 2, "order_date": "2001-06-01 00:00:00"},
               {"sales_order_id": 2, "status": 3, "order_date": "2001-06-01 00:00:00"}]
OPEN_LINES = [
    {"sales_order_line_id": 1, "sales_order_id": 1, "line_status": 2, "quantity_ordered": 1,
     "extended_amount": 100, "shipped_amount": 30},
    {"sales_order_line_id": 2, "sales_order_id": 1, "line_status": 2, "quantity_ordered": 1,
     "extended_amount": 50, "shipped_amount": None},
    {"sales_order_line_id": 3, "sales_order_id": 1, "line_status": 2, "quantity_ordered": 1,
     "extended_amount": 10, "shipped_amount": 15},
    {"sales_order_line_id": 4, "sales_order_id": 1, "line_status": 3, "quantity_ordered": 1,
     "extended_amount": 500, "shipped_amount": 0},
    {"sales_order_line_id": 5, "sales_order_id": 2, "line_status": 2, "quantity_ordered": 1,
     "extended_amount": 900, "shipped_amount": 0},
]


def test_sales_summary(spark):
    t = _sales_tables(spark, orders=OPEN_ORDERS, lines=OPEN_LINES)
    (r,) = sales.sales_summary(t, AS_OF).collect()
    assert (r.revenue_mtd, r.revenue_ytd, r.revenue_last_year, r.revenue_same_period_ly) == (
        1, 1031, 24, 8)
    assert (r.invoice_count_ytd, r.unique_customers_ytd, r.open_order_value) == (4, 3, 65)


def test_sales_summary_without_invoices_is_one_row(spark):
    t = _sales_tables(spark, invoices=[], orders=OPEN_ORDERS, lines=OPEN_LINES)
    (r,) = sales.sales_summary(t, AS_OF).collect()
    assert r.open_order_value == 65 and r.unique_customers_ytd == 0
    assert r.revenue_ytd is None and r.invoice_count_ytd is None


def test_sales_by_class_counts_are_all_time(spark):
    (r,) = sales.sales_by_class(_sales_tables(spark), AS_OF).collect()
    assert (r.revenue_mtd, r.revenue_ytd, r.revenue_last_year, r.revenue_same_period_ly) == (
        1, 1031, 24, 8)
    assert (r.invoice_count_ytd, r.unique_customers_ytd) == (9, 6)


def test_top_customers(spark):
    rows = customers.top_customers(_sales_tables(spark), AS_OF).collect()
    assert [(r.customer_name, int(r.revenue_ytd)) for r in rows] == [
        ("F", 1024), ("B", 4), ("A", 3), ("C", 0)]
    assert rows[1].days_since_last_order == -169


def test_inactive_customers_window_edges(spark):
    rows = customers.inactive_customers(_sales_tables(spark), AS_OF).collect()
    assert [(r.customer_name, int(r.revenue_last_year), r.total_invoices_ly,
             r.days_since_last_order) for r in rows] == [("C", 24, 3, 349), ("D", 0, 1, 731)]


def test_leap_day_cut_off(spark):
    # Two years before 2004-02-29 is 2002-02-28 at the same time.
    t = _sales_tables(spark, invoices=[(1, 1, 2, False, "2002-02-28 12:00:00", 5),
                                       (2, 2, 2, False, "2002-02-28 11:59:59", 7)])
    rows = customers.inactive_customers(t, dt.datetime(2004, 2, 29, 12, 0, 0)).collect()
    assert [r.customer_name for r in rows] == ["A"]


# Divisions ---------------------------------------------------------------------------

def test_class_divisions(spark):
    codes = ["TSFG", "MOS", "ZZ", "CX", "ts", "", None, "C-RAW", "X-OLD", "c-low", "TS "]
    classes = [{"class_id": i, "class_code": c, "class_name": f"name{i}"}
               for i, c in enumerate(codes)]
    rows = {r.class_id: r for r in inventory.class_divisions(
        make_tables(spark, item_class=classes)).collect()}
    got = [(rows[i].division_name, rows[i].division_label, rows[i].reportable)
           for i in range(len(codes))]
    assert got == [
        ("TS", "Temperature Sensors", True), ("Other", "Other", True), ("Other", "Other", True),
        ("Other", "Other", True), ("Other", "Other", True), ("Other", "Other", True),
        ("Other", "Other", False), ("Other", "name7", False), ("Other", "name8", False),
        ("Other", "Other", False), ("Other", "Other", True)]


def test_division_rollup_order_and_null_values(spark):
    classes = [{"class_id": 1, "class_code": "ZZ", "class_name": "z"},
               {"class_id": 2, "class_code": "TSFG", "class_name": "f"},
               {"class_id": 3, "class_code": "BH", "class_name": "b"},
               {"class_id": 4, "class_code": "TS", "class_name": "t"}]
    spec = [(1, 1, 5, 1), (2, 2, None, 0), (3, 2, None, 0), (4, 3, None, 0), (5, 3, None, 0),
            (6, 3, None, 0), (7, 3, None, 0)] + [(8 + k, 4, 7 if k == 0 else 0, 1)
                                                   for k in range(8)]
    items = [item(i, class_id=c) for i, c, _, _ in spec]
    inv = [stock(i, quantity_on_hand=q, average_cost=cost if cost is not None else 0)
           for i, _, cost, q in spec]
    t = make_tables(spark, item=items, item_inventory=inv, item_class=classes)
    rows = inventory.inventory_summary(t, AS_OF).collect()
    assert [(r.division_name, r.total_parts, r.total_inventory_value) for r in rows] == [
        ("TS", 10, Decimal("7")), ("BH", 4, Decimal("0")), ("Other", 1, Decimal("5"))]


def test_sales_summary_with_only_old_or_credit_invoices_is_zero(spark):
    old_and_credit = [(1, 1, 2, False, "1990-03-01 00:00:00", 5),
                      (2, 2, 5, True, "2001-06-01 00:00:00", 7)]
    (r,) = sales.sales_summary(_sales_tables(spark, invoices=old_and_credit), AS_OF).collect()
    assert (r.revenue_mtd, r.revenue_ytd, r.revenue_last_year, r.revenue_same_period_ly) == (
        0, 0, 0, 0)
    assert (r.invoice_count_ytd, r.unique_customers_ytd) == (0, 0)


def test_stock_value_history_without_earlier_months_is_empty(spark):
    moves = [{"transaction_id": 1, "item_id": 1, "transaction_type": "ISSUE", "quantity": -2,
              "transaction_date": "2001-06-10 00:00:00", "entered_at": "2001-06-10 00:00:00"}]
    t = make_tables(spark, item=[item(1)], item_class=[TS_CLASS],
                    item_inventory=[stock(1, quantity_on_hand=5, average_cost=1)],
                    inventory_transaction=moves)
    assert planning.stock_value_history(t, AS_OF).count() == 0
    rows = planning.stock_value_history(t, dt.datetime(2001, 8, 2)).orderBy("month_end").collect()
    assert [(str(r.month_end), r.on_hand_units) for r in rows] == [
        ("2001-06-30", Decimal("5")), ("2001-07-31", Decimal("5"))]
