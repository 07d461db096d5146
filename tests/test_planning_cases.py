"""Hand-worked planning and sales cases with as_of 2001-06-15 12:00."""

from __future__ import annotations

from decimal import Decimal

from stockpulse.plans import planning, sales
from tests.tables import AS_OF, TS_CLASS, item, make_tables, stock


def movement(transaction_id, item_id, quantity, date, entered=None):
    return {"transaction_id": transaction_id, "item_id": item_id, "quantity": quantity,
            "transaction_type": "ISSUE", "transaction_date": date, "entered_at": entered or date}


def test_days_of_cover(spark):
    t = make_tables(
        spark, item_class=[TS_CLASS],
        item=[item(1, lead_time=30), item(2), item(3, lead_time=10), item(4), item(5), item(6)],
        item_inventory=[stock(1, quantity_on_hand=10), stock(2, quantity_on_hand=None),
                        stock(3, quantity_on_hand=-5), stock(4, quantity_on_hand=14),
                        stock(5, quantity_on_hand=9), stock(6, quantity_on_hand=9)],
        inventory_transaction=[
            movement(1, 1, -30, "2001-06-01"), movement(1, 1, -30, "2001-06-01"),  # delivered twice
            movement(2, 2, -9, "2001-06-01"), movement(3, 3, -45, "2001-06-01"),
            movement(4, 4, -90, "2001-03-17 12:00:00"),
            movement(5, 5, 90, "2001-06-01"),                                      # a receipt
            movement(6, 6, -90, "2001-03-17 11:59:59")])                           # too old
    rows = {r.item_id: (r.units_consumed_90d, r.days_of_cover, r.lead_time_days,
                        r.runs_out_before_lead_time)
            for r in planning.days_of_cover(t, AS_OF).collect()}
    assert rows == {1: (30, 30.0, 30, False), 2: (9, None, 14, None), 3: (45, -10.0, 10, True),
                    4: (90, 14.0, 14, False)}


def test_near_term_shortfalls(spark):
    def order(work_order_id, item_id, quantity, due, status=2):
        return {"work_order_id": work_order_id, "item_id": item_id, "status": status,
                "quantity_required": quantity, "due_date": due, "modified_at": "2001-06-01"}

    t = make_tables(
        spark, item_class=[TS_CLASS],
        item=[item(1, reorder_point=5), item(2, reorder_point=5), item(3, reorder_point=5),
              item(4, reorder_point=None), item(5, reorder_point=0), item(6, reorder_point=5)],
        item_inventory=[stock(1, quantity_on_hand=8), stock(2, quantity_on_hand=8),
                        stock(3, quantity_on_hand=4), stock(4, quantity_on_hand=-1),
                        stock(5, quantity_on_hand=-1), stock(6, quantity_on_hand=None)],
        work_order=[order(1, 1, 4, "2001-07-01"), order(2, 2, 3, "2001-07-01"),
                    order(3, 2, 50, "2001-08-01"), order(4, 2, 50, "2001-07-01", status=3)])
    rows = {r.item_id: (r.near_term_quantity, r.near_term_adjusted_qoh, r.shortfall)
            for r in planning.near_term_shortfalls(t, AS_OF).collect()}
    # Item 2 stands exactly at its reorder point; item 3 has no orders.
    assert rows == {1: (4, 4, 1), 3: (0, 4, 1)}


def test_late_transactions(spark):
    t = make_tables(spark, inventory_transaction=[
        movement(1, 1, -1, "2001-06-01 00:00:00", "2001-06-04 00:00:00"),    # 72 hours: in time
        movement(2, 1, -1, "2001-06-01 00:00:00", "2001-06-04 00:30:00"),
        movement(2, 1, -1, "2001-06-01 00:00:00", "2001-06-04 00:30:00"),
        movement(3, None, 0, "2001-06-01 12:00:00", "2001-06-01 06:00:00"),
        movement(4, 1, -1, None, "2001-06-01")])
    rows = sorted((r.transaction_id, r.delay_hours, r.kind)
                  for r in planning.late_transactions(t).collect())
    assert rows == [(2, 72.5, "late"), (3, -6.0, "ahead")]


def test_top_items_by_revenue(spark):
    def invoice(invoice_id, date, status=2, credit=False):
        return {"invoice_id": invoice_id, "create_date": date, "status": status, "is_credit": credit}

    def line(n, invoice_id, item_id, amount, quantity=1):
        return {"invoice_line_id": n, "invoice_id": invoice_id, "item_id": item_id,
                "extended_amount": amount, "quantity": quantity}

    t = make_tables(
        spark, item=[item(1), item(2)],
        invoice=[invoice(1, "2001-01-01"), invoice(2, "2001-12-31 23:59:59", status=5),
                 invoice(3, "2000-12-31 23:59:59"), invoice(4, "2001-05-01", credit=True),
                 invoice(5, "2001-05-01", status=1), invoice(6, None)],
        invoice_line=[line(1, 1, 2, 10), line(2, 2, 2, None, 4), line(3, 2, 1, 10), line(4, 1, 9, 25),
                      line(5, 1, None, 99), line(6, 3, 1, 99), line(7, 4, 1, 99), line(8, 5, 1, 99),
                      line(9, 6, 1, 99), line(10, 77, 1, 99)])
    rows = [tuple(r) for r in sales.top_items_by_revenue(t, AS_OF).collect()]
    assert rows == [(9, None, Decimal(25), 1, 1), (1, "P1", Decimal(10), 1, 1),
                    (2, "P2", Decimal(10), 5, 2)]
