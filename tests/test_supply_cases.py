"""Hand-worked supply and basket cases with as_of 2001-06-15 12:00."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockpulse.plans import sales, supply
from tests.tables import AS_OF, TS_CLASS, item, make_tables, stock


def movement(transaction_id, item_id, quantity, date):
    return {"transaction_id": transaction_id, "item_id": item_id, "quantity": quantity,
            "transaction_type": "ANY", "transaction_date": date, "entered_at": date}


def test_purchase_proposals(spark):
    used = [movement(i, i, -60, "2001-06-01") for i in range(1, 7)]  # 60 x 14 x 1.5 / 90 = 14
    t = make_tables(
        spark, item_class=[TS_CLASS], inventory_transaction=used,
        item=[item(1, maximum_quantity_on_hand=20), item(2, maximum_quantity_on_hand=5),
              item(3, minimum_quantity_order=100), item(4), item(5), item(6)],
        item_inventory=[stock(1, quantity_on_hand=3, quantity_ordered=4, average_cost=2),
                        stock(2, quantity_on_hand=-1, average_cost=0), stock(3, quantity_on_hand=13),
                        stock(4, quantity_on_hand=10, quantity_on_dock=4), stock(5),
                        stock(6, quantity_on_hand=13.5, average_cost=0.5)])
    rows = {r[0]: tuple(r)[1:] for r in supply.purchase_proposals(t, AS_OF).collect()}
    # Item 4 stands exactly at its reorder point; the stock of item 5 is unknown.
    assert rows == {1: (7, 14, 20, 13, 26), 2: (-1, 14, 14, 15, None), 3: (13, 14, 14, 100, None),
                    6: (Decimal("13.5"), 14, 14, Decimal("0.5"), Decimal("0.25"))}


def test_work_order_allocation(spark):
    def order(work_order_id, item_id, quantity, due, status=2, modified="2001-06-01"):
        return {"work_order_id": work_order_id, "item_id": item_id, "status": status,
                "quantity_required": quantity, "due_date": due, "modified_at": modified}

    t = make_tables(
        spark, item=[item(1), item(2), item(3)],
        item_inventory=[stock(1, quantity_on_hand=10), stock(2, quantity_on_hand=-4)],
        work_order=[order(5, 1, 4, "2001-07-01"), order(4, 1, 4, "2001-07-01"), order(3, 1, 5, None),
                    order(2, 1, None, "2001-08-01"), order(1, 1, 50, "2001-06-01", status=3),
                    order(6, 2, 1, None), order(7, 3, 2, None), order(8, None, 3, None), order(9, None, 0, None),
                    order(10, 1, 9, "2001-01-01"), order(10, 1, 9, "2001-01-01", 3, "2001-06-02")])
    rows = {r.work_order_id: (r.quantity_required, r.allocated_quantity, r.short_quantity, r.supply_status)
            for r in supply.work_order_allocation(t).collect()}
    assert rows == {4: (4, 4, 0, "covered"), 5: (4, 4, 0, "covered"), 2: (0, 0, 0, "covered"),
                    3: (5, 2, 3, "partial"), 6: (1, 0, 1, "short"), 7: (2, 0, 2, "short"),
                    8: (3, 0, 3, "short"), 9: (0, 0, 0, "covered")}


def test_stock_age_layers(spark):
    t = make_tables(
        spark, item_class=[TS_CLASS], item=[item(1), item(2), item(3)],
        item_inventory=[stock(1, quantity_on_hand=10, average_cost=3), stock(2, quantity_on_hand=5),
                        stock(3, quantity_on_hand=0)],
        inventory_transaction=[
            movement(1, 1, 4, "2001-06-15 12:00:00"), movement(2, 1, 2, "2001-06-01 08:00:00"),
            movement(3, 1, 3, "2001-06-01 23:00:00"), movement(3, 1, 3, "2001-06-01 23:00:00"),
            movement(4, 1, 9, "2001-05-01"), movement(5, 1, 9, "2001-04-01"),
            movement(6, 1, 9, "2001-06-15 12:00:01"), movement(7, 2, 2, "2001-06-14"),
            movement(8, 2, -2, "2001-06-14"), movement(9, 3, 2, "2001-06-14")])
    rows = {tuple(r) for r in supply.stock_age_layers(t, AS_OF).collect()}
    assert rows == {(1, dt.date(2001, 6, 15), 4, 0, 12), (1, dt.date(2001, 6, 1), 5, 14, 15),
                    (1, dt.date(2001, 5, 1), 1, 45, 3), (2, dt.date(2001, 6, 14), 2, 1, None),
                    (2, None, 3, None, None)}


def test_supplier_lead_time_check(spark):
    def receipt(receipt_id, order, date, quantity=1):
        return {"receipt_id": receipt_id, "purchase_order_id": order, "received_at": date,
                "quantity_received": quantity}

    t = make_tables(
        spark, item=[item(1), item(2, lead_time=0), item(3)],
        purchase_order=[{"purchase_order_id": i, "item_id": i, "order_date": "2001-06-01 23:59:00"}
                        for i in (1, 2, 3, 4)] + [{"purchase_order_id": 5, "item_id": 3}],
        purchase_receipt=[
            receipt(1, 1, "2001-06-02 00:01:00"), receipt(2, 1, "2001-06-15"), receipt(3, 1, "2001-06-16"),
            receipt(3, 1, "2001-06-16"), receipt(4, 1, "2001-06-17"), receipt(5, 1, "2001-05-31"),
            receipt(6, 2, "2001-05-31"), receipt(7, 3, "2001-06-09", 0), receipt(8, 4, "2001-06-09"),
            receipt(9, 5, "2001-06-09"), receipt(10, 77, "2001-06-09")])
    rows = {tuple(r) for r in supply.supplier_lead_time_check(t).collect()}
    assert rows == {(1, 14, 4, 11.5, 14.5, 2, 1), (2, 0, 0, None, None, 0, 1)}


def test_items_bought_together(spark):
    baskets = {1: [1, 2, 2, 3], 2: [1, 2], 3: [2, 1, None], 4: [1, 3], 5: [3], 6: [None], 7: [1, 3]}
    t = make_tables(
        spark,
        invoice=[{"invoice_id": i, "status": 2, "is_credit": i == 7} for i in baskets],
        invoice_line=[{"invoice_line_id": 10 * i + n, "invoice_id": i, "item_id": x}
                      for i, items in baskets.items() for n, x in enumerate(items)])
    rows = [tuple(r) for r in sales.items_bought_together(t).collect()]
    assert rows == [(1, 2, 3, 4, 3, 3 * 5 / (4 * 3))]
