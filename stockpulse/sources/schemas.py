"""Declared schemas of the ERP extracts, their keys and their links."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "item_class": _schema(
        ("class_id", T.LongType()), ("class_code", T.StringType()), ("class_name", T.StringType())),
    "item": _schema(
        ("item_id", T.LongType()), ("part_number", T.StringType()), ("description", T.StringType()),
        ("inventory_id", T.LongType()), ("class_id", T.LongType()),
        ("inventoriable", T.BooleanType()), ("on_hold", T.BooleanType()),
        ("reorder_point", MONEY), ("maximum_quantity_on_hand", MONEY),
        ("minimum_quantity_order", MONEY), ("lead_time", T.IntegerType()),
        ("estimated_annual_usage", MONEY)),
    "item_inventory": _schema(
        ("inventory_id", T.LongType()), ("quantity_on_hand", MONEY), ("quantity_demand", MONEY),
        ("quantity_ordered", MONEY), ("quantity_on_dock", MONEY),
        ("quantity_work_in_process", MONEY), ("average_cost", MONEY), ("standard_cost", MONEY),
        ("last_transaction_date", TS), ("last_sell_date", TS), ("last_sell_price", MONEY)),
    "inventory_transaction": _schema(
        ("transaction_id", T.LongType()), ("item_id", T.LongType()),
        ("transaction_type", T.StringType()), ("quantity", MONEY),
        ("transaction_date", TS), ("entered_at", TS)),
    "work_order": _schema(
        ("work_order_id", T.LongType()), ("item_id", T.LongType()), ("status", T.IntegerType()),
        ("quantity_required", MONEY), ("due_date", TS), ("modified_at", TS)),
    "invoice": _schema(
        ("invoice_id", T.LongType()), ("customer_id", T.LongType()), ("status", T.IntegerType()),
        ("is_credit", T.BooleanType()), ("create_date", TS), ("total_amount", MONEY)),
    "invoice_line": _schema(
        ("invoice_line_id", T.LongType()), ("invoice_id", T.LongType()), ("item_id", T.LongType()),
        ("quantity", MONEY), ("unit_price", MONEY), ("extended_amount", MONEY)),
    "sales_order": _schema(
        ("sales_order_id", T.LongType()), ("customer_id", T.LongType()),
        ("status", T.IntegerType()), ("order_date", TS)),
    "sales_order_line": _schema(
        ("sales_order_line_id", T.LongType()), ("sales_order_id", T.LongType()),
        ("item_id", T.LongType()), ("line_status", T.IntegerType()),
        ("quantity_ordered", MONEY), ("extended_amount", MONEY), ("shipped_amount", MONEY)),
    "party": _schema(
        ("customer_id", T.LongType()), ("customer_name", T.StringType()),
        ("short_name", T.StringType())),
    "purchase_order": _schema(
        ("purchase_order_id", T.LongType()), ("item_id", T.LongType()), ("status", T.IntegerType()),
        ("order_date", TS), ("quantity_ordered", MONEY)),
    "purchase_receipt": _schema(
        ("receipt_id", T.LongType()), ("purchase_order_id", T.LongType()), ("received_at", TS),
        ("quantity_received", MONEY)),
    "item_cost_history": _schema(
        ("cost_change_id", T.LongType()), ("item_id", T.LongType()), ("valid_from", TS),
        ("average_cost", MONEY)),
    "events": _schema(
        ("event_id", T.LongType()), ("ts", TS), ("user_id", T.LongType()), ("event_type", T.StringType()),
        ("value", T.DoubleType()), ("props", T.StringType())),
}

# These are extracted apart from the ten tables of the daily load.
EXTRA_TABLES = ("purchase_order", "purchase_receipt", "item_cost_history", "events")
TABLE_NAMES: tuple[str, ...] = tuple(n for n in SCHEMAS if n not in EXTRA_TABLES)

# Tables whose first column is a unique key.  The movement and work-order
# extracts repeat rows: equal transaction_id, or equal (work_order_id,
# modified_at), means an exact copy.
KEYED_TABLES: frozenset[str] = frozenset(
    {"item_class", "item", "item_inventory", "invoice", "invoice_line", "sales_order",
     "sales_order_line", "party"})

COPY_KEYS: dict[str, tuple[str, ...]] = {
    "inventory_transaction": ("transaction_id",),
    "work_order": ("work_order_id", "modified_at"),
    "purchase_receipt": ("receipt_id",),
}

# Foreign-key links: (child table, child column, parent table).  The parent
# column is the parent table's first column.
LINKS: tuple[tuple[str, str, str], ...] = (
    ("item", "inventory_id", "item_inventory"),
    ("item", "class_id", "item_class"),
    ("inventory_transaction", "item_id", "item"),
    ("work_order", "item_id", "item"),
    ("invoice", "customer_id", "party"),
    ("invoice_line", "invoice_id", "invoice"),
    ("invoice_line", "item_id", "item"),
    ("sales_order", "customer_id", "party"),
    ("sales_order_line", "sales_order_id", "sales_order"),
    ("sales_order_line", "item_id", "item"),
)


def key_column(table: str) -> str:
    return SCHEMAS[table].fields[0].name
