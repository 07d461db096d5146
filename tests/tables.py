"""Build small source tables from Python rows for hand-worked tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from stockpulse.sources.schemas import SCHEMAS
from stockpulse.sources.tables import SourceTables

AS_OF = dt.datetime(2001, 6, 15, 12, 0, 0)


def ts(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def _coerce(field, v):
    t = field.dataType.simpleString()
    if v is None:
        return None
    if t.startswith("decimal"):
        return dec(v)
    if t.startswith("timestamp"):
        return ts(v) if isinstance(v, str) else v
    return v


def make_tables(spark: SparkSession, **rows: list[dict]) -> SourceTables:
    """Tables from lists of dicts; columns not given are NULL, tables not
    given are empty."""
    frames = {}
    for name, schema in SCHEMAS.items():
        data = [tuple(_coerce(f, r.get(f.name)) for f in schema.fields)
                for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return SourceTables(spark, frames=frames)


def item(item_id: int, class_id: int = 1, **kw) -> dict:
    """An active item with its own inventory row (same id)."""
    base = {"item_id": item_id, "part_number": f"P{item_id}", "inventory_id": item_id,
            "class_id": class_id, "inventoriable": True, "on_hold": False}
    base.update(kw)
    return base


def stock(inventory_id: int, **kw) -> dict:
    base = {"inventory_id": inventory_id}
    base.update(kw)
    return base


TS_CLASS = {"class_id": 1, "class_code": "TS", "class_name": "Temperature sensors"}
