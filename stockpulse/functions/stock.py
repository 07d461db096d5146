"""Column expressions over the stock position: item state, flags and values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpulse.functions.periods import shift_days, ts_lit

VALUE_TYPE = "decimal(38,8)"
QTY_SUM_TYPE = "decimal(38,4)"


def is_active_item() -> Column:
    """Inventoriable and not on hold; a NULL flag drops the item."""
    return (F.col("inventoriable") == F.lit(True)) & (F.col("on_hold") == F.lit(False))


def is_stockout() -> Column:
    """Nothing on hand although a reorder point is set (NULL is false)."""
    return F.coalesce((F.col("quantity_on_hand") <= 0) & (F.col("reorder_point") > 0),
                      F.lit(False))


def is_overstock() -> Column:
    """A maximum is set and on hand exceeds it (NULL is false)."""
    return F.coalesce((F.col("maximum_quantity_on_hand") > 0)
                      & (F.col("quantity_on_hand") > F.col("maximum_quantity_on_hand")),
                      F.lit(False))


def slow_cutoff(as_of: dt.datetime, idle_days: int) -> dt.datetime:
    return shift_days(as_of, -idle_days)


def is_slow_mover(as_of: dt.datetime, idle_days: int = 90) -> Column:
    """In stock, and never moved or last moved before ``as_of - idle_days``."""
    last = F.col("last_transaction_date")
    idle = last.isNull() | (last < ts_lit(slow_cutoff(as_of, idle_days)))
    return F.coalesce((F.col("quantity_on_hand") > 0) & idle, F.lit(False))


def inventory_value() -> Column:
    """On hand times average cost; a zero or NULL cost means unknown (NULL)."""
    return (F.col("quantity_on_hand") * F.nullif(F.col("average_cost"), F.lit(0))).cast(VALUE_TYPE)


def excess_qty() -> Column:
    return F.col("quantity_on_hand") - F.col("maximum_quantity_on_hand")


def excess_value() -> Column:
    """Excess quantity times average cost: 0 for zero cost, NULL for NULL cost."""
    return (excess_qty() * F.col("average_cost")).cast(VALUE_TYPE)
