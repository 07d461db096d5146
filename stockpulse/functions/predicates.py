"""Named row predicates shared by the planning and customer reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpulse.functions.periods import shift_days, shift_years, ts_lit

OPEN_STATUS = 2


def has_demand() -> Column:
    """Positive recorded demand (NULL is false)."""
    return F.coalesce(F.col("quantity_demand") > 0, F.lit(False))


def is_open(status: str = "status", open_status: int = OPEN_STATUS) -> Column:
    """Open work order, sales order or order line; a NULL status is not open."""
    return F.coalesce(F.col(status) == open_status, F.lit(False))


def is_recent_consumption(as_of: dt.datetime, days: int) -> Column:
    """Outbound movement dated at or after ``as_of - days`` (same time of day);
    movements dated after ``as_of`` count too."""
    return (F.col("quantity") < 0) & (F.col("transaction_date") >= ts_lit(shift_days(as_of, -days)))


def needs_reorder_review(status: str = "rop_status") -> Column:
    """The reorder point is unset despite use, or off by more than the tolerance."""
    return F.col(status) != "OK"


def is_lapsed(last: str, as_of: dt.datetime, inactive_days: int = 60,
              max_years: int = 2) -> Column:
    """Last invoice over ``inactive_days`` but at most ``max_years`` before
    ``as_of``; both cut-offs keep the time of day."""
    c = F.col(last)
    return ((c >= ts_lit(shift_years(as_of, -max_years)))
            & (c < ts_lit(shift_days(as_of, -inactive_days))))
