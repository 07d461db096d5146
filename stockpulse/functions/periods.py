"""Report time: the as-of instant, cut-offs and calendar periods.

Every report takes one explicit ``as_of`` instant, a wall-clock time without
zone.  Cut-offs derived from it ("90 days ago", "two years ago") keep the time
of day.  They are computed once on the driver and enter the plan as literals,
so Catalyst folds them and pushes range filters into the Parquet scans.

Calendar periods, for ``as_of`` in month M of year Y:

* ``mtd``             all of month M of year Y (days after ``as_of`` included)
* ``ytd``             all of year Y
* ``last_year``       all of year Y-1
* ``same_period_ly``  1 January to the end of month M, in year Y-1
* ``since_last_year`` 1 January of Y-1 onwards, with no end

All periods are half-open ranges ``start <= ts < end``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_NAMES: tuple[str, ...] = ("mtd", "ytd", "last_year", "same_period_ly", "since_last_year")


def parse_as_of(as_of: str | dt.datetime | dt.date | None) -> dt.datetime:
    """Normalise an as-of value to a naive ``datetime``; None means now."""
    if as_of is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of).strip()).replace(tzinfo=None)


def ts_lit(value: dt.datetime) -> Column:
    """A zone-less timestamp literal (``lit(datetime)`` would carry a zone)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def shift_days(as_of: dt.datetime, days: int) -> dt.datetime:
    return as_of + dt.timedelta(days=days)


def shift_years(as_of: dt.datetime, years: int) -> dt.datetime:
    """Same wall-clock time ``years`` later; 29 February becomes 28 February."""
    try:
        return as_of.replace(year=as_of.year + years)
    except ValueError:
        return as_of.replace(year=as_of.year + years, day=28)


def days_since(ts: str | Column, as_of: dt.datetime) -> Column:
    """Midnights crossed from ``ts`` to ``as_of``; negative for future dates."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.datediff(date_lit(as_of.date()), F.to_date(c))


@dataclass(frozen=True)
class Periods:
    """Start and end bounds of the calendar periods of one as-of instant."""

    as_of: dt.datetime

    @property
    def year(self) -> int:
        return self.as_of.year

    @property
    def month(self) -> int:
        return self.as_of.month

    def bounds(self, name: str) -> tuple[dt.datetime, dt.datetime | None]:
        y, m = self.year, self.month
        if name == "mtd":
            start = dt.datetime(y, m, 1)
            end = dt.datetime(y + (m == 12), m % 12 + 1, 1)
        elif name == "ytd":
            start, end = dt.datetime(y, 1, 1), dt.datetime(y + 1, 1, 1)
        elif name == "last_year":
            start, end = dt.datetime(y - 1, 1, 1), dt.datetime(y, 1, 1)
        elif name == "same_period_ly":
            start = dt.datetime(y - 1, 1, 1)
            end = dt.datetime(y - 1 + (m == 12), m % 12 + 1, 1)
        elif name == "since_last_year":
            start, end = dt.datetime(y - 1, 1, 1), None
        else:
            raise ValueError(f"unknown period {name!r}; expected one of {PERIOD_NAMES}")
        return start, end

    def contains(self, name: str, ts: str | Column = "create_date") -> Column:
        """Membership test as a half-open range; a NULL time gives false."""
        c = F.col(ts) if isinstance(ts, str) else ts
        start, end = self.bounds(name)
        cond = c >= ts_lit(start)
        if end is not None:
            cond = cond & (c < ts_lit(end))
        return F.coalesce(cond, F.lit(False))

    def year_range(self, year: int, ts: str | Column = "create_date") -> Column:
        c = F.col(ts) if isinstance(ts, str) else ts
        return F.coalesce((c >= ts_lit(dt.datetime(year, 1, 1)))
                          & (c < ts_lit(dt.datetime(year + 1, 1, 1))), F.lit(False))


def week_start(ts: str | Column) -> Column:
    """Date of the Monday of the week containing ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("week", c).cast("date")


def month_start(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")
