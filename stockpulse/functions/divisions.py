"""Product classes, reporting divisions and the class filter.

A product class is *reportable* unless its code is NULL or starts with one of
the excluded prefixes (scrap and obsolete classes), whatever the letter case.
Each class code maps to a reporting division by exact match; codes that are
not in the table, the empty code and NULL fall into ``Other``.  Divisions have
a fixed display order with ``Other`` last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Class code -> reporting division (exact, case-sensitive match).
CLASS_TO_DIVISION: dict[str, str] = {
    "TS": "TS", "TSFG": "TS",
    "BH": "BH", "BHFG": "BH",
    "CH": "CH", "CHFG": "CH",
    "KB": "KB",
    "RE": "RE",
    "NB": "NB", "NBFG": "NB",
    "FB": "FB",
    "MOS": "Other", "UN": "Other",
}

# Division -> display label.
DIVISION_LABELS: dict[str, str] = {
    "TS": "Temperature Sensors",
    "BH": "Band Heaters",
    "CH": "Cartridge Heaters",
    "KB": "Knuckle Band",
    "RE": "Resale",
    "NB": "Nozzle Band",
    "FB": "SOTAMB",
    "Other": "Other",
}

# Display order of the divisions; Other comes last.
DIVISION_ORDER: tuple[str, ...] = ("TS", "BH", "CH", "KB", "RE", "NB", "FB", "Other")

# Class-code prefixes of classes left out of every report.
EXCLUDED_PREFIXES: tuple[str, ...] = ("C-", "X-")

OTHER = "Other"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _map_literal(mapping: dict[str, str]) -> Column:
    """A literal map column, built in one expression."""
    items = ", ".join(f"{_sql_text(k)}, {_sql_text(v)}" for k, v in mapping.items())
    return F.expr(f"map({items})")


def is_reportable_class(code: str | Column = "class_code",
                        excluded_prefixes: Sequence[str] = EXCLUDED_PREFIXES,
                        ignore_case: bool = True) -> Column:
    """True when the code is not NULL and has no excluded prefix.

    The prefix test ignores letter case by default, so ``c-proto`` is excluded
    as well as ``C-SCRAP``.  The empty code passes.
    """
    c = _col(code)
    subject = F.upper(c) if ignore_case else c
    cond = c.isNotNull()
    for p in excluded_prefixes:
        cond = cond & ~subject.startswith(p.upper() if ignore_case else p)
    return cond


def has_excluded_prefix(code: str | Column = "class_code",
                        excluded_prefixes: Sequence[str] = EXCLUDED_PREFIXES) -> Column:
    """Exact-case prefix test; NULL-safe (a NULL code gives false)."""
    c = _col(code)
    cond = F.lit(False)
    for p in excluded_prefixes:
        cond = cond | F.coalesce(c.startswith(p), F.lit(False))
    return cond


def division_name(code: str | Column = "class_code",
                  mapping: dict[str, str] | None = None) -> Column:
    """Division of a class code by exact match; anything unmapped is Other."""
    m = _map_literal(mapping or CLASS_TO_DIVISION)
    return F.coalesce(F.try_element_at(m, _col(code)), F.lit(OTHER))


def division_label(code: str | Column = "class_code",
                   fallback: str | Column = "class_name",
                   mapping: dict[str, str] | None = None,
                   labels: dict[str, str] | None = None,
                   excluded_prefixes: Sequence[str] = EXCLUDED_PREFIXES) -> Column:
    """Label of the code's division.

    A code that starts with an excluded prefix in exactly that case takes the
    fallback column (the class name, or the code itself in per-code reports).
    """
    lab = _map_literal(labels or DIVISION_LABELS)
    return F.when(has_excluded_prefix(code, excluded_prefixes), _col(fallback)).otherwise(
        F.try_element_at(lab, division_name(code, mapping)))


def with_division(df: DataFrame, code: str = "class_code",
                  fallback: str = "class_name") -> DataFrame:
    """Append ``division_name`` and ``division_label`` to a DataFrame."""
    return df.withColumns({
        "division_name": division_name(code),
        "division_label": division_label(code, fallback),
    })


def division_rank(name: str | Column = "division_name",
                  order: Sequence[str] = DIVISION_ORDER) -> Column:
    """1-based position of a division in the display order (0 if absent)."""
    arr = F.expr("array(" + ", ".join(_sql_text(d) for d in order) + ")")
    return F.array_position(arr, _col(name))


def division_label_of(name: str | Column = "division_name",
                      labels: dict[str, str] | None = None) -> Column:
    """Display label of a division name."""
    return F.try_element_at(_map_literal(labels or DIVISION_LABELS), _col(name))


def in_division_order(df: DataFrame, name: str = "division_name",
                      order: Sequence[str] = DIVISION_ORDER) -> DataFrame:
    """Sort a result with one row per division into the display order.

    Such a result is bounded by the number of divisions, so it is sorted in
    a single partition instead of by a sampled range partitioning; no row is
    dropped, and divisions missing from ``order`` come first.
    """
    return df.coalesce(1).sortWithinPartitions(division_rank(name, order))
