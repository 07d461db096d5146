"""Compare a Spark report with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from stockpulse.sources.schemas import SCHEMAS


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("s", v)


def _same(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        if a[1] is None or b[1] is None:
            return a[1] is b[1]
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((x[0], "" if x[1] is None else str(round(x[1], 6)) if x[0] == "n" else str(x[1]))
                 for x in row)


def compare(spark_rows, spark_cols, duck_rel, ordered: bool) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    problems = []
    duck_cols = [d[0] for d in duck_rel.description]
    duck_rows = duck_rel.fetchall()
    if list(spark_cols) != duck_cols:
        problems.append(f"columns differ: {list(spark_cols)} vs {duck_cols}")
        return problems
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}")
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        if len(ra) != len(rb) or not all(_same(x, y) for x, y in zip(ra, rb)):
            problems.append(f"row {i}: spark {ra} vs duckdb {rb}")
            if len(problems) > 5:
                break
    return problems
