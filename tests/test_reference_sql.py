"""Every report with reference SQL agrees with DuckDB running that SQL over
the same Parquet files, on regular tables and on the odd ones (NULLs,
repeated rows and keys, scrambled arrival order)."""

from __future__ import annotations

import re

import pytest

from stockpulse import reports
from stockpulse.plans.reference_sql import available, reference_sql
from tests.oracle import compare, duck

NAMES = available()


def _is_ordered(sql: str) -> bool:
    return re.search(r"\nORDER BY [^\n]*(\nLIMIT \d+)?\s*$", sql) is not None


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": duck(sf001), "odd": duck(odd)}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, cons, sf001, odd, name, dataset):
    folder = {"sf0.01": sf001, "odd": odd}[dataset]
    sql = reference_sql(name, reports.REPORT_AS_OF)
    df = getattr(reports, name)(spark, folder)
    problems = compare(df.collect(), df.columns, cons[dataset].execute(sql), _is_ordered(sql))
    assert not problems, "\n".join(problems)


def test_every_reference_sql_has_a_report():
    missing = [n for n in NAMES if not hasattr(reports, n)]
    assert not missing
