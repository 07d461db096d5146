"""Operators and the division rules against brute-force versions on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.operators.dedup import latest_versions
from stockpulse.operators.ranking import global_rank
from stockpulse.plans.inventory import class_divisions
from tests.tables import make_tables

RANK_SCHEMA = T.StructType([T.StructField("key", T.LongType()),
                            T.StructField("value", T.LongType())])


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=400), st.integers(1, 9))
def test_global_rank_matches_sorted_running_sum(spark, values, parts):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, RANK_SCHEMA).repartition(parts)
    out = global_rank(df, [F.col("value").desc(), F.col("key").asc()], "value", "rank", "run",
                      "total")
    got = sorted((r.rank, r.key, r.run, r.total) for r in out.collect())
    ordered = sorted(rows, key=lambda kv: (-kv[1], kv[0]))
    want, running = [], 0
    for rank, (k, v) in enumerate(ordered, start=1):
        running += v
        want.append((rank, k, running, sum(values)))
    assert got == want


WO_SCHEMA = T.StructType([
    T.StructField("work_order_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("status", T.IntegerType()), T.StructField("modified_at", T.TimestampNTZType()),
])

version = st.tuples(st.integers(1, 20), st.integers(1, 5), st.one_of(st.none(), st.integers(1, 4)),
                    st.integers(0, 50))


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(version, min_size=1, max_size=200))
def test_latest_versions_keep_the_newest_row(spark, versions):
    base = dt.datetime(2024, 1, 1)
    # One row per (order, time): rows equal in both are copies by definition.
    seen = {}
    for wo, item, status, minute in versions:
        seen.setdefault((wo, minute), (wo, item, status, base + dt.timedelta(minutes=minute)))
    rows = list(seen.values())
    doubled = rows + rows[: len(rows) // 3]
    df = spark.createDataFrame(doubled, WO_SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in latest_versions(df).collect())
    newest = {}
    for r in rows:
        if r[0] not in newest or r[3] > newest[r[0]][3]:
            newest[r[0]] = r
    assert got == sorted(newest.values())


def _division_rules(code, name):
    """The division rules written out in plain Python."""
    mapped = {"TS": "TS", "TSFG": "TS", "BH": "BH", "BHFG": "BH", "CH": "CH", "CHFG": "CH",
              "KB": "KB", "RE": "RE", "NB": "NB", "NBFG": "NB", "FB": "FB",
              "MOS": "Other", "UN": "Other"}
    labels = {"TS": "Temperature Sensors", "BH": "Band Heaters", "CH": "Cartridge Heaters",
              "KB": "Knuckle Band", "RE": "Resale", "NB": "Nozzle Band", "FB": "SOTAMB",
              "Other": "Other"}
    reportable = code is not None and not code.upper().startswith(("C-", "X-"))
    division = mapped.get(code, "Other") if code is not None else "Other"
    exact_excluded = code is not None and code.startswith(("C-", "X-"))
    label = name if exact_excluded else labels[division]
    return reportable, division, label


class_code = st.one_of(
    st.none(),
    st.sampled_from(["TS", "TSFG", "BH", "MOS", "UN", "FB", "FBFG", "ts", "TS ", "", "c-x",
                     "C-SCRAP", "X-OBS", "x-Test", "CX", "C", "X-"]),
    st.text(alphabet="CXTSBH-x c", max_size=5),
)


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(class_code, min_size=1, max_size=60))
def test_division_rules_match_plain_python(spark, codes):
    classes = [{"class_id": i, "class_code": c, "class_name": f"name {i}"}
               for i, c in enumerate(codes)]
    got = {r.class_id: (r.reportable, r.division_name, r.division_label)
           for r in class_divisions(make_tables(spark, item_class=classes)).collect()}
    assert got == {i: _division_rules(c, f"name {i}") for i, c in enumerate(codes)}
