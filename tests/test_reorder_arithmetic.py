"""Reorder-point arithmetic against exact rational arithmetic in Python."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from stockpulse.plans.planning import with_reorder_point


def _round_half_away(x: Fraction) -> int:
    """Round to the nearest integer, halves away from zero."""
    n = abs(x)
    r = int(n)
    if n - r >= Fraction(1, 2):
        r += 1
    return r if x >= 0 else -r


def _expected(units, lead_time, current):
    u = Fraction(units) if units is not None else Fraction(0)
    lt = lead_time if lead_time is not None else 14
    cur = Fraction(current) if current is not None else Fraction(0)
    target = u * lt * Fraction(3, 2) / 90
    safety = u * lt * Fraction(1, 2) / 90
    if cur == 0 and u > 0:
        status = "NOT_SET"
    elif target > cur * Fraction(6, 5):
        status = "TOO_LOW"
    elif target < cur * Fraction(4, 5):
        status = "TOO_HIGH"
    else:
        status = "OK"
    return (_round_half_away(target), _round_half_away(safety),
            _round_half_away(target - cur), status)


quantity = st.one_of(
    st.none(),
    st.integers(0, 5000).map(Decimal),
    st.decimals(min_value=0, max_value=5000, places=4, allow_nan=False, allow_infinity=False),
    # Multiples of 30 make the target land exactly on halves and band edges.
    st.integers(0, 200).map(lambda k: Decimal(30 * k)),
)
lead = st.one_of(st.none(), st.integers(0, 120))
current = st.one_of(st.none(), st.integers(-10, 400).map(Decimal),
                    st.decimals(min_value=-10, max_value=400, places=4, allow_nan=False,
                                allow_infinity=False))

SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("units_consumed", T.DecimalType(38, 4)),
    T.StructField("lead_time", T.IntegerType()), T.StructField("reorder_point", T.DecimalType(18, 4)),
])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                 HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(quantity, lead, current), min_size=1, max_size=300))
def test_reorder_points_match_exact_arithmetic(spark, rows):
    data = [(i, u, lt, c) for i, (u, lt, c) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    stock = df.select("item_id", "lead_time", "reorder_point")
    used = df.select("item_id", "units_consumed")
    got = {r.item_id: (r.recommended_rop, r.recommended_safety_stock, r.rop_gap, r.rop_status)
           for r in with_reorder_point(stock, used).collect()}
    for i, u, lt, c in data:
        assert got[i] == _expected(u, lt, c), (u, lt, c)
