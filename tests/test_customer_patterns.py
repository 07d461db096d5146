"""Similar names and purchase sequences against plain loops over all pairs and all chains."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from stockpulse.plans import sequences
from stockpulse.plans.customers import normalize_name
from stockpulse.plans.sequences import purchase_sequences
from stockpulse.plans.similar_names import similar_customer_names
from tests.tables import make_tables


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("long_name", [0, 9, 60])
def test_similar_names_equal_all_pairs(spark, long_name):
    """Made-up firms with planted typing errors; matched on pieces, on remainders, and on both."""
    rng = random.Random(4)
    names = [None, "", "  ", "ab", "abc", "abcd", "abce", "Äcme GmbH", "äcme gmbh", "acme gmbh", "x" * 70, "x" * 68]
    for _ in range(25):
        name = "".join(rng.choice("abc \U0001f642") for _ in range(rng.randrange(4, 14)))
        names += [name, name.upper()]
        for _ in range(3):
            at = rng.randrange(len(name))
            name = name[:at] + rng.choice(["", "b", "zz"]) + name[at + rng.randrange(2):]
            names.append(name)
    count = defaultdict(int)
    for name in map(normalize_name, names):
        count[name] += name is not None
    want = set()
    for a, b in combinations(sorted(n for n in count if n), 2):
        edits = distance(a, b) if abs(len(a) - len(b)) <= 2 else 3
        if edits <= 2 and 5 * edits <= max(len(a), len(b)):
            want.add((a, b, edits, count[a], count[b]))
    t = make_tables(spark, party=[{"customer_id": i, "customer_name": n} for i, n in enumerate(names)])
    found = [tuple(r) for r in similar_customer_names(t, long_name=max(long_name, 2)).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert len(want) > 20


def test_remainders_of_names_are_not_broadcast(spark):
    """A few customers leave hundreds of times as many remainders, which the planner doesn't foresee."""
    t = make_tables(spark, party=[{"customer_id": i, "customer_name": f"made-up firm {i}"} for i in range(9)])
    plan = similar_customer_names(t)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [rest#" in plan and "BroadcastHashJoin [rest#" not in plan


def test_purchase_sequences_equal_all_chains(spark):
    rng = random.Random(6)
    invoices, lines, bought = [], [], defaultdict(lambda: defaultdict(set))
    for n in range(160):
        customer, day = rng.choice([None, *range(12)]), rng.randrange(12)
        status, when = rng.choice([2, 5, 5, 3]), dt.datetime(2024, 1, 1 + day, rng.randrange(24))
        invoices.append({"invoice_id": n, "customer_id": customer, "status": status, "is_credit": False,
                         "total_amount": 1, "create_date": when if n % 20 else None})
        for item in rng.choices([None, 1, 2, 3, 4, 5], k=3):
            lines.append({"invoice_line_id": len(lines), "invoice_id": n, "item_id": item, "quantity": 1, "unit_price": 1})
            if None not in (customer, item) and status != 3 and n % 20:
                bought[customer][item].add(day)

    def follows(customer, chain):
        day = -1
        for item in chain:
            day = min((d for d in bought[customer][item] if d > day), default=None)
            if day is None:
                return False
        return True

    want, chains, before = {}, [(i,) for i in range(1, 6)], {}
    while chains:
        count = {c: sum(follows(p, c) for p in list(bought)) for c in chains}
        want |= {c: (n, n / before[c[:-1]]) for c, n in count.items() if len(c) > 1 and n >= 6}
        before = count
        chains = [(*c, i) for c, n in count.items() if n >= 6 for i in range(1, 6) if i not in c]
    found = purchase_sequences(make_tables(spark, invoice=invoices, invoice_line=lines), min_customers=6).collect()
    assert {tuple(r.chain): (r.customer_count, pytest.approx(r.follow_rate)) for r in found} == want
    assert len(found) == len(want) and max(map(len, want)) >= 3


def test_a_customer_who_buys_everything_makes_few_rows(spark, monkeypatch):
    """Customer 0 follows all 780 pairs of 40 items; others follow only one of them."""
    bought = [(0, item, item) for item in range(40)]
    bought += [(100 * (item + 1) + n, item, item) for item in range(40) for n in range(3)]
    bought += [(100 + n, 1, 1) for n in range(3)]
    invoices = [{"invoice_id": i, "customer_id": c, "status": 2, "is_credit": False, "total_amount": 1,
                 "create_date": dt.datetime(2024, 1, 1) + dt.timedelta(day)} for i, (c, _, day) in enumerate(bought)]
    lines = [{"invoice_line_id": i, "invoice_id": i, "item_id": item, "quantity": 1, "unit_price": 1}
             for i, (_, item, _) in enumerate(bought)]
    made, longer = [], sequences._longer

    def counted(*args):
        made.append(longer(*args).count())
        return longer(*args)

    monkeypatch.setattr(sequences, "_longer", counted)
    found = purchase_sequences(make_tables(spark, invoice=invoices, invoice_line=lines), min_customers=4).collect()
    assert [(r.chain, r.customer_count, r.follow_rate) for r in found] == [([0, 1], 4, 1.0)]
    assert sum(made) < 20


def test_no_purchases_have_no_sequences(spark):
    assert purchase_sequences(make_tables(spark)).count() == 0
