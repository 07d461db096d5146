"""Conversation repair against plain dynamic programming, whole and in parts."""

from __future__ import annotations

import random

import pytest

from stockpulse.llm import conversations as c

COLUMNS = "conv_id long, turn long, role string, text string, at long, edit string"


def plain_repair(turns: str, marks: str) -> tuple[int, str]:
    """Cheapest cost and least letters, all states carried from turn to turn."""
    kept = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    def new(state):
        return "a" if state == "u" else "u"

    def take(states, state, label):
        states[state] = min(states.get(state, label), label)

    def with_insertions(states):
        for _ in range(3):
            for state, (cost, letters) in list(states.items()):
                take(states, new(state), (cost + 3, letters + "I"))
        return states

    states = with_insertions({"": (0, "")})
    for turn, mark in zip(turns, marks):
        after = {}
        for state, (cost, letters) in states.items():
            take(after, state, (cost + 4, letters + "D"))
            if mark in "t.":
                extra = 3 * (mark == "t")
                take(after, new(state), (cost + 3 + extra, letters + "R"))
                if (state, turn) in kept:
                    take(after, kept[state, turn], (cost + extra, letters + "K"))
        states = with_insertions(after)
    return min(states[s] for s in ("", "a") if s in states)


def cases(n: int):
    rng = random.Random(7)
    for i in range(n):
        size = rng.randrange(9)
        yield ("".join(rng.choices("suax" if i % 3 else "ua", k=size)),
               "".join(rng.choices("bdt...." if i % 2 else ".t", k=size)), rng)


def test_search_from_both_ends_finds_the_cheapest_edits():
    for turns, marks, _ in cases(3000):
        cost, _, letters = c.cheapest_edits(turns, marks)
        assert (cost, letters) == plain_repair(turns, marks)


def test_parts_join_to_the_same_edits():
    for turns, marks, rng in cases(1500):
        if len(turns) < 3:
            continue
        cuts = [0, *sorted(rng.sample(range(1, len(turns)), 2)), len(turns)]
        options = []
        for i, j in zip(cuts, cuts[1:]):
            found = [(s, c.cheapest_edits(turns[i:j], marks[i:j], s, ((e, 0, ""),)))
                     for s in c.STATES for e in c.STATES]
            options.append(sorted((f[2], s, f[1], f[0]) for s, f in found if f))
        taken = c.join_parts([[o[1:] for o in part] for part in options])
        chosen = [part[i] for part, i in zip(options, taken)]
        _, cost, letters = c.ENDINGS[chosen[-1][2]]
        assert (sum(o[3] for o in chosen) + cost, "".join(o[0] for o in chosen) + letters) == plain_repair(
            turns, marks)


@pytest.fixture(scope="module")
def talk(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
            (2, 0, "user", "One."), (2, 1, "user", "Two!"), (2, 4, "assistant", "cut off"),
            (3, None, "assistant", None), (None, 5, None, "No name."), (None, 5, None, "No name."),
            (4, 0, "user", "Say it."), (4, 1, "assistant", "It."), (4, 2, "user", "Say it."), (4, 3, "user", " \t")]
    rows += [(9, i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"Turn {i}.") for i in range(2600)]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS)


def test_faults_and_edits_of_every_conversation(talk):
    found = {r.conv_id: r for r in c.repair(talk).summary().collect()}
    facts = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in found.items()}
    assert facts[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert facts[2] == (2, 0, 0, 1, 1, 6, "KIKK")
    assert facts[3] == (0, 1, 0, 0, 0, 4, "D")
    assert facts[4] == (0, 1, 1, 0, 1, 8, "KKDD")
    assert facts[None] == (0, 0, 1, 0, 1, 8, "DD")
    assert facts[9] == (0, 0, 0, 0, 0, 0, "K" * 2600)


def test_repaired_turns_are_in_order_and_sound(talk, spark):
    rows = c.repair(talk).turns().orderBy("conv_id", "at", "part").collect()
    by_conv: dict[int, list] = {}
    for r in rows:
        by_conv.setdefault(r.conv_id, []).append((r.role, r.text))
    assert by_conv[2] == [("user", "One."), ("assistant", ""), ("user", "Two!"), ("assistant", "cut off")]
    assert [t for _, t in by_conv[9]] == [f"Turn {i}." for i in range(2600)]
    empty = c.repair(spark.createDataFrame([], COLUMNS))
    assert empty.turns().count() == 0 and empty.summary().count() == 0
