"""Repair of conversations whose turns are missing, repeated, empty or mislabelled.

A sound conversation has an optional system turn and then user and assistant
turns in pairs.  The cheapest edits that make a conversation sound are a
shortest path through a lattice of (turns read, role written last); two heaps
search it from both ends until they meet.

Turns are numbered over the whole table and handled in blocks of bounded size.
A conversation that crosses a border between blocks is solved in parts, for
every role the part may begin and end with; a last step joins the parts.  So
a conversation of any length is shared among tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tables import by_group, stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# What has been written: nothing, a system turn, a user turn, an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
AFTER_KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER,
              (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# A new or relabelled turn is the assistant's after a user turn, else the user's.
AFTER_NEW = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# What ends a conversation soundly from each state.
ENDINGS = ((EMPTY, 0, ""), (SYSTEM, 2 * INSERT, "II"), (USER, INSERT, "I"), (ASSISTANT, 0, ""))

BLOCK_BITS = 10
BLANK, DUPLICATE, CUT, SOUND = "bdt."


def _forward(turns: str, marks: str, i: int, state: int) -> Iterator[tuple[int, int, int, str]]:
    """Edits at turn ``i``: cost, turns read, state and letter."""
    yield INSERT, i, AFTER_NEW[state], "I"
    yield DELETE, i + 1, state, "D"
    if marks[i] in (CUT, SOUND):
        extra = TRUNCATED if marks[i] == CUT else 0
        yield REROLE + extra, i + 1, AFTER_NEW[state], "R"
        if (state, turns[i]) in AFTER_KEPT:
            yield extra, i + 1, AFTER_KEPT[state, turns[i]], "K"


@lru_cache(1 << 15)
def cheapest_edits(turns: str, marks: str, start: int = EMPTY,
                   ends: tuple[tuple[int, int, str], ...] = ENDINGS) -> tuple[int, int, str] | None:
    """Cost, last state and letters (Keep, Rerole, Delete, Insert) of the cheapest edits.

    ``turns`` holds the first letter of each role and ``marks`` the fault of
    each turn.  ``ends`` lists the states the last turn may leave, with what
    follows.  Of equally cheap edits, those whose letters come first in the
    alphabet are taken; None if no edits lead to ``ends``.

    Both searches leave equal costs in order of the turns read, so the letters
    of a settled node are final.  They go on until no path as cheap as the
    best can be missing, and every node that both have reached is compared.
    """
    n = len(turns)
    heaps = [[(0, 0, "", start)], [(cost, -n, letters, state) for state, cost, letters in ends]]
    heaps[1].sort()
    reached = [{(0, start): (0, "")}, {(n, state): (cost, letters) for state, cost, letters in ends}]
    settled = [set(), set()]
    best = min((cost for state, cost, _ in ends if not n and state == start), default=float("inf"))
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, place, letters, state = heappop(heaps[side])
        i = abs(place)
        if (i, state) in settled[side]:
            continue
        settled[side].add((i, state))
        if side == 0:
            steps = _forward(turns, marks, i, state) if i < n else ()
        else:
            # The edits that lead here, from this turn (insertions) or the one before.
            steps = ((extra, j, before, letter)
                     for j in (i, i - 1) if 0 <= j < n for before in STATES
                     for extra, to, after, letter in _forward(turns, marks, j, before)
                     if (to, after) == (i, state))
        for extra, j, other, letter in steps:
            label = (cost + extra, letters + letter if side == 0 else letter + letters)
            known = reached[side].get((j, other))
            if known is None or label < known:
                reached[side][j, other] = label
                heappush(heaps[side], (label[0], j if side == 0 else -j, label[1], other))
                if (j, other) in reached[1 - side]:
                    best = min(best, label[0] + reached[1 - side][j, other][0])
    met = [(a[1] + b[1]) for node, a in reached[0].items()
           if (b := reached[1].get(node)) and a[0] + b[0] == best]
    if not met:
        return None
    letters = min(met)
    return int(best), written(turns, letters, start)[-1][1] if letters else start, letters


def written(turns: str, letters: str, state: int = EMPTY) -> list[tuple[int, int]]:
    """For every letter: the turns read before it and the state after it."""
    i, out = 0, []
    for letter in letters:
        before = i
        if letter == "K":
            state = AFTER_KEPT[state, turns[i]]
        elif letter != "D":
            state = AFTER_NEW[state]
        i += letter != "I"
        out.append((before, state))
    return out


def _illegal(turns: str) -> int:
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(turns, turns[1:])))


def _runs(table: pa.Table) -> pa.Table:
    """One row per conversation and block, with all its cheapest edits.

    A run inside its block is a whole conversation.  One at the edge may go on
    in the next block and keeps an option for every pair of states.
    """
    rows, table = [], table.sort_by("at")
    columns = [table[c].to_pylist() for c in ("conv_id", "block", "at", "turn", "initial", "mark")]
    runs = [list(run) for _, run in groupby(zip(*columns), key=lambda r: r[:2])]
    for number, run in enumerate(runs):
        conv, block, at, turn, initials, marks = zip(*run)
        initials, marks = "".join(initials), "".join(marks)
        edge = (number == 0 or runs[number - 1][0][1] != block[0]
                or number == len(runs) - 1 or runs[number + 1][0][1] != block[0])
        if edge:
            found = [(start, cheapest_edits(initials, marks, start, ((end, 0, ""),)))
                     for start in STATES for end in STATES]
        else:
            found = [(EMPTY, cheapest_edits(initials, marks))]
        options = sorted((f[2], start, f[1], f[0]) for start, f in found if f)
        named = [t for t in turn if t is not None]
        rows.append({
            "conv_id": conv[0], "first_at": at[0], "edge": edge, "initials": initials,
            "blank": marks.count(BLANK), "duplicate": marks.count(DUPLICATE), "truncated": marks.count(CUT),
            "illegal": _illegal(initials), "low": min(named, default=None), "high": max(named, default=None),
            "turns": len(set(named)),
            "options": [{"start": s, "end": e, "cost": c, "letters": letters} for letters, s, e, c in options]})
    return pa.Table.from_pylist(rows, RUN_ARROW)


RUN_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("first_at", pa.int64()), ("edge", pa.bool_()), ("initials", pa.string()),
    ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
    ("low", pa.int64()), ("high", pa.int64()), ("turns", pa.int64()),
    ("options", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()),
                                    ("letters", pa.string())])))])
RUNS = """conv_id long, first_at long, edge boolean, initials string, blank long, duplicate long, truncated long,
    illegal long, low long, high long, turns long,
    options array<struct<start: int, end: int, cost: long, letters: string>>"""


def join_parts(parts: list[list[tuple[int, int, int]]]) -> list[int]:
    """Which option each part of a conversation takes.

    An option is (start, end, cost); a part lists its options in the order of
    their letters.  No option's letters begin another's from the same start,
    so the first part that differs decides between equal costs.
    """
    value = {state: cost for state, cost, _ in ENDINGS}
    chosen = []
    for part in reversed(parts):
        best: dict[int, tuple[int, int]] = {}
        for number, (start, end, cost) in enumerate(part):
            if end in value:
                best[start] = min(best.get(start, (cost + value[end], number)), (cost + value[end], number))
        value = {start: cost for start, (cost, _) in best.items()}
        chosen.append({start: number for start, (_, number) in best.items()})
    state, taken = EMPTY, []
    for part, choice in zip(parts, reversed(chosen)):
        taken.append(choice[state])
        state = part[choice[state]][1]
    return taken


def _join_edges(edges: DataFrame) -> DataFrame:
    """(first_at, option, final, meets_illegal, same_turn) for the parts of conversations at block edges."""

    def rows(batches):
        for batch in batches:
            yield from batch.to_pylist()

    def run(batches):
        for _, parts in groupby(rows(batches), key=lambda r: r["conv_id"]):
            parts = list(parts)
            taken = join_parts([[(o["start"], o["end"], o["cost"]) for o in p["options"]] for p in parts])
            before = [None, *parts[:-1]]
            yield pa.RecordBatch.from_pylist([{
                "first_at": p["first_at"], "option": option, "final": p is parts[-1],
                "meets_illegal": int(b is not None and _illegal(b["last"] + p["first"]) > 0),
                "same_turn": int(b is not None and b["high"] is not None and b["high"] == p["low"]),
            } for b, p, option in zip(before, parts, taken)], schema=schema)

    schema = pa.schema([("first_at", pa.int64()), ("option", pa.int32()), ("final", pa.bool_()),
                        ("meets_illegal", pa.int64()), ("same_turn", pa.int64())])
    # Letters stay behind: a part of a thousand turns is a few numbers here.
    small = edges.select(
        "conv_id", "first_at", "low", "high", F.expr("left(initials, 1)").alias("first"),
        F.expr("right(initials, 1)").alias("last"),
        F.expr("transform(options, o -> struct(o.start, o.end, o.cost))").alias("options"))
    return small.repartition("conv_id").sortWithinPartitions("conv_id", "first_at").mapInArrow(
        run, "first_at long, option int, final boolean, meets_illegal long, same_turn long")


class RepairedConversations:
    """The edits of every conversation, its repaired turns, and a summary."""

    def __init__(self, turns: DataFrame, runs: DataFrame):
        self._turns, self._runs = turns, runs

    def edits(self) -> DataFrame:
        """One row per edit, in order of (conv_id, at, part): edit (K, R, D or I), role and text.

        A deleted turn has the role and text it had; an inserted one has no text.
        """

        def run(batches):
            for batch in batches:
                found = []
                for r in batch.to_pylist():
                    places = written(r["initials"], r["letters"], r["start"])
                    last, part = -1, 0
                    for letter, (i, state) in zip(r["letters"], places):
                        # What follows the last turn is placed behind it.
                        i = min(i, len(r["initials"]) - 1)
                        part = part + 1 if i == last else 0
                        last = i
                        found.append({"conv_id": r["conv_id"], "at": r["first_at"] + i, "part": part,
                                      "edit": letter, "new_role": ROLES.get(state) if letter in "RI" else None})
                yield pa.RecordBatch.from_pylist(found, schema=schema)

        schema = pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), ("part", pa.int32()),
                            ("edit", pa.string()), ("new_role", pa.string())])
        steps = self._runs.select("conv_id", "first_at", "initials", "start", "letters").mapInArrow(
            run, "conv_id long, at long, part int, edit string, new_role string")
        return steps.join(self._turns.select("at", "role", "text"), "at").select(
            "conv_id", "at", "part", "edit", F.coalesce("new_role", "role").alias("role"),
            F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))

    def turns(self) -> DataFrame:
        """The repaired conversations: (conv_id, at, part, role, text), to be read in that order."""
        return self.edits().where("edit <> 'D'").drop("edit")

    def summary(self) -> DataFrame:
        """Per conversation: faults found, cost, the letters of all edits (audit) and a digest.

        ``repaired_sha256`` covers the repaired turns as ``role:text`` lines.
        Turns are streamed through it in order, so none but the current one is
        held; such a digest can't be split among tasks.
        """
        faults = self._runs.groupBy("conv_id").agg(
            (F.coalesce(F.max("high") - F.min("low") + 1, F.lit(0)) - F.sum("turns") + F.sum("same_turn"))
            .alias("gaps"),
            *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")))

        def run(batches):
            conv, digest, letters, empty = None, None, [], True
            for batch in batches:
                done = []
                for r in batch.to_pylist():
                    if digest is None or r["conv_id"] != conv:
                        if digest is not None:
                            done.append((conv, "".join(letters), digest.hexdigest()))
                        conv, digest, letters, empty = r["conv_id"], hashlib.sha256(), [], True
                    letters.append(r["edit"])
                    if r["edit"] != "D":
                        digest.update(f"{'' if empty else chr(10)}{r['role']}:{r['text']}".encode())
                        empty = False
                yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], schema=schema)
            if digest is not None:
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(names, (conv, "".join(letters), digest.hexdigest())))], schema=schema)

        names = ["conv_id", "audit", "repaired_sha256"]
        schema = pa.schema([("conv_id", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        digests = (self.edits().repartition("conv_id").sortWithinPartitions("conv_id", "at", "part")
                   .mapInArrow(run, "conv_id long, audit string, repaired_sha256 string"))
        return faults.join(digests, faults["conv_id"].eqNullSafe(digests["conv_id"])).drop(digests["conv_id"])


def repair(conversations: DataFrame) -> RepairedConversations:
    """Find the cheapest edits that make every conversation sound.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored.  Turns are taken by turn (NULLs first), then role and text.  Each
    has at most one fault: blank (no text), duplicate (role and text seen
    earlier) or truncated (no ``.``, ``!`` or ``?`` at the end).  Blank and
    duplicate turns are deleted; keeping a truncated one costs extra.  A NULL
    role or text counts as one blank; a NULL conv_id is a conversation of its
    own; roles are told apart by their first letter.  An empty table gives
    empty results.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    # Numbers rise with the order and are consecutive within a partition.
    turns = stored(rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(100)))
                   .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "turns")
    initial = F.left("role", F.lit(1))
    marked = turns.select(
        "conv_id", "turn", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT).otherwise(SOUND).alias("mark"))
    first = (turns.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at"))
             .select("at", F.lit(True).alias("first")))
    marked = marked.join(first, "at", "left").withColumn(
        "mark", F.when(F.col("first").isNull() & (F.col("mark") != BLANK), DUPLICATE).otherwise(F.col("mark")))
    runs = stored(by_group(marked.drop("first").withColumn("block", F.shiftright("at", BLOCK_BITS)),
                           "block", _runs, RUNS), "conversation-runs")
    joined = runs.join(_join_edges(runs.where("edge")), "first_at", "left")
    option = F.expr("options[coalesce(option, 0)]")
    letters = F.when(F.col("final"), F.expr("elt(taken.end + 1, '', 'II', 'I', '')")).otherwise("")
    ending = F.when(F.col("final"), F.expr(f"elt(taken.end + 1, {', '.join(str(c) for _, c, _ in ENDINGS)})")
                    .cast("long")).otherwise(0)
    return RepairedConversations(turns, stored(joined.withColumn("taken", option).select(
        "conv_id", "first_at", "initials", "blank", "duplicate", "truncated", "low", "high", "turns",
        (F.col("illegal") + F.coalesce("meets_illegal", F.lit(0))).alias("illegal"),
        F.coalesce("same_turn", F.lit(0)).alias("same_turn"), F.col("taken.start").alias("start"),
        (F.col("taken.cost") + ending).alias("cost"),
        F.concat("taken.letters", letters).alias("letters")), "conversation-edits"))
