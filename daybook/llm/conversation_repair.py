"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  The cheapest edits that make it so are found by
the Viterbi algorithm over what the last kept turn was.  The edits considered so
far form a tree of back pointers.  Branches that no state needs any more are
cut by reference counts, and as soon as all states share an ancestor, the edits
up to it are final and leave the tree.  So a conversation streams through its
task with few turns in memory, however long it is.  Equally cheap edits are
compared over all that is still undecided.

The turns of one conversation go through one task in their order, as every edit
depends on all turns before it.  Only a few turns of it are held at a time.
"""

from __future__ import annotations

import hashlib
from collections import deque
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.llm.shared import map_texts

KEEP, RENAME, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, RENAME: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
# What may follow the last kept turn; "" is the start.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
SETTLE_EVERY = 32
WHITE_SPACE = " \t\n\v\f\r"
ROWS_AT_ONCE = 1000

EDITS = ("conv_id {}, edit string, turn long, old_role string, role string, text string, fault string, "
         "cost long")


def next_role(last: str) -> str:
    """The role a renamed or inserted turn gets."""
    return "a" if last == "u" else "u"


class Edit:
    """A node of the tree: an edit, the one before it, and how many nodes or states need it."""

    __slots__ = ("kind", "before", "needed", "depth")

    def __init__(self, kind: str, before: Edit | None):
        self.kind, self.before, self.needed = kind, before, 0
        self.depth = before.depth + 1 if before else 0
        if before:
            before.needed += 1


def release(edit: Edit | None) -> None:
    """One state less needs this edit; cut the branch if nothing does."""
    while edit:
        edit.needed -= 1
        if edit.needed:
            return
        edit = edit.before


def precedes(a: Edit, a_kind: str, b: Edit, b_kind: str) -> bool:
    """Whether the edits up to ``a`` and one of ``a_kind`` come before the others in ASCII order.

    Neither can be the start of the other: they treat the same turns at the same cost.
    """
    while a.depth > b.depth:
        a_kind, a = a.kind, a.before
    while b.depth > a.depth:
        b_kind, b = b.kind, b.before
    first = a_kind < b_kind
    while a is not b:
        if a.kind != b.kind:
            first = a.kind < b.kind
        a, b = a.before, b.before
    return first


@lru_cache(maxsize=256)
def moves(initial: str, fault: str | None) -> dict:
    """For each state after a turn, the ways there: state before, edit and price."""
    ways = {state: [(state, DELETE, COSTS[DELETE])] for state in FOLLOWING}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, following in FOLLOWING.items():
            if initial and initial in following:
                ways[initial].append((state, KEEP, COSTS[KEEP] + extra))
            ways[next_role(state)].append((state, RENAME, COSTS[RENAME] + extra))
    return ways


# Turns inserted after another: a user's behind anything else, then an assistant's.
INSERTIONS = {"u": [(state, INSERT, COSTS[INSERT]) for state in ("", "s", "a")],
              "a": [("u", INSERT, COSTS[INSERT])]}


class Repair:
    """The cheapest edits of one conversation, given out as soon as they are final."""

    def __init__(self):
        self.root = Edit("", None)
        self.root.needed = 1
        self.states = {"": (0, self.root)}
        self._insert(self.states)

    @staticmethod
    def _best(states: dict, ways: list) -> tuple | None:
        """The cheapest of some ways, as (cost, edit, state before); the first in order if several are."""
        best = None
        for state, kind, price in ways:
            if state in states:
                cost, before = states[state]
                cost += price
                if best is None or cost < best[0] or cost == best[0] and precedes(before, kind, best[2], best[1]):
                    best = cost, kind, before
        return best

    def _insert(self, states: dict) -> None:
        for state, ways in INSERTIONS.items():
            best, known = self._best(states, ways), states.get(state)
            if best and (not known or best[0] < known[0] or best[0] == known[0]
                         and precedes(best[2], best[1], known[1].before, known[1].kind)):
                states[state] = best[0], Edit(best[1], best[2])
                states[state][1].needed = 1
                if known:
                    release(known[1])

    def add(self, initial: str, fault: str | None) -> None:
        """Take the next turn into account."""
        states = {}
        for state, ways in moves(initial, fault).items():
            best = self._best(self.states, ways)
            if best:
                states[state] = best[0], Edit(best[1], best[2])
                states[state][1].needed = 1
        for _, edit in self.states.values():
            release(edit)
        self._insert(states)
        self.states = states

    def settled(self) -> str:
        """Final edits that were not given out yet: those up to the last common ancestor."""
        edits = [edit for _, edit in self.states.values()]
        while len(set(map(id, edits))) > 1:
            deepest = max(e.depth for e in edits)
            edits = [e.before if e.depth == deepest else e for e in edits]
        common, kinds = edits[0], []
        edit = common
        while edit is not self.root:
            kinds.append(edit.kind)
            edit = edit.before
        self.root, common.before = common, None
        return "".join(reversed(kinds))

    def finish(self) -> str:
        """The remaining edits, once all turns are known."""
        best = None
        for state in ("", "a"):
            if state in self.states:
                cost, edit = self.states[state]
                if best is None or cost < best[0] or cost == best[0] and precedes(edit, "", best[1], ""):
                    best = cost, edit
        self.states = {"": best}
        return self.settled()


def fault_of(text: str, seen: bool) -> str | None:
    end = text.rstrip(WHITE_SPACE)[-1:]
    if not end:
        return BLANK
    if seen:
        return DUPLICATE
    return None if end in ".!?" else TRUNCATED


def _edits(turns):
    """The edits of one conversation's turns, as rows without the conversation's id."""
    repair, waiting, last = Repair(), deque(), ""

    def rows(kinds: str):
        nonlocal last
        for kind in kinds:
            if kind == INSERT:
                last = next_role(last)
                yield kind, None, None, ROLES[last], "", None, COSTS[INSERT]
                continue
            turn, role, text, fault = waiting.popleft()
            if kind == DELETE:
                yield kind, turn, role, None, text, fault, COSTS[DELETE]
                continue
            last = role[:1] if kind == KEEP else next_role(last)
            yield (kind, turn, role, role if kind == KEEP else ROLES[last], text, fault,
                   COSTS[kind] + (TRUNCATED_COST if fault == TRUNCATED else 0))

    for count, (turn, role, text, seen) in enumerate(turns, 1):
        fault = fault_of(text, seen)
        waiting.append((turn, role, text, fault))
        repair.add(role[:1], fault)
        if count % SETTLE_EVERY == 0:
            yield from rows(repair.settled())
    yield from rows(repair.finish())


def _each_conversation(function, schema: str, spark):
    """A function for ``mapInArrow``: apply ``function`` to the rows of one conversation after another.

    The rows come ordered by conversation, which is their first column, and are
    never gathered.
    """
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)

    def batch(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def run(batches):
        rows = (row for part in batches for row in zip(*(c.to_pylist() for c in part.columns)))
        out = []
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            for row in function(row[1:] for row in turns):
                out.append((conv_id, *row))
                if len(out) == ROWS_AT_ONCE:
                    yield batch(out)
                    out = []
        if out:
            yield batch(out)
    return run


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound, in order.

    ``turns`` has conv_id, turn, role and text.  Returns one row per edit
    (conv_id, edit, turn, old_role, role, text, fault, cost); a conversation's
    edits lie together in one partition.  ``role`` is the one after the edit, null
    for a deleted turn.  Edits: K keeps a turn, R makes it the user's or the
    assistant's, D deletes it and I inserts an empty one.  Of equally cheap edits,
    those whose letters come first in ASCII order are taken.

    Faults, of which a turn's first counts: ``blank`` (nothing but white space),
    ``duplicate`` (an earlier turn has the same role and text), ``truncated``
    (does not end in ``.``, ``!`` or ``?``).  The first two force a deletion.

    Turns are taken by number, those without one first, and equal numbers by role
    and text.  A null role or text counts as one space, and rows without conv_id
    as one conversation.  An empty table gives no edits.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
    # One shuffle serves both: the window's rows share a conversation as well.
    seen = rows.repartition("conv_id").withColumn("seen", F.expr(
        "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1"))
    ordered = seen.select("conv_id", "turn", "role", "text", "seen").sortWithinPartitions(
        "conv_id", "turn", "role", "text", "seen")
    schema = EDITS.format(turns.schema["conv_id"].dataType.simpleString())
    return map_texts(ordered, _each_conversation(_edits, schema, turns.sparkSession), schema)


REPORT = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")
LEGAL = {"su", "ua", "au"}


def _summary(edits):
    numbers, previous, lowest = 0, None, None
    faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
    illegal, cost, before, audit, digest, lines = 0, 0, None, [], hashlib.sha256(), 0
    for kind, turn, old_role, role, text, fault, price in edits:
        audit.append(kind)
        cost += price
        if role is not None:
            digest.update((("\n" if lines else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            lines += 1
        if kind == INSERT:
            continue
        if fault:
            faults[fault] += 1
        if before is not None and before + old_role[:1] not in LEGAL:
            illegal += 1
        before = old_role[:1]
        if turn is not None and turn != previous:
            lowest = turn if lowest is None else lowest
            numbers, previous = numbers + 1, turn
    gaps = previous - lowest + 1 - numbers if numbers else 0
    yield gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def report(edits: DataFrame) -> DataFrame:
    """One row per conversation that has edits: its faults, their price, and a digest of the result.

    ``edits`` must come straight from :func:`repair_conversations`, as their order
    counts.  ``gaps`` are missing turn numbers; ``illegal`` counts neighbouring
    turns whose roles don't follow each other in a sound conversation; ``audit``
    holds the edits' letters.  The digest covers ``role:text`` lines.
    """
    schema = REPORT.format(edits.schema["conv_id"].dataType.simpleString())
    return edits.mapInArrow(_each_conversation(_summary, schema, edits.sparkSession), schema)
