"""Repairs against a trial of every possible edit, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from itertools import product

from daybook.llm.conversation_repair import repair_conversations, report

ROLES = ["user", "assistant", "system", "tool", None]
TEXTS = ["Fine.", "Is it?", "cut off", "", " \n", None, "Also fine! ", "no end \t"]


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen
                   else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def brute_force(turns):
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns),
                   key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    found, best = faults(turns), None
    for kinds in product("KRD", repeat=len(turns)):
        if any(k != "D" and f in ("blank", "duplicate") for k, f in zip(kinds, found)):
            continue
        for inserts in product(range(3), repeat=len(turns) + 1):
            edits = [("I", "", "")] * inserts[0]
            for kind, turn, n in zip(kinds, turns, inserts[1:]):
                edits += [(kind, turn[1], turn[2])] + [("I", "", "")] * n
            kept = [e for e in edits if e[0] != "D"]
            due = ("s" if len(kept) % 2 else "") + "ua" * (len(kept) // 2)
            if due == "s" or any(e[0] == "K" and e[1][0] != d or e[0] != "K" and d == "s" for e, d in zip(kept, due)):
                continue
            cost = sum({"K": 0, "R": 3, "D": 4, "I": 3}[e[0]] for e in edits)
            cost += sum(3 for k, f in zip(kinds, found) if k != "D" and f == "truncated")
            lines = [f"{e[1] if e[0] == 'K' else {'u': 'user', 'a': 'assistant'}[d]}:{e[2]}"
                     for e, d in zip(kept, due)]
            choice = cost, "".join(e[0] for e in edits), hashlib.sha256("\n".join(lines).encode()).hexdigest()
            best = min(best or choice, choice)
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *best)


def test_repairs_equal_brute_force(spark):
    rng = random.Random(13)
    talks = {i: [(rng.choice([0, 1, 2, 5, None]), rng.choice(ROLES[:3] * 3 + ROLES), rng.choice(TEXTS[:2] * 4 + TEXTS))
                 for _ in range(rng.randint(1, 4))] for i in range(120)}
    rows = [(x, i, r, t, "k") for i, turns in talks.items() for t, r, x in turns]
    frame = spark.createDataFrame(rows, "text string, conv_id long, role string, turn long, edit string")
    got = {r[0]: tuple(r)[1:] for r in report(repair_conversations(frame)).collect()}
    assert got == {i: brute_force(turns) for i, turns in talks.items()}
    assert repair_conversations(frame.limit(0)).count() == 0


def test_long_conversation_streams(spark):
    turns = [("talk", i, "user" if i % 2 else "system", f"Turn {i}.") for i in range(2001)]
    turns.append((None, None, None, None))
    edits = repair_conversations(spark.createDataFrame(turns, "conv_id string, turn long, role string, text string"))
    kept = [r["role"][0] for r in edits.where("conv_id = 'talk' AND role IS NOT NULL").collect()]
    assert "".join(kept) in ("s" + "ua" * (len(kept) // 2), "ua" * (len(kept) // 2))
    rows = {r["conv_id"]: r for r in report(edits).collect()}
    assert len(rows["talk"]["audit"]) >= 2001 and rows[None]["audit"] == "D"
