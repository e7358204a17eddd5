"""Repeated byte strings against a count of every window, on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from daybook.llm import repeated_bytes

RNG = random.Random(3)


def noise(n: int) -> str:
    return "".join(RNG.choices("abcdefgh é", k=n))


def brute_force(rows, window):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[i:i + window] for _, t in texts for i in range(len(t) - window + 1))
    out = []
    for doc_id, t in texts:
        gone = set()
        for i in range(len(t) - window + 1):
            if seen[t[i:i + window]] > 1:
                gone.update(range(i, i + window))
        starts = sorted(i for i in gone if i - 1 not in gone)
        ends = sorted(i + 1 for i in gone if i + 1 not in gone)
        out.append((doc_id, len(t), list(zip(starts, ends)), bytes(b for i, b in enumerate(t) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("most", [1000, 3])  # with 3, common passages are divided further
def test_removal_equals_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_bytes, "MOST_STRETCHES", most)
    passage, part, base = noise(500), noise(300), noise(3000)
    texts = [noise(RNG.randint(0, 900)) for _ in range(15)]
    texts += [noise(RNG.randint(0, 300)) + passage[RNG.randint(0, 60):] + noise(RNG.randint(0, 300)) for _ in range(25)]
    texts += [passage, passage, passage * 2, "x" * 3000, "ab" * 400, "y" * 129, None, "", part + part[5:]]
    texts += [base[:k] + "#" + base[k + 1:] for k in RNG.sample(range(2999), 12)]
    rows = list(enumerate(texts)) + [(None, passage), (7, "z" + passage[3:250]), (7, passage)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, first int").repartition(4)
    got = sorted(((r.doc_id, r.n_bytes, [(s["from"], s["until"]) for s in r.spans], bytes(r.kept))
                  for r in repeated_bytes.remove_repeated_bytes(docs, 150).collect()), key=str)
    assert got == brute_force(rows, 150)
    assert sum(bool(r[2]) for r in got) > 40
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).count() == 0


def test_suffix_order_and_common_prefixes():
    text = ("abracadabra" * 9 + "".join(RNG.choices("ab", k=2000)) + "aaaa" * 50).encode()
    order = repeated_bytes.suffix_order(text, 64)
    assert sorted(order.tolist()) == list(range(len(text)))
    sorted_text = [text[i:i + 64] for i in order]
    assert sorted_text == sorted(sorted_text)
    for i, shared in enumerate(repeated_bytes.common_prefixes(text, order, 64)):
        if i and max(order[i], order[i - 1]) + 64 <= len(text):
            assert sorted_text[i][:shared] == sorted_text[i - 1][:shared]
            assert shared == 64 or sorted_text[i][shared] != sorted_text[i - 1][shared]
