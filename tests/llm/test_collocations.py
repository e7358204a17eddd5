"""Phrases against a count of every phrase at every place, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from daybook.llm.collocations import collocations

RNG = random.Random(3)
WORDS = ["the", "of", "A", "b", "Çx", "dd", "e\x1cf"] + [f"w{i}" for i in range(30)]
GAPS = [" ", " ", " ", "  ", "\t", ". ", "\n", ", "]


def built(words: int) -> str:
    return "".join(RNG.choice(WORDS) + RNG.choice(GAPS) for _ in range(words))


def brute_force(rows, min_count, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, tuple(w[i:i + k])) for k in range(1, 5) for i in range(len(w) - k + 1))
    candidates = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= min_count}
    dropped = {(lang, p[i:i + k]) for (lang, p), longer in candidates.items() for k in range(2, len(p))
               for i in range(len(p) - k + 1) if 100 * longer >= 80 * candidates[lang, p[i:i + k]]}
    ranked = {}
    for (lang, p), a in candidates.items():
        if (lang, p) not in dropped:
            score, k = min((2_000_000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked.setdefault(lang, []).append(
                (-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return sorted((lang, rank, p.decode(), -a, left, right, n[lang], -score) for lang, found in ranked.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1))


def test_collocations_equal_brute_force(spark):
    rows = [(RNG.choice(["en", "de", None]), built(RNG.randint(0, 400))) for _ in range(60)]
    rows += [("en", None), ("en", ""), ("de", " \t. "), ("en", "x " * 500)] + rows[:10]
    docs = spark.createDataFrame([(*r, "c", 1) for r in rows], "lang string, text string, chunk string, n int")
    for min_count, top, least in [(5, 1000, 100), (6, 20, 40)]:
        got = sorted(tuple(r) for r in collocations(docs.repartition(5), min_count, top).collect())
        assert got == brute_force(rows, min_count, top) and len(got) >= least
    assert collocations(docs.limit(0)).count() == 0
