"""Near-duplicate groups from SimHash fingerprints, by the general pigeonhole principle.

Two fingerprints that differ in at most ``max_bits`` bits must, for any split
of the 64 bits into parts and any thresholds t with sum(t + 1) = max_bits + 1,
differ in at most t bits within some part (Qin et al., "GPH: Similarity Search
in Hamming Space", 2018).  So it is enough to look up each fingerprint's parts
with up to t bits changed.  Correlated bits share a part, and dynamic
programming picks the thresholds with the fewest expected lookups and
candidates.  Every choice finds every link; only the cost differs.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.components import components
from daybook.llm.fingerprints import fingerprints
from daybook.llm.shared import stored

SPLITS = (2, 4)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _mask(bits) -> int:
    return sum(1 << int(b) for b in bits)


def bit_counts(fps: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, as a 64 x 64 matrix."""

    def partial(batches):
        total = np.zeros((64, 64))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)
            bits = bits.astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(total.ravel())],
                                         ["cell", "n"])

    rows = fps.select("fp").mapInArrow(partial, "cell long, n double").groupBy("cell").sum("n")
    out = np.zeros(4096)
    for cell, n in rows.collect():  # one row for each of the 4096 cells
        out[cell] = n
    return out.reshape(64, 64)


def correlated_parts(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the 64 bits into equal parts, each gathering bits that correlate."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, out = set(range(64)), []
    while left:
        inside = sorted(left)
        part = [max(inside, key=lambda b: related[b, inside].sum())]
        left.remove(part[0])
        while len(part) < 64 // parts:
            part.append(max(sorted(left), key=lambda b: related[b, part].sum()))
            left.remove(part[-1])
        out.append(part)
    return out


def expected_pairs(same: float, share: np.ndarray, threshold: int) -> float:
    """Pairs expected within ``threshold`` bits in a part, given the pairs that are equal there.

    A bit set in a share p of all rows differs 2pq / (p2 + q2) times as often
    as it agrees.
    """
    odds = 2 * share * (1 - share) / (share ** 2 + (1 - share) ** 2)
    ways = np.zeros(threshold + 1)
    ways[0] = 1
    for odd in odds:
        ways[1:] += odd * ways[:-1]
    return same * ways.sum()


def allocate(costs: list[list[float]], max_bits: int) -> tuple[float, list[int]]:
    """Thresholds (-1 leaves a part out) with sum(t + 1) = max_bits + 1 and the least total cost.

    ``costs[i][t]`` is the cost of threshold t in part i.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, max_bits - used + 1):
                option = (cost + (part[t] if t >= 0 else 0.0), chosen + [t])
                if used + t + 1 not in step or option < step[used + t + 1]:
                    step[used + t + 1] = option
        best = step
    return best[max_bits + 1]


def plan_probes(fps: DataFrame, max_bits: int) -> list[tuple[list[int], int]]:
    """The parts to look up, each with its threshold, at the least expected cost."""
    both = bit_counts(fps)
    n = max(fps.count(), 1)  # so that lookups cost something for an empty table, too
    share = np.diag(both) / n
    splits = [correlated_parts(both, n, k) for k in SPLITS]
    parts = [p for split in splits for p in split]
    keyed = fps.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(_mask(p)))).alias("key"))
        for i, p in enumerate(parts)])).alias("k")).select("k.*")
    groups = keyed.groupBy("part", "key").count()
    pairs = dict(groups.groupBy("part").agg(
        F.sum(F.col("count") * (F.col("count") - 1.0) / 2)).collect())
    at, choices = 0, []
    for split in splits:
        costs = []
        for part in split:
            same = max(pairs.get(at, 0.0), n * n / 2 / 2.0 ** len(part))
            costs.append([n * sum(comb(len(part), j) for j in range(t + 1))
                          + expected_pairs(same, share[part], t) for t in range(max_bits + 1)])
            at += 1
        cost, chosen = allocate(costs, max_bits)
        choices.append((cost, [(p, t) for p, t in zip(split, chosen) if t >= 0]))
    return min(choices, key=lambda c: c[0])[1]


def links(fps: DataFrame, max_bits: int) -> DataFrame:
    """(a, b), a < b: distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fps`` holds each fingerprint once.
    """
    index, probe = [], []
    for i, (part, t) in enumerate(plan_probes(fps, max_bits)):
        key = F.col("fp").bitwiseAND(F.lit(_signed(_mask(part))))
        flips = [_signed(_mask(c)) for k in range(t + 1) for c in combinations(part, k)]
        index.append(F.struct(F.lit(i).alias("part"), key.alias("key")))
        probe += [F.struct(F.lit(i).alias("part"), key.bitwiseXOR(F.lit(f)).alias("key"))
                  for f in flips]
    left = fps.select(F.col("fp").alias("a"), F.explode(F.array(*index)).alias("k"))
    right = fps.select(F.col("fp").alias("b"), F.explode(F.array(*probe)).alias("k"))
    left = left.select("a", "k.part", "k.key")
    right = right.select("b", "k.part", "k.key")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right, ["part", "key"]).where((F.col("a") != F.col("b")) & near).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document its fingerprint and the group of documents it is linked to.

    Returns (doc_id, fingerprint, component_id): the fingerprint as 16 hex
    digits, and the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits.  Equal texts share a fingerprint and meet only
    in one row of it, so copies never make pairs.  A null text counts as empty;
    rows without an id get a group like any other but never name it.
    """
    docs_fp = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    fps = stored(docs_fp.select("fp").distinct(), "distinct_fingerprints")
    roots = components(links(fps, max_bits))
    by_fp = docs_fp.groupBy("fp").agg(F.min("doc_id").alias("least"))
    linked = by_fp.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    named = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    names = stored(linked.join(named, "root").select("fp", "component_id"), "groups")
    return docs_fp.join(names, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
