"""Removal of every byte string of some length that occurs more than once in a corpus.

A suffix array puts equal strings next to each other.  One array over a corpus
fits no task, and a string that occurs once can't repeat, so the texts are first
cut where they can meet.  Each window (a string of the length in question) is
filed under its core, the substring of CORE bytes with the smallest hash in it.
Equal windows have equal cores, wherever they stand.  Neighbouring windows mostly
share one, and are kept as one stretch of text.

Stretches whose core occurs once are done with.  Equal stretches become one row
with a count.  The others are sorted core by core, in two stages: only the
suffixes smaller than their successors are sorted by comparison, and a scan over
the buckets of first bytes induces the order of the rest.  A window repeats if it
shares its whole length with a neighbour in that order, or if its stretch does.

A passage that very many texts hold gives its cores very many stretches that
differ at the rim.  Such a core is divided: windows are filed under a longer core,
which depends on where the first one lies in them.  This ends when the core is the
whole window, and then all that meet are equal.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.shared import map_texts, stored

CORE = 64  # a power of two
MOST_STRETCHES = 200  # of one core, to be sorted together
LONGEST_STRETCH = 4096  # in windows
BLOCK_BYTES = 1 << 18
DIVISOR = 8

CODES = np.random.default_rng(12).integers(0, 1 << 63, 256, np.uint64)
STRETCHES = "core long, d1 long, d2 long, id1 long, id2 long, first long, n int, again boolean"


def core_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the CORE bytes from each place on, by doubling."""
    h, span = CODES[data], 1
    while span < CORE:
        h = h[:-span] * np.uint64(0x9E3779B97F4A7C15) + h[span:]
        h ^= h >> np.uint64(32)
        span *= 2
    return h * np.uint64(0xBF58476D1CE4E5B9)


def least_in_reach(h: np.ndarray, reach: int) -> np.ndarray:
    """The minimum of each ``reach`` neighbouring values."""
    span = 1
    while span * 2 <= reach:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    rest = reach - span
    return np.minimum(h[:-rest], h[rest:]) if rest else h


def _digests(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    found = b"".join([xxhash.xxh3_128_digest(view[a:b]) for a, b in zip(start.tolist(), end.tolist())])
    return np.frombuffer(found, np.int64).reshape(-1, 2)


def _rows(core, digests, id1, id2, first, n, again) -> pa.RecordBatch:
    columns = [core.view(np.int64), digests[:, 0], digests[:, 1], id1, id2, first.astype(np.int64),
               n.astype(np.int32), again.astype(bool)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                      [c.split()[0] for c in STRETCHES.split(", ")])


def _cut_block(data: bytes, doc_start: np.ndarray, doc_end: np.ndarray, window: int):
    """Stretches of some documents: document, first byte, windows, core, and whether the core returns."""
    bounds = np.zeros(len(data) + 1, np.int8)
    long_enough = doc_end - doc_start >= window
    bounds[doc_start[long_enough]] += 1
    bounds[doc_end[long_enough] - window + 1] -= 1
    h = core_hashes(np.frombuffer(data, np.uint8))
    least = least_in_reach(h, window - CORE + 1)
    valid = np.cumsum(bounds[:len(least)], dtype=np.int8) > 0
    same = np.zeros(len(least) + 1, bool)  # is the core that of the window before?
    same[1:-1] = (least[1:] == least[:-1]) & valid[1:] & valid[:-1]
    start, end = np.flatnonzero(valid & ~same[:-1]), np.flatnonzero(valid & ~same[1:])
    # If a window starts with its core and the next one has the same, the core occurs twice.
    returns = np.concatenate(([0], np.cumsum((h[:len(least)] == least) & same[1:])))
    again = returns[end] > returns[start]
    parts = (end - start) // LONGEST_STRETCH + 1
    if parts.max(initial=1) > 1:
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, end, again = (np.repeat(c, parts) for c in (start, end, again))
        start = start + nth * LONGEST_STRETCH
        end = np.minimum(end, start + LONGEST_STRETCH - 1)
    return np.searchsorted(doc_start, start, "right") - 1, start, end - start + 1, least[start], again


def _cut_texts(window: int):
    def run(batches):
        for batch in batches:
            ids, texts = [batch.column(i).to_numpy() for i in (0, 1)], batch.column(2).to_pylist()
            at = 0
            while at < len(texts):
                to, size = at, 0
                while to < len(texts) and size < BLOCK_BYTES:
                    size += len(texts[to])
                    to += 1
                data, ends = b"".join(texts[at:to]), np.cumsum([len(t) for t in texts[at:to]])
                if len(data) >= window:
                    starts = np.concatenate(([0], ends[:-1]))
                    filled = np.flatnonzero(ends > starts)
                    doc, start, n, core, again = _cut_block(data, starts[filled], ends[filled], window)
                    doc = filled[doc]
                    yield _rows(core, _digests(data, start, start + n + (window - 1)), ids[0][at + doc],
                                ids[1][at + doc], start - starts[doc], n, again)
                at = to
    return run


def _cut_again(window: int, size: int):
    """Cut stretches at longer cores: ``size`` places of the first core in a window share one."""
    def run(batches):
        for batch in batches:
            for id1, id2, text in zip(*(c.to_pylist() for c in batch.columns)):
                h = core_hashes(np.frombuffer(text, np.uint8))
                view = np.lib.stride_tricks.sliding_window_view(h, window - CORE + 1)
                offset = view.argmin(axis=1)
                at, group = offset + np.arange(len(offset)), offset // size
                new = np.flatnonzero(np.concatenate(
                    ([True], (at[1:] != at[:-1]) | (group[1:] != group[:-1]))))
                low = group[new] * size
                high = np.minimum(low + size, window - CORE + 1) - 1
                core = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in
                                 zip((at[new] - low).tolist(), (at[new] - high + window).tolist())], np.uint64)
                other = np.flatnonzero(np.concatenate(([True], core[1:] != core[:-1])))
                start = new[other]
                n = np.diff(np.append(start, len(offset)))
                again = np.diff(np.append(other, len(core))) > 1
                ids = (np.full(len(start), i, np.int64) for i in (id1, id2))
                yield _rows(core[other], _digests(text, start, start + n + (window - 1)), *ids, start, n, again)
    return run


def _slices(window: int):
    def run(batches):
        for batch in batches:
            rows = [(w["core"], w["d1"], w["d2"], w["copies"], text[w["first"]:w["first"] + w["n"] + window - 1])
                    for text, wanted in zip(*(c.to_pylist() for c in batch.columns)) for w in wanted]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 ["core", "d1", "d2", "copies", "text"])
    return run


SLICES = "core long, d1 long, d2 long, copies long, text binary"


def suffix_order(text: bytes, depth: int) -> np.ndarray:
    """The places of a text in the order of what follows them, over ``depth`` bytes at least."""
    data = np.frombuffer(text, np.uint8)
    rise = np.sign(np.diff(data.astype(np.int16), append=-1))
    # Where a byte repeats, the end of its run decides.
    decided = np.where(rise != 0, np.arange(len(data)), len(data))
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    smaller = np.flatnonzero(rise[decided] > 0)

    follows = [text[i:i + depth] for i in smaller.tolist()]
    compared = smaller[sorted(range(len(follows)), key=follows.__getitem__)]
    del follows
    by_byte = compared[np.argsort(data[compared], kind="stable")]
    limits = np.searchsorted(data[by_byte], np.arange(257))

    induced = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([len(data) - 1]))
    order = []
    for byte in range(256):
        found = induced[byte]
        last = np.concatenate(found) if found else np.zeros(0, np.int64)
        while len(last):  # the bucket also induces entries of its own
            before = last[last > 0] - 1
            last = before[data[before] == byte]
            found.append(last)
        bucket = np.concatenate([*found, by_byte[limits[byte]:limits[byte + 1]]])
        if not len(bucket):
            continue
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(data[before])) + 1
        for part in np.split(before, cuts) if len(before) else ():
            induced[data[part[0]]].append(part)
    return np.concatenate(order)


def common_prefixes(text: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes each place in ``order`` shares with the one before it, up to ``depth``."""
    padded = text + bytes(depth + 8)
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    shared = np.full(len(order), depth)
    shared[:1] = 0
    open_ = np.arange(1, len(order))
    for step in range(0, depth, 8):
        differ = eight[order[open_] + step] ^ eight[order[open_ - 1] + step]
        done = differ != 0
        lowest = differ[done] & (~differ[done] + np.uint64(1))
        shared[open_[done]] = np.minimum(
            depth, step + np.bitwise_count(lowest - np.uint64(1)).astype(np.int64) // 8)
        open_ = open_[~done]
    return shared


def _sort_block(rows: list, window: int) -> pa.RecordBatch:
    """The runs of repeated windows in some stretches."""
    text = b"".join(r[3] for r in rows)
    sizes = np.array([len(r[3]) for r in rows])
    starts = np.cumsum(sizes) - sizes
    real = np.zeros(len(text) + 1, np.int8)  # places where a window of one stretch starts
    real[starts] += 1
    real[starts + sizes - (window - 1)] -= 1
    real = np.cumsum(real[:-1], dtype=np.int8) > 0
    order = suffix_order(text, window)
    order = order[real[order]]
    equal = common_prefixes(text, order, window) >= window
    equal[:-1] |= equal[1:]
    repeats = np.zeros(len(text) + 1, bool)
    repeats[order[equal]] = True
    for start, size, row in zip(starts.tolist(), sizes.tolist(), rows):
        if row[2] > 1:
            repeats[start:start + size - (window - 1)] = True
    edges = np.flatnonzero(np.diff(repeats, prepend=False))
    first, end = edges[::2], edges[1::2]
    # Runs of two stretches never touch, as each ends in places without a window.
    at = np.searchsorted(starts, first, "right") - 1
    found = np.flatnonzero(np.diff(at, prepend=-1))  # the first run of each stretch that has any
    digests = np.array([r[:2] for r in rows], np.int64)[at[found]]
    runs = pa.StructArray.from_arrays([pa.array(first - starts[at]), pa.array(end - first)], ["first", "n"])
    return pa.RecordBatch.from_arrays(
        [pa.array(digests[:, 0]), pa.array(digests[:, 1]),
         pa.ListArray.from_arrays(pa.array(np.append(found, len(at)).astype(np.int32)), runs)], ["d1", "d2", "runs"])


def _sort(window: int):
    """Sort the stretches of whole cores together; the rows come ordered by core."""
    def run(batches):
        rows, size, last = [], 0, None
        for batch in batches:
            for core, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if core != last and size >= BLOCK_BYTES:
                    yield _sort_block(rows, window)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
                last = core
        if rows:
            yield _sort_block(rows, window)
    return run


def repeated_windows(texts: DataFrame, window: int, size: int | None = None) -> DataFrame:
    """(id1, id2, runs): for each text, the runs (first, n) of windows that occur more than once.

    ``texts`` has the columns id1, id2 and text (binary).  ``size`` is None for
    whole texts, and else says how finely the windows of one core are divided.
    """
    cut = _cut_texts(window) if size is None else _cut_again(window, size)
    stretches = stored(map_texts(texts, cut, STRETCHES), "stretches")
    cores = stored(stretches.groupBy("core").agg(F.count("*").alias("c"), F.max("again").alias("again"))
                   .where("c > 1 OR again").select("core"), "cores")
    stretches = stored(stretches.join(cores, "core", "left_semi"), "meeting_stretches")
    kinds = stored(stretches.groupBy("core", "d1", "d2").agg(
        F.count("*").alias("copies"), F.min(F.struct("id1", "id2", "first", "n")).alias("at")), "distinct_stretches")
    busy = stored(kinds.groupBy("core").count().where(F.col("count") > MOST_STRETCHES).select("core"), "busy_cores")
    if size == 1 or busy.isEmpty():
        busy = None

    wanted = kinds.selectExpr("at.id1", "at.id2", "struct(core, d1, d2, copies, at.first, at.n) AS w").groupBy(
        "id1", "id2").agg(F.collect_list("w").alias("wanted"))
    slices = map_texts(texts.join(wanted, ["id1", "id2"]).select("text", "wanted"), _slices(window), SLICES)
    if busy is not None:
        slices = stored(slices, "slices")
    few = slices if busy is None else slices.join(busy, "core", "left_anti")
    found = (few.select("core", "d1", "d2", "copies", "text").repartition("core").sortWithinPartitions("core")
             .mapInArrow(_sort(window), "d1 long, d2 long, runs array<struct<first: long, n: long>>"))
    if busy is not None:
        many = slices.join(busy, "core", "left_semi")
        finer = -(-(size or window - CORE + 1) // DIVISOR)
        inner = repeated_windows(many.selectExpr("d1 AS id1", "d2 AS id2", "text"), window, finer)
        copied = many.where("copies > 1").selectExpr(
            "d1", "d2", f"array(struct(0L AS first, CAST(length(text) - {window - 1} AS BIGINT) AS n)) AS runs")
        found = found.unionByName(copied).unionByName(inner.selectExpr("id1 AS d1", "id2 AS d2", "runs"))
    # One row for each stretch, so that the join makes no more rows than there are stretches.
    found = stored(found.groupBy("d1", "d2").agg(F.flatten(F.collect_list("runs")).alias("runs")),
                   "repeated_in_stretches")
    moved = F.expr("transform(runs, r -> struct(r.first + first AS first, r.n AS n))")
    return stretches.join(found, ["d1", "d2"]).groupBy("id1", "id2").agg(
        F.flatten(F.collect_set(moved)).alias("runs"))


def _remove(window: int):
    def run(batches):
        for batch in batches:
            spans, kept = [], []
            for text, runs in zip(*(c.to_pylist() for c in batch.columns[1:])):
                merged = []
                for run_ in sorted(runs or (), key=lambda r: r["first"]):
                    end = run_["first"] + run_["n"] + window - 1
                    if merged and run_["first"] <= merged[-1]["until"]:
                        merged[-1]["until"] = max(end, merged[-1]["until"])
                    else:
                        merged.append({"from": run_["first"], "until": end})
                ends = [0, *(m["until"] for m in merged)]
                starts = [*(m["from"] for m in merged), len(text)]
                spans.append(merged)
                kept.append(b"".join(text[a:b] for a, b in zip(ends, starts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64()),
                 pa.array(spans, SPANS), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])
    return run


SPANS = pa.list_(pa.struct([("from", pa.int64()), ("until", pa.int64())]))


def remove_repeated_bytes(docs: DataFrame, window: int = 400, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Remove all bytes covered by a string of ``window`` bytes that occurs more than once.

    Returns (doc_id, n_bytes, spans, kept), one row per input row: the removed
    spans in bytes, and what is left of the text.  Texts are UTF-8; no string
    crosses from one to the next.  Both places of a string count, also within
    one text, and they may overlap.  All is judged on the input, not on what is
    left, so no copy stays.  A null text counts as empty.  Rows may share an id
    or lack one, and a repeated row is a copy like any other.
    """
    if window < 2 * CORE:
        raise ValueError(f"window must be at least {2 * CORE} bytes")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # What repeats depends on the text alone, so rows with the same key and text can share a result.
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.cast("binary").alias("text")).withColumns(
        {"id1": F.coalesce("doc_id", F.lit(0)), "id2": F.xxhash64("text")})
    runs = stored(repeated_windows(texts.select("id1", "id2", "text"), window), "repeated_bytes")
    return map_texts(texts.join(runs, ["id1", "id2"], "left").select("doc_id", "text", "runs"), _remove(window),
                     "doc_id long, n_bytes long, spans array<struct<from: long, until: long>>, kept binary")
