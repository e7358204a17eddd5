"""Removal of long passages that repeat across documents.

The texts form a de Bruijn graph whose edges are k-mers of words.  Following
every edge of every text would shuffle the corpus many times over, so each run
of windows is represented by one sampled edge: the k-mer with the smallest hash
among those in the window.  The choice depends on the window's words alone, so
equal windows in two documents always meet at the same edge.

The words around a sampled edge that its windows cover are its path.  Where all
texts through an edge share one path, the path does not branch: it is handled
as a whole, without looking at single windows.  Only where paths part are the
windows themselves compared, read again from the source by their coordinates.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.shared import stored

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, so invertible modulo 2**64


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple:
    out = []
    for base in BASES:
        inverse = pow(base, -1, 1 << 64)
        for factor in (base, inverse):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            out.append(np.multiply.accumulate(steps))
    return tuple(out)


class SpanHashes:
    """128-bit hashes of any span of a word sequence, from running sums."""

    def __init__(self, words: list[bytes]):
        digests = b"".join(map(xxhash.xxh3_128_digest, words))
        pairs = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        size = 1 << max(12, len(words).bit_length())
        powers = _powers(size)
        self.inverses = powers[1], powers[3]
        self.sums = []
        for i in range(2):
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(pairs[:, i] * powers[2 * i][:len(words)], out=sums[1:])
            self.sums.append(sums)

    def of(self, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        out = []
        for sums, inverse in zip(self.sums, self.inverses):
            h = (sums[end] - sums[start]) * inverse[start]
            h ^= h >> np.uint64(32)
            h *= np.uint64(0xBF58476D1CE4E5B9)
            out.append(h ^ (h >> np.uint64(29)))
        return out


def edge_runs(hashes: SpanHashes, n_words: int, window: int, k: int):
    """Runs of windows with the same sampled edge: first window, windows, edge position."""
    edges = np.arange(n_words - k + 1)
    ranks = hashes.of(edges, edges + k)[0]
    views = np.lib.stride_tricks.sliding_window_view(ranks, window - k + 1)
    chosen = views.argmin(axis=1) + np.arange(len(views))
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    count = np.diff(np.append(first, len(chosen)))
    return first, count, chosen[first], ranks[chosen[first]]


def _batch(columns: dict) -> pa.RecordBatch:
    arrays = []
    for parts in columns.values():
        whole = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        arrays.append(pa.array(whole.view(np.int64) if whole.dtype == np.uint64 else whole))
    return pa.RecordBatch.from_arrays(arrays, list(columns))


PATHS = "edge long, path long, doc_id long, first int, n int"
WINDOWS = "h1 long, h2 long, doc_id long, at int"


def _paths(window: int, k: int):
    def run(batches):
        for batch in batches:
            out = {name.split()[0]: [] for name in PATHS.split(", ")}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                if doc_id is None or len(words) < window:
                    continue
                hashes = SpanHashes(words)
                first, n, at, edge = edge_runs(hashes, len(words), window, k)
                h1, h2 = hashes.of(first, first + n + (window - 1))
                out["edge"].append(edge)
                # The same words may hold the edge at different places.
                out["path"].append(h1 ^ (h2 << np.uint64(1)) ^ (at - first).astype(np.uint64))
                out["doc_id"].append(np.full(len(first), doc_id, np.int64))
                out["first"].append(first.astype(np.int32))
                out["n"].append(n.astype(np.int32))
            for name in ("first", "n"):
                out[name] = out[name] or [np.zeros(0, np.int32)]
            yield _batch(out)
    return run


def _windows(window: int):
    def run(batches):
        for batch in batches:
            out = {name.split()[0]: [] for name in WINDOWS.split(", ")}
            for doc_id, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                starts = np.unique(np.concatenate(
                    [np.arange(r["first"], r["first"] + r["n"]) for r in runs]))
                h1, h2 = SpanHashes(words_of(text)).of(starts, starts + window)
                out["h1"].append(h1)
                out["h2"].append(h2)
                out["doc_id"].append(np.full(len(starts), doc_id, np.int64))
                out["at"].append(starts.astype(np.int32))
            out["at"] = out["at"] or [np.zeros(0, np.int32)]
            yield _batch(out)
    return run


def _cut(window: int):
    def run(batches):
        for batch in batches:
            n_words, n_removed, digests, texts = [], [], [], []
            for _, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                drop = np.zeros(len(words) + 1, np.int64)
                for r in runs or ():
                    drop[r["first"]] += 1
                    drop[r["first"] + r["n"] + window - 1] -= 1
                covered = np.cumsum(drop[:-1]) > 0
                removed = int(covered.sum())
                if removed:
                    words = [w for w, c in zip(words, covered) if not c]
                kept = b" ".join(words)
                n_words.append(len(covered))
                n_removed.append(removed)
                digests.append(hashlib.sha256(kept).hexdigest())
                texts.append(kept.decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])
    return run


def repeated_windows(docs: DataFrame, window: int, k: int) -> DataFrame:
    """(doc_id, first, n): runs of windows that also start in a document with a smaller id.

    ``docs`` has the columns doc_id and text.
    """
    paths = stored(docs.mapInArrow(_paths(window, k), PATHS), "paths")
    # Stored, so that Spark can split the join where very many texts share an edge.
    edges = stored(paths.groupBy("edge").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"),
        (F.min("path") != F.max("path")).alias("branches")).where("least < most"), "shared_edges")
    shared = stored(paths.join(edges, "edge").select("doc_id", "first", "n", "least", "branches"),
                    "shared_paths")
    straight = shared.where(~F.col("branches") & (F.col("doc_id") > F.col("least")))

    parting = shared.where("branches").groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "n")).alias("runs"))
    windows = stored(docs.join(parting, "doc_id").select("doc_id", "text", "runs")
                     .mapInArrow(_windows(window), WINDOWS), "windows")
    least = stored(windows.groupBy("h1", "h2").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most"), "shared_windows")
    parted = (windows.join(least, ["h1", "h2"]).where("doc_id > least")
              .select("doc_id", F.col("at").alias("first"), F.lit(1).alias("n")))
    return straight.select("doc_id", "first", "n").unionByName(parted)


def remove_repeated_passages(docs: DataFrame, window: int = 50, k: int = 20,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove passages of ``window`` or more words that a document with a smaller id also has.

    Returns (doc_id, n_words, n_removed, kept_sha256, kept_text), one row per
    input row.  A word goes if some window of ``window`` words covers it whose
    words also start in a document with a smaller id.  Windows are judged on
    the input, not on what is left.  Words are runs of anything but ASCII white
    space, taken unchanged; the kept ones are joined by one space.  A null text
    has no words.  Rows without an id keep all their words.  No two rows may share an id: places in one text would be
    looked up in the other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    runs = repeated_windows(texts, window, k).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "n")).alias("runs"))
    runs = stored(runs, "repeated_runs")
    return texts.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
