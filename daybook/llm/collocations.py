"""Phrases whose words occur together more often than their parts would suggest.

Counting every phrase of a corpus at every place is mostly repeated work, since
lines, passages and whole documents recur.  Prefix-free parsing avoids it: a
word whose hash is a multiple of ``TRIGGER`` starts a new chunk, so equal
passages fall into equal chunks wherever they stand.  Each distinct chunk is kept
once, with its frequency, and phrases are counted inside the distinct chunks
only, weighted by that frequency.  A chunk also holds the first words of the
next one, for phrases that cross the border; a phrase belongs to the chunk in
which it starts, so none counts twice.

A frequent phrase has only frequent parts.  So phrases are counted by length,
and one that holds a rarer part is left out before the shuffle.  The parts are
known from a bit map of fixed size: a false hit there costs time, never a count,
as the phrases that remain are counted again by their text.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.shared import map_texts, stored

UNKNOWN = "und"
LONGEST = 4
TRIGGER = 16
BLOCK_BYTES = 1 << 20
SHARES = 64
MAP_BITS = 26  # a map of 8 MB for each phrase length
SPACE, BREAK = 32, 10

# Small letters for A-Z, one byte for white space within a piece, one for the end of a piece.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[9] = SPACE
FOLD[list(b".,;:!?\n\x0b\x0c\r")] = BREAK

_RANDOM = np.random.default_rng(11)
BYTE_CODES = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE, NEXT = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _folded(texts: list[bytes]) -> np.ndarray:
    """The texts as one row of bytes, each followed by BREAK, with single spaces."""
    data = FOLD[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    gap = data <= SPACE
    gap &= (data == SPACE) | (data == BREAK)
    doubled = np.zeros(len(data), bool)
    doubled[1:] = gap[:-1] & (data[1:] == SPACE)
    return data[~doubled]


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last."""
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = (data != SPACE) & (data != BREAK)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray, last: int | None = None) -> pa.Array:
    """The slices of ``data`` as an Arrow string column; ``last`` replaces their last byte."""
    offsets = np.zeros(len(start) + 1, np.int32)
    np.cumsum(end - start, out=offsets[1:])
    taken = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]
    if last is not None:
        taken[offsets[1:] - 1] = last
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


def _merged(columns: dict) -> pa.RecordBatch:
    """Equal rows as one, with the sum of their copies."""
    keys = [name for name in columns if name != "copies"]
    table = pa.table(columns).group_by(keys, use_threads=False).aggregate([("copies", "sum")])
    return pa.RecordBatch.from_arrays([table[k].combine_chunks() for k in [*keys, "copies_sum"]],
                                      [*keys, "copies"])


def _by_language(batches):
    """(language, some texts), in blocks of about BLOCK_BYTES."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            waiting[lang].append((text or "").encode("utf-8", "surrogatepass"))
            size += len(waiting[lang][-1])
            if size >= BLOCK_BYTES:
                yield from waiting.items()
                waiting, size = defaultdict(list), 0
    yield from waiting.items()


CHUNKS = "lang string, chunk string, own int, copies long"


def _parse(batches):
    """Cut texts into chunks, each with BREAK at its end.

    ``own`` is how many words of a chunk are not the next one's.
    """
    for lang, texts in _by_language(batches):
        data = _folded(texts)
        start, end = _words(data)
        if not len(start):
            continue
        piece = np.cumsum(data == BREAK)[start]
        first = np.concatenate(([True], piece[1:] != piece[:-1]))
        code = np.add.reduceat(BYTE_CODES[data], np.stack((start, end), 1).ravel())[::2]
        at = np.flatnonzero(first | (_mixed(code) % np.uint64(TRIGGER) == 0))
        following = np.append(at[1:], len(start))
        pieces = np.flatnonzero(first)
        piece_end = np.append(pieces[1:], len(start))[np.searchsorted(pieces, at, "right") - 1]
        last = np.minimum(following + (LONGEST - 1), piece_end) - 1
        yield _merged({"lang": pa.array([lang] * len(at), pa.string()),
                       "chunk": _strings(data, start[at], end[last] + 1, BREAK),
                       "own": pa.array((following - at).astype(np.int32)),
                       "copies": pa.array(np.ones(len(at), np.int64))})


class Phrases:
    """The phrases that start in the own words of some chunks, by their hashes."""

    def __init__(self, chunks: pa.Table):
        lang, chunk, own, copies = (c.combine_chunks() for c in chunks.columns)
        offsets = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset:chunk.offset + len(chunk) + 1]
        self.data = np.frombuffer(chunk.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        self.start, self.end = _words(self.data)
        coded = lang.dictionary_encode()
        self.languages, codes = coded.dictionary, coded.indices.to_numpy()
        seeds = np.array([hash_of(name) for name in self.languages.to_pylist()], np.uint64)
        powers, inverse = _powers(1 << max(21, len(self.data).bit_length()))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[self.data] * powers[:len(self.data)], out=sums[1:])
        bounds = np.searchsorted(self.start, offsets - offsets[0])
        sizes = np.diff(bounds)
        of = np.repeat(np.arange(len(sizes)), sizes)  # the chunk of each word
        word = _mixed((sums[self.end] - sums[self.start]) * inverse[self.start] + seeds[codes][of])
        place = np.arange(len(word)) - bounds[of]
        self.left = sizes[of] - place  # words up to the chunk's end
        self.own = place < own.to_numpy()[of]
        self.copies, self.lang = copies.to_numpy()[of], codes[of]
        self.hashes = [word]
        for n in range(1, LONGEST):
            shorter = self.hashes[-1]
            self.hashes.append(_mixed(shorter[:-1] * NEXT + word[n:]) if len(shorter) > 1 else shorter[:0])

    def starts(self, n: int, frequent: list[np.ndarray]) -> np.ndarray:
        """Words at which a phrase of n words starts whose shorter parts are all frequent."""
        count = len(self.hashes[n - 1])
        good = self.own[:count] & (self.left[:count] >= n)
        if n > 1:
            part = in_map(frequent[n - 2], self.hashes[n - 2])
            good &= part[:count] & part[1:count + 1]
        return np.flatnonzero(good)


def hash_of(lang: str) -> int:
    return int.from_bytes(lang.encode()[:8].ljust(8, b"\0"), "little")


def in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64((1 << MAP_BITS) - 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _phrases(batches):
    """The phrases of some chunks at a time."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.nbytes for b in waiting) >= BLOCK_BYTES:
            yield Phrases(pa.Table.from_batches(waiting))
            waiting = []
    if sum(map(len, waiting)):
        yield Phrases(pa.Table.from_batches(waiting))


def _count(n: int, maps):
    def run(batches):
        for found in _phrases(batches):
            at = found.starts(n, maps.value)
            if not len(at):
                continue
            hashes, copies = found.hashes[n - 1][at], found.copies[at]
            order = np.argsort(hashes)
            hashes = hashes[order]
            new = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[new].view(np.int64)), pa.array(np.add.reduceat(copies[order], new))],
                ["hash", "copies"])
    return run


def _spell(maps):
    def run(batches):
        for found in _phrases(batches):
            for n in range(1, LONGEST + 1):
                at = found.starts(n, maps.value)
                at = at[in_map(maps.value[n - 1], found.hashes[n - 1][at])]
                if len(at):
                    merged = _merged({"lang": pa.array(found.lang[at]),
                                      "phrase": _strings(found.data, found.start[at], found.end[at + n - 1]),
                                      "copies": pa.array(found.copies[at])})
                    yield merged.set_column(0, "lang", found.languages.take(merged["lang"]))
    return run


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """A bit for each hash, by its last MAP_BITS bits; at most 2**(MAP_BITS - 6) rows reach the driver."""
    rows = hashes.selectExpr(f"hash & {(1 << MAP_BITS) - 1} AS at").groupBy(
        F.expr("CAST(at div 64 AS INT) AS word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(at % 64 AS INT))) AS bits")).toArrow()
    out = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def phrase_counts(dictionary: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, f): all phrases of up to LONGEST words that occur ``min_count`` times."""
    context, maps = dictionary.sparkSession.sparkContext, []
    for n in range(1, LONGEST + 1):
        counts = dictionary.select("lang", "chunk", "own", "copies").mapInArrow(
            _count(n, context.broadcast(maps)), "hash long, copies long")
        maps.append(_bit_map(counts.groupBy("hash").agg(F.sum("copies").alias("f"))
                             .where(F.col("f") >= min_count)))
    spelled = dictionary.mapInArrow(_spell(context.broadcast(maps)), "lang string, phrase string, copies long")
    return spelled.groupBy("lang", "phrase").agg(F.sum("copies").alias("f")).where(F.col("f") >= min_count)


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, covered_percent: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by how exclusively their parts occur together.

    Returns (lang, rank, phrase, a, l, r, n, score).  Texts are split at
    ``.,;:!?`` and line ends into pieces and those at spaces and tabs into
    words, with A-Z in small letters.  Candidates have 2 to 4 words and occur
    ``a >= min_count`` times.  A cut after some word leaves two parts, which
    occur ``l`` and ``r`` times; the score is floor(2000000 * a / (l + r)) at
    the worst cut, the earliest of equals.  A phrase goes if a longer candidate
    holds it and occurs at least ``covered_percent`` as often.  ``n`` counts the
    language's words.  Order: score, then ``a``, both falling, then the phrase.

    Null texts count as empty, and a null language as ``und``.  Repeated rows
    count each time.  An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    dictionary = stored(map_texts(texts, _parse, CHUNKS).groupBy("lang", "chunk", "own").agg(
        F.sum("copies").alias("copies")), "chunks")
    words = dictionary.groupBy("lang").agg(F.expr("sum(own * copies) AS n"))
    counts = stored(phrase_counts(dictionary, min_count), "phrase_counts")

    split = counts.withColumn("w", F.split("phrase", " ", -1)).withColumn("size", F.size("w"))
    candidates = split.where("size > 1")
    part = "array_join(slice(w, {}, {}), ' ')"
    cuts = candidates.selectExpr("lang", "phrase", "f AS a", "w", "size", "explode(sequence(1, size - 1)) AS k"
                                 ).selectExpr("lang", "phrase", "a", "k", part.format(1, "k") + " AS head",
                                              part.format("k + 1", "size - k") + " AS tail")
    heads = counts.selectExpr("lang", "phrase AS head", "f AS l")
    tails = counts.selectExpr("lang", "phrase AS tail", "f AS r")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
              .withColumn("score", F.expr("CAST(a AS DECIMAL(20)) * 2000000 div (CAST(l AS DECIMAL(20)) + r)"))
              .groupBy("lang", "phrase", "a")
              .agg(F.expr("min(struct(score, k, l, r)) AS worst")))

    inner = (candidates.where("size > 2")
             .selectExpr("lang", "f", "w", "size", "explode(sequence(2, size - 1)) AS length")
             .selectExpr("lang", "f", "w", "length", "explode(sequence(1, size - length + 1)) AS at")
             .groupBy("lang", F.expr(part.format("at", "length") + " AS phrase"))
             .agg(F.max("f").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        f"longer IS NULL OR CAST(longer AS DECIMAL(20)) * 100 < CAST(a AS DECIMAL(20)) * {int(covered_percent)}")
    ranked = kept.selectExpr("lang", "phrase", "a", "worst.l AS l", "worst.r AS r", "worst.score AS score")
    # First the best of each share of a language, so that no task ranks all its phrases.
    for share in (f", pmod(xxhash64(phrase), {SHARES})", ""):
        ranked = ranked.withColumn("rank", F.expr(
            f"row_number() OVER (PARTITION BY lang{share} ORDER BY score DESC, a DESC, phrase)")
        ).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
