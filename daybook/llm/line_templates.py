"""Drop lines that repeat across documents, word for word or as one template filled in.

A line that two documents share word for word is found by a hash of its words.
For templates, lines go down a tree of fixed depth, as in log parsing (He et al., "Drain: An
Online Log Parsing Approach with Fixed Depth Tree", 2017): by their number of
tokens, then by their leading tokens, where a token with a digit counts as a
variable.  Within a leaf, a token that recurs at its place in enough documents
is part of the template; any other is a variable field.  All of it is decided by
counts over the whole corpus, so the result does not depend on the order in
which lines arrive, and no leaf has to fit in one task.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.shared import stored

FIELD = "<*>"
DIGIT = re.compile(r"\d")


def tokens(line: str) -> list[str]:
    """The words of a line, those with a digit replaced by a variable field."""
    words = line.split()
    return [FIELD if DIGIT.search(w) else w for w in words] if DIGIT.search(line) else words


def leaf(words: list[str], depth: int) -> int:
    """Where the tree puts a line: a hash of its length and leading tokens."""
    key = f"{len(words)} {' '.join(words[:depth])}"
    return xxhash.xxh3_64_intdigest(key.encode("utf-8", "surrogatepass"))


def digest(line: str) -> bytes:
    """A 128-bit hash of a line's words, the same for lines that differ in spacing only."""
    return xxhash.xxh3_128_digest(" ".join(line.split()).encode("utf-8", "surrogatepass"))


def _leaves(depth: int):
    def run(batches):
        for batch in batches:
            ids, places, leaves, digests = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for i, line in enumerate((text or "").split("\n")):
                    words = tokens(line)
                    if words:
                        ids.append(doc_id)
                        places.append(i)
                        leaves.append(leaf(words, depth))
                        digests.append(digest(line))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(places, pa.int32()),
                 pa.array(np.array(leaves, np.uint64).view(np.int64)), pa.array(digests, pa.binary())],
                ["doc_id", "place", "leaf", "digest"])
    return run


def _lines(depth: int):
    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                lines = text.split("\n")
                for i in places:
                    words = tokens(lines[i])
                    rows.append((doc_id, i, leaf(words, depth), " ".join(words)))
            ids, places, leaves, lines = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(places, pa.int32()),
                 pa.array(np.array(leaves, np.uint64).view(np.int64)), pa.array(lines, pa.string())],
                ["doc_id", "place", "leaf", "line"])
    return run


def _cut(batches):
    for batch in batches:
        counts, dropped, texts = [], [], []
        for _, text, places in zip(*(c.to_pylist() for c in batch.columns)):
            lines = (text or "").split("\n")
            gone = set(places or ())
            counts.append(len(lines))
            dropped.append(len(gone))
            texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()),
             pa.array(texts, pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])


def templates(lines: DataFrame, min_docs: int, min_fixed: float) -> DataFrame:
    """(leaf, line, template): the template of each distinct line that has one.

    ``lines`` has the columns doc_id, leaf and line.  Lines of whose tokens less
    than a share ``min_fixed`` is fixed have no template.
    """
    each = stored(lines.select("doc_id", "leaf", "line").distinct().groupBy("leaf", "line").agg(
        F.count("*").alias("docs")), "distinct_lines")
    placed = each.select("leaf", "line", "docs", F.posexplode(F.split("line", " ")).alias("at", "token"))
    fixed = placed.where(F.col("token") != FIELD).groupBy("leaf", "at", "token").agg(
        F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs")
    marked = placed.drop("docs").join(fixed.withColumn("fixed", F.lit(True)), ["leaf", "at", "token"], "left")
    token = F.when(F.col("fixed"), F.col("token")).otherwise(FIELD)
    whole = marked.groupBy("leaf", "line").agg(
        F.array_sort(F.collect_list(F.struct("at", token.alias("token")))).alias("parts"),
        F.avg(F.coalesce(F.col("fixed").cast("double"), F.lit(0.0))).alias("share"))
    return whole.where(F.col("share") >= min_fixed).select(
        "leaf", "line", F.array_join("parts.token", " ").alias("template"))


def in_later_documents(lines: DataFrame, key: list[str], name: str) -> DataFrame:
    """(doc_id, place) of the lines whose key a document with a smaller id has too."""
    shared = lines.groupBy(*key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first < last").drop("last")
    return lines.join(stored(shared, name), key).where("doc_id > first").select("doc_id", "place")


def drop_template_lines(docs: DataFrame, min_docs: int = 10, depth: int = 3, min_fixed: float = 0.5,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines that an earlier document has too, word for word or by their template.

    A token is a fixed part of a template if it recurs at its place in at least
    ``min_docs`` documents.  Lines that differ are copies of one template only if
    a share ``min_fixed`` of their tokens is fixed; tokens with a digit never
    are.  Equal lines need no fixed token.  The document with the smallest id keeps its lines,
    so no content is lost altogether.  Returns (doc_id, n_lines, n_dropped,
    text), one row per input row.  Lines end at a line feed; blank lines stay.
    A null text stays null and counts as one line.  Rows without an id keep all
    their lines.  No two rows may share an id: places in one text would be
    looked up in the other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    named = texts.where("doc_id IS NOT NULL")
    leaves = stored(named.mapInArrow(
        _leaves(depth), "doc_id long, place int, leaf long, digest binary"), "line_leaves")
    repeated = in_later_documents(leaves.select("doc_id", "place", "digest"), ["digest"], "repeated_lines")

    # A leaf of fewer documents has no fixed token.
    busy = leaves.select("doc_id", "leaf").distinct().groupBy("leaf").count().where(F.col("count") >= min_docs)
    busy = stored(busy.select("leaf"), "busy_leaves")
    places = stored(leaves.join(busy, "leaf").groupBy("doc_id").agg(
        F.collect_list("place").alias("places")), "busy_places")
    # What has a row for many a document is merged with the texts at every size, never broadcast.
    lines = stored(named.join(places.hint("merge"), "doc_id").select("doc_id", "text", "places").mapInArrow(
        _lines(depth), "doc_id long, place int, leaf long, line string"), "busy_lines")
    found = lines.join(stored(templates(lines, min_docs, min_fixed), "line_templates"), ["leaf", "line"])
    filled = in_later_documents(found.select("doc_id", "place", "leaf", "template"), ["leaf", "template"],
                                "recurring_templates")

    dropped = stored(repeated.union(filled).groupBy("doc_id").agg(
        F.collect_set("place").alias("places")), "dropped_lines")
    return texts.join(dropped.hint("merge"), "doc_id", "left").select("doc_id", "text", "places").mapInArrow(
        _cut, "doc_id long, n_lines long, n_dropped long, text string")
