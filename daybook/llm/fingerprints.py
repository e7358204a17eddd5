"""64-bit SimHash fingerprints of whole texts over word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.shared import map_texts

HASH_SEED = 42
ROWS_PER_COUNT = 1 << 14
ROWS_AT_ONCE = 256


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text as an unsigned 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Every occurrence of a shingle counts.  A text with fewer words than a
    shingle has one shingle, its whole word sequence; one without words has
    the fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, ROWS_PER_COUNT):
        part = hashes[at:at + ROWS_PER_COUNT].view(np.uint8)
        bits = np.unpackbits(part, bitorder="little").reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, fp): the SimHash of every text, as a signed long with the same bits."""

    def hashed(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                fps = np.fromiter((simhash(t, shingle_words) for t in part.column(1).to_pylist()),
                                  np.uint64, part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(fps.view(np.int64))],
                                                 ["doc_id", "fp"])

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    return map_texts(slim, hashed, "doc_id long, fp long")
