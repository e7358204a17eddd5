"""Select documents that look like a target corpus, by importance resampling.

Two bags of hashed word n-grams model the target texts and the raw corpus.  A
document's importance weight is the ratio of its likelihoods under the two.
Adding Gumbel noise to the log weights and keeping the largest k draws k
documents without replacement, in proportion to their weights (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.shared import map_texts, stored

BUCKETS = 1 << 18
BINS = 1000
FEW = 10_000


def ngram_buckets(text: str | None) -> np.ndarray:
    """The hash bucket of every word and every pair of neighbouring words."""
    words = text.lower().encode("utf-8", "surrogatepass").split() if text else []
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ one[1:]
    return (np.concatenate([one, two * np.uint64(0xD6E8FEB86659FD93)]) >> np.uint64(46)).astype(np.int64)


def half(text: str | None) -> int:
    """Which half of the corpus a text is in; copies share one."""
    return xxhash.xxh3_64_intdigest((text or "").encode("utf-8", "surrogatepass")) & 1


def _counts(batches):
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            buckets = ngram_buckets(text)
            if len(buckets) > BUCKETS // 8:
                total[half(text)] += np.bincount(buckets, minlength=BUCKETS)
            else:
                np.add.at(total[half(text)], buckets, 1)
    total = total.ravel()
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """n-grams in each bucket, for both halves of a one-column frame."""
    out = np.zeros(2 * BUCKETS)
    sums = map_texts(texts, _counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frame = sums.toPandas()  # at most 2 * BUCKETS rows
    out[frame["bucket"]] = frame["n"]
    return out.reshape(2, BUCKETS)


def log_ratio(target: np.ndarray, raw: np.ndarray, prior: float = 5.0) -> np.ndarray:
    """log p(bucket | target) - log p(bucket | raw), shrunk to 0 where there is little to tell by.

    The evidence is the target's count against the count expected of raw text;
    ``prior`` is how many expected n-grams weigh as much as the belief that
    both are the same.
    """
    expected = raw * (target.sum() / max(raw.sum(), 1.0))
    return np.log((target + prior) / (expected + prior))


def kth_largest(keys: DataFrame, k: int) -> tuple[float, int]:
    """The k-th largest value of ``key`` and how many rows that share it are still due.

    Each pass counts rows in bins and goes on within the bin that holds the
    k-th, until few values are left.
    """
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    inside = F.lit(True)
    while True:
        part = keys.where(inside)
        width = (high - low) / BINS
        if width <= 0 or part.count() <= FEW:
            values = part.groupBy("key").count().orderBy(F.desc("key")).limit(FEW).collect()
            for key, n in values:
                if k <= n:
                    return key, k
                k -= n
        bins = part.groupBy(F.least(F.floor((F.col("key") - low) / width), F.lit(BINS - 1)).alias("b")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
        for b in sorted(bins, key=lambda r: -r["b"]):
            if k <= b["n"]:
                low, high = b["low"], b["high"]
                inside = F.col("key").between(low, high)
                break
            k -= b["n"]


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 1, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Draw a ``share`` of the documents, in proportion to their importance weights.

    ``target`` has one column of texts to resemble.  Returns (doc_id,
    log_weight, key, kept), one row per document; ``key`` is the log weight
    with noise.  A null or empty text gives no evidence and has the log weight 0.
    Rows that share the last key are kept together.
    """
    raw = bucket_counts(docs.select(F.col(text_col).cast("string"))).sum(axis=0)
    like = bucket_counts(target)
    # Each text is weighed by the other half's target model, which has not seen it.
    ratios = np.stack([log_ratio(like[1], raw), log_ratio(like[0], raw)]).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)  # 2 * BUCKETS numbers

    def weigh(batches):
        for batch in batches:
            weights = [float(shared.value[half(text)][ngram_buckets(text)].sum())
                       for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())],
                                             ["doc_id", "log_weight"])

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keys = stored(map_texts(slim, weigh, "doc_id long, log_weight double")
                  .withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "resampling_keys")
    k = round(share * keys.count())
    if k == 0:
        return keys.withColumn("kept", F.lit(False))
    return keys.withColumn("kept", F.col("key") >= kth_largest(keys, k)[0])
