"""Find benchmark items inside long documents, by size-partitioned MinHash containment.

An item is held to be in a document when the document has at least a share
``containment`` of the item's word shingles.  Long documents drown a short item
in any sketch of their own, so the sketch is the item's: its smallest shingle
hashes.  Items are partitioned by size, and the size fixes how many hashes are
kept: one more than the shingles an item of that size may lack.  A document
with enough of an item's shingles must then have one of the kept ones, so the
search misses nothing.  Every candidate is verified on the words themselves.

All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybook.llm.shared import stored

SEPARATORS = r"[^\p{L}\p{N}\p{M}]+"


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.array_remove(F.split(F.lower(text), SEPARATORS), "")


def shingles(w: Column, size: int, one) -> Column:
    """``one`` of every ``size`` consecutive words; of all words if there are fewer."""
    starts = F.sequence(F.lit(0), F.size(w) - size)
    return (F.when(F.size(w) >= size,
                   F.transform(starts, lambda i: one(*[w[i + j] for j in range(size)])))
            .when(F.size(w) > 0, F.array(one(F.array_join(w, " ")))))


def joined(*parts: Column) -> Column:
    return F.concat_ws(" ", *parts)


def kept_hashes(n: Column, containment: float) -> Column:
    """How many of an item's smallest hashes to keep, by the size partition of its n shingles.

    Partitions end at powers of two.  An item of n shingles may lack
    n - ceil(containment * n) of them.
    """
    upper = F.pow(F.lit(2.0), F.ceil(F.log2(n.cast("double"))))
    return F.floor(upper * (1 - containment) + 1e-9) + 1


def find_contamination(docs: DataFrame, items: DataFrame, shingle_words: int = 5,
                       containment: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item.

    Returns (doc_id, item_id, same_items, n_shingles, n_shared, containment),
    one row per document and item found.  Case, punctuation and white space do
    not count.  Items with the same words are searched for once, and each has
    its own row in the result; ``same_items`` is their number.  Items may share an id.  A text of fewer
    words than a shingle has one shingle, all its words; one without words, or
    a null text, matches nothing.  Rows without an id are not searched.
    """
    bench = (items.select(F.col(item_id_col).alias("item_id"), words(F.col(item_text_col)).alias("w"))
             .groupBy("w").agg(F.count("*").alias("same_items"), F.collect_set("item_id").alias("same_ids"))
             .where(F.size("w") > 0))
    # Items are told apart by their words, as several may share an id.
    bench = stored(bench.select(F.sha2(F.array_join("w", " "), 256).alias("item"), "same_items", "same_ids", F.array_distinct(
        shingles(F.col("w"), shingle_words, joined)).alias("grams"), F.array_distinct(
        shingles(F.col("w"), shingle_words, F.xxhash64)).alias("hashes")), "bench_items")
    smallest = Window.partitionBy("item").orderBy("hash")
    sketch = (bench.select("item", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
              .withColumn("rank", F.row_number().over(smallest))
              .where(F.col("rank") <= kept_hashes(F.col("n"), containment)))
    sketch = stored(sketch.select("hash", "item"), "bench_sketch")

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(
        "doc_id IS NOT NULL")
    split = texts.select("doc_id", words(F.col("text")).alias("w"))
    probes = split.select("doc_id", F.explode(shingles(F.col("w"), shingle_words, F.xxhash64)).alias("hash"))
    candidates = stored(probes.join(sketch, "hash").select("doc_id", "item").distinct(),
                        "bench_candidates")

    found = (split.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
             .select("doc_id", shingles(F.col("w"), shingle_words, joined).alias("have"))
             .join(candidates, "doc_id").join(bench.drop("same_ids"), "item"))
    shared = F.size(F.array_intersect("grams", "have"))
    pairs = (found.select("doc_id", "item", "same_items",
                          F.size("grams").alias("n_shingles"), shared.alias("n_shared"))
             .where(F.col("n_shared") >= F.col("n_shingles") * containment - 1e-9))
    members = bench.select("item", F.explode("same_ids").alias("item_id"))
    return pairs.join(members, "item").select(
        "doc_id", "item_id", "same_items", "n_shingles", "n_shared",
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
