"""Exact duplicates, found by a streaming job with keyed state on disk.

Arriving documents are reduced to (digest, doc_id, source file) and read as a
stream.  For every digest the state store (RocksDB, on the executors' disks,
backed up to the shared folder) keeps the digest, the smallest doc_id, the file
that holds it and a count.  State never expires: with a lasting ``state_dir``, a
copy is found however many deliveries after its original it comes.  Digests
alone decide nothing: the full bytes of all texts with one digest are compared as
well, those of earlier deliveries included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.shared import new_folder, stored
from daybook.plans.store import path_exists

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# An open store holds some MB of disk; with a few large batches, stores need not stay open.
STREAM_CONF = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB,
               "spark.sql.streaming.stateStore.unloadOnCommit": "true"}
ARRIVAL = "digest binary, doc_id long, file string, delivery string"
FIRST = "struct<delivery: string, missing: boolean, doc_id: long, file: string>"


def normalised(text: Column) -> Column:
    """Every run of ASCII white space becomes one space; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _first():
    """The row that stays: the earliest delivery, then the smallest id; rows without an id come last."""
    return F.min(F.struct("delivery", F.col("doc_id").isNull().alias("missing"), "doc_id", "file")).alias("first")


def first_seen(spark, root: str) -> DataFrame:
    """(digest, first, group_size): the state after all arrivals below ``root``, of which the new ones are read."""
    stream = spark.readStream.schema(ARRIVAL).parquet(f"{root}/arrivals")
    seen = stream.groupBy("digest").agg(_first(), F.count("*").alias("group_size"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/emitted/batch={batch_id}")

    before = {key: spark.conf.get(key) for key in STREAM_CONF}
    for key, value in STREAM_CONF.items():
        spark.conf.set(key, value)
    try:
        query = (seen.writeStream.outputMode("update").foreachBatch(emit)
                 .option("checkpointLocation", f"{root}/state").trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    query.awaitTermination()
    updates = spark.read.schema(f"digest binary, first {FIRST}, group_size long, batch int").parquet(f"{root}/emitted")
    # A later batch holds the newer state of a digest, and so the larger group.
    return updates.groupBy("digest").agg(F.min("first").alias("first"), F.max("group_size").alias("group_size"))


def _finished(spark, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


def _known_texts(texts: DataFrame, state_dir: str, delivery: str) -> DataFrame:
    """Store this delivery's distinct texts, and return the earlier ones whose digest it has too."""
    spark, folder = texts.sparkSession, f"{state_dir}/texts"
    own = f"{folder}/delivery={delivery}"
    if not _finished(spark, own):
        texts.groupBy("digest", "text").agg(_first(), F.count("*").alias("group_size")).write.mode(
            "overwrite").parquet(own)
    known = spark.read.schema(f"digest binary, text string, first {FIRST}, group_size long, delivery string").parquet(folder)
    earlier = known.where(F.col("delivery") < delivery).drop("delivery")
    return earlier.join(known.where(F.col("delivery") == delivery).select("digest").distinct(), "digest", "left_semi")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest=sha256, state_dir: str | None = None, delivery: str = "0") -> DataFrame:
    """Tell for every document which document with an equal text stays.

    Returns (doc_id, keep_id, group_size, kept, text_sha256, keep_file).  Texts
    are equal when they match byte for byte once runs of ASCII white space are
    one space; null counts as empty.  The smallest doc_id stays.  A row without
    an id is kept only if no equal text has an id.  Ids must be unique: rows that
    repeat both id and text are kept or dropped together.

    With a ``state_dir`` on shared storage, the documents also meet all earlier
    deliveries: what arrived first stays, whatever its id.  Each ``delivery``
    needs a name that sorts after those before it.  The same name with the same
    documents continues a call that stopped, and counts nothing twice.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        normalised(F.col(text_col)).alias("text"),
                        F.input_file_name().alias("file"))
    texts = texts.select(digest(F.col("text")).alias("digest"), "doc_id", "text", "file",
                         F.lit(delivery).alias("delivery"))
    root = state_dir or new_folder(spark, "dedup")
    arrivals = f"{root}/arrivals/delivery={delivery}"
    if not _finished(spark, arrivals):
        texts.select("digest", "doc_id", "file").write.mode("overwrite").parquet(arrivals)
    seen = stored(first_seen(spark, root), "dedup_seen")

    # Texts that share a digest but not their bytes.  Copies merge before the shuffle.
    known = stored(_known_texts(texts, root, delivery), "dedup_known") if state_dir else None
    compared = texts.select("digest", "text")
    if known:
        compared = compared.unionByName(known.select("digest", "text"))
    differing = stored(compared.distinct().groupBy("digest").count().where("count > 1").select("digest"),
                       "dedup_differing")
    rows = spark.read.schema("digest binary, doc_id long").parquet(arrivals)
    if not differing.isEmpty():
        # Such texts form groups of their own, by their full bytes.
        clashing = texts.join(differing, "digest", "left_semi")
        groups = clashing.groupBy("digest", "text").agg(_first(), F.count("*").alias("group_size"))
        if known:
            groups = groups.unionByName(known).groupBy("digest", "text").agg(
                F.min("first").alias("first"), F.sum("group_size").alias("group_size"))
        apart = clashing.select("digest", "doc_id", "text").join(groups, ["digest", "text"]).select(
            "doc_id", "first", "group_size", F.sha2("text", 256).alias("text_sha256"))
        rows = rows.join(differing, "digest", "left_anti")
    found = rows.join(seen, "digest").select("doc_id", "first", "group_size",
                                             F.lower(F.hex("digest")).alias("text_sha256"))
    if not differing.isEmpty():
        found = found.unionByName(apart)
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("first.delivery") == delivery)
    return found.select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", stays.alias("kept"),
                        "text_sha256", F.col("first.file").alias("keep_file"))
