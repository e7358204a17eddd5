"""The corpus operators with production parameters, over a folder of corpus tables.

Each function takes (spark, source_dir) and returns the operator's whole
result.  The folder holds ``documents``, ``benchmark``, ``labels`` and
``pages``, each a Parquet file or folder named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (collocations, decontamination, exact_duplicates, language, line_templates,
                         near_duplicates, repeated_bytes, repeated_passages, resampling,
                         sentencepiece_codec, token_files, url_filter)
from daybook.llm.shared import new_folder

END_OF_DOCUMENT = 2
TARGET_TEXTS = 20_000
URL_RULES = {"net/": url_filter.BLOCK, "example.net/en/": url_filter.ALLOW,
             "example.com/de/": url_filter.BLOCK, "org/fr/": url_filter.ALLOW}


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """A tokenizer file's bytes; its folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_file_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as token files and return every document's place and checksum in them."""
    manifest = token_files.write_token_files(
        table(spark, source_dir, "documents"), new_folder(spark, "token_files"),
        tokenizer_file("byte_bpe_50k.json").decode(), END_OF_DOCUMENT)
    return token_files.read_token_files(manifest)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items."""
    return decontamination.find_contamination(table(spark, source_dir, "documents"),
                                              table(spark, source_dir, "benchmark"))


def sentencepiece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked for parity and round trip."""
    return sentencepiece_codec.encode_documents(table(spark, source_dir, "documents"),
                                                tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicates(table(spark, source_dir, "documents"),
                                           shingle_words=3, max_bits=3)


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one also has."""
    return repeated_passages.remove_repeated_passages(
        table(spark, source_dir, "documents"), window=50).drop("kept_text")


def held_out(doc_id: Column) -> Column:
    """One row in four, by a checksum of its id, is kept from the language models."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = table(spark, source_dir, "documents")
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    return language.predict(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which document with an equal text stays."""
    return exact_duplicates.exact_duplicates(table(spark, source_dir, "documents"))


def template_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without lines that fill in a template found across documents."""
    return line_templates.drop_template_lines(table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page's URL.

    A page's URL ends in the number of the document it shows, so a URL is
    labelled as unwanted where that document is of low quality or toxic.
    """
    pages, labels = table(spark, source_dir, "pages"), table(spark, source_dir, "labels")
    shown = F.expr("try_cast(regexp_extract(url, '/([0-9]+)[^/]*/?$', 1) AS bigint)")
    labelled = pages.select("url", shown.alias("doc_id")).join(labels, "doc_id").select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    return url_filter.judge(pages, URL_RULES, labelled)


def quality_resample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw the documents that resemble good ones.

    Good are documents labelled as of high quality and not toxic; at most
    TARGET_TEXTS of them, picked by a hash of their ids, make the target.  The
    share to draw is that of good documents among the labelled ones.
    """
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.agg(F.avg(good.cast("double"))).first()[0] or 0.0
    picked = labels.where(good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_TEXTS).select("doc_id")
    target = docs.join(F.broadcast(picked), "doc_id", "left_semi").select("text")
    return resampling.resample(docs, target, share)


def collocation_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.collocations(table(spark, source_dir, "documents"), min_count=30, top=2000)


def repeated_byte_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and digest of every document without the strings of 400 bytes that occur more than once."""
    return repeated_bytes.remove_repeated_bytes(table(spark, source_dir, "documents"), window=400).selectExpr(
        "doc_id", "n_bytes", "n_bytes - length(kept) AS n_removed", "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256")
