"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, source_dir) and returns the rows it keeps, with
all their columns; the last returns the token ids.  ``run`` writes every
stage's result to the shared folder before the next one reads it, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (decontamination, exact_duplicates, language, near_duplicates,
                         sentencepiece_codec)
from daybook.llm.queries import table, tokenizer_file
from daybook.llm.shared import drop_ids, stored


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    If no document is labelled with a language, there is none to learn, and
    every text with a letter stays.
    """
    model = language.train(docs.where(F.col("lang") != language.UNKNOWN))
    if not model["families"]:
        return drop_ids(docs, language.without_letter(docs))
    predicted = language.predict(docs, model)
    return drop_ids(docs, predicted.where(F.col("lang_pred") == language.UNKNOWN))


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return drop_ids(docs, exact_duplicates.exact_duplicates(docs).where("NOT kept"))


def distinct_content(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs, shingle_words=3, max_bits=3)
    return drop_ids(docs, groups.where("doc_id <> component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_ids(docs, decontamination.find_contamination(docs, table(spark, source_dir, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode what is left with SentencePiece, with every result checked."""
    return sentencepiece_codec.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_content),
    ("decontamination", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
