"""Intermediate tables and row filters that several corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import storage_root

FOLDER = "daybook_corpus"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000


def new_folder(spark, name: str) -> str:
    """A path below the session's shared checkpoint folder that nothing has used yet."""
    return storage_root(spark, FOLDER, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    Spark also knows the size of what it reads, so it broadcasts a side of a
    join only when that side is small.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` in batches of at most TEXTS_PER_BATCH rows, as texts can be long.

    Both the executor and its Python workers hold whole batches.  Spark reads
    the limit when a result is computed, so it stays set in the session; a lower
    one is kept.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS)) <= TEXTS_PER_BATCH:
        conf.set(BATCH_ROWS, TEXTS_PER_BATCH)
    return docs.mapInArrow(function, schema)


def drop_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in ``dropped`` (one column).

    Rows without an id always stay.
    """
    ids = stored(dropped.select(F.col(dropped.columns[0]).alias("__dropped_id")).distinct(),
                 "dropped")
    return docs.join(ids, docs[id_col] == ids["__dropped_id"], "left_anti")
