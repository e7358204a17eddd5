"""Spark session settings and the shared storage location.

Jobs that store tables (warehouse loads, streaming sinks, checkpoints) write
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder is
shared by all executors, so a lost executor never loses written state.  The
library only reads the setting; it is the caller's job to set it.
"""

from __future__ import annotations

import posixpath
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar days, adaptive execution with
# skew handling, and partition coalescing after shuffles.  A small file-open
# cost lets a feed of a few large files still split across all cores; large
# inputs are split by ``spark.sql.files.maxPartitionBytes`` as usual.
RECOMMENDED_CONF = {
    "spark.sql.files.openCostInBytes": str(1 << 20),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "daybook",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def storage_root(spark: SparkSession, *parts: str) -> str:
    """A folder below the session's shared checkpoint folder.

    A session on a single machine (master ``local``) gets a new folder if it has
    none.  On a cluster that is an error: stored tables must live on storage
    every executor can reach, never on one machine's disk.
    """
    base = checkpoint_dir(spark)
    if not base and re.match(r"local($|\[)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
        base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; stored tables need a shared folder")
    return posixpath.join(base.rstrip("/"), *parts)
