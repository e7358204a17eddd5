"""Date-partitioned Parquet tables: validated writes that replace requested dates only.

* NOT NULL columns are checked inside the write plan (``raise_error``): a
  violating row fails the write job, and a failed job never commits, so the
  table keeps its previous contents.  No extra pass over the data is needed.
* Dates present in the new rows replace their partitions (dynamic partition
  overwrite); other stored dates are untouched.
* Rows are gathered by date before they are written and sorted by account, so a
  date has one file, or several of a fitting size, and not one from every task.
* A date can also have a rewritten copy in another folder (:func:`use_copies`).
  A small log says which copy readers get, so they change over at once and never
  find a date missing or doubled; loading a date again ends the use of its copy.
* Rows per requested date are counted while writing (``observe``); a
  requested date that came out empty is cleared with a static
  ``INSERT OVERWRITE ... PARTITION`` of no rows, so stale rows never survive.
* Keyed tables (one row per key) are merged by rewriting only the hash
  buckets the new rows touch, from a checkpointed merge result.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.dates import as_date


class NotNullViolation(RuntimeError):
    """A required column holds NULL; the write was not committed."""


def require_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Pass rows through, failing the job on the first NULL in a required column."""
    checked = []
    required = set(columns)
    for name in df.columns:
        col = F.col(name)
        if name in required:
            col = F.when(col.isNull(), F.raise_error(
                F.lit(f"NOT NULL column {table}.{name} holds NULL"))).otherwise(col).alias(name)
        checked.append(col)
    return df.select(*checked)


def _catalog_name(path: str) -> str:
    return "daybook_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def register(spark: SparkSession, path: str, schema: T.StructType, partition_column: str) -> str:
    """Register the folder as a catalog table (session scope) and return its name."""
    name = _catalog_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
                  f"PARTITIONED BY ({partition_column}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def table_schema(df: DataFrame, partition_column: str) -> T.StructType:
    """Schema with the partition column last, as Parquet tables store it."""
    fields = [f for f in df.schema.fields if f.name != partition_column]
    fields += [f for f in df.schema.fields if f.name == partition_column]
    return T.StructType(fields)


def write_dates(spark: SparkSession, df: DataFrame, path: str, partition_column: str,
                dates, required: list[str], table: str,
                add_load_timestamp: bool = True, full_refresh: bool = False,
                sort_by=("account_id_hashed",), gathered: bool = False) -> dict:
    """Replace the stored partitions of ``dates`` with the rows of ``df``.

    With ``full_refresh`` all other partitions are emptied as well, once the new
    rows are stored; a refused load leaves the table as it was.
    Returns the number of rows written per requested date.  Files are sorted by
    ``sort_by``, as far as ``df`` has those columns.  With ``gathered`` the rows of a
    date lie together already, as in a stored table or a gathered snapshot, and are
    not shuffled again.
    """
    dates = sorted({as_date(d) for d in dates})
    rows = df.where(F.col(partition_column).isin(dates))
    if add_load_timestamp:
        rows = rows.withColumn("load_timestamp", F.current_timestamp())
    rows = require_not_null(rows, required, table)
    counts = Observation(f"rows_{table}")
    observed = rows.observe(counts, *[
        F.count_if(F.col(partition_column) == F.lit(d)).alias(d.isoformat()) for d in dates])
    columns = [c for c in observed.columns if c != partition_column] + [partition_column]
    ordered = observed.select(*columns)
    if not gathered:  # Spark joins small dates in one task and splits large ones over several.
        ordered = ordered.hint("rebalance", partition_column)
    ordered = ordered.sortWithinPartitions(partition_column, *[c for c in sort_by if c in columns])
    # Most of a row is hashed ids, which only a codec with entropy coding makes smaller.
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(partition_column).parquet(path))
    written = {as_date(k): int(v) for k, v in counts.get.items()}
    empty = [d for d in dates if written.get(d, 0) == 0]
    if full_refresh:
        stored = read_dates(spark, path, table_schema(ordered, partition_column), partition_column)
        empty += [r[0] for r in stored.select(partition_column).distinct().collect() if r[0] not in dates]
    schema = table_schema(ordered, partition_column)
    clear_dates(spark, path, schema, partition_column, empty)
    replaced = set(current_copies(spark, path)) & {*dates, *empty}
    if replaced:
        use_copies(spark, path, sorted(replaced), None)
    return written


def clear_dates(spark: SparkSession, path: str, schema: T.StructType, partition_column: str, dates) -> None:
    """Empty the partitions of ``dates`` in a folder."""
    if dates:
        name = register(spark, path, schema, partition_column)
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                            for f in schema.fields if f.name != partition_column)
    for day in dates:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_column} = "
                  f"DATE'{day.isoformat()}') SELECT {columns} WHERE false")


def _copies_log(path: str) -> str:
    return path.rstrip("/") + "_copies/log"


def use_copies(spark: SparkSession, path: str, dates, folder: str | None) -> None:
    """From now on read ``dates`` from ``folder``, or from the table's own folder if None."""
    rows = spark.createDataFrame([(d, folder) for d in dates], "day date, folder string")
    (rows.coalesce(1).withColumn("logged_at", F.current_timestamp())
     .write.mode("append").parquet(_copies_log(path)))


def copies_log(spark: SparkSession, path: str) -> list:
    """All (day, folder) entries so far, oldest first; a few for each date."""
    if not path_exists(spark, _copies_log(path)):
        return []
    log = spark.read.schema("day date, folder string, logged_at timestamp").parquet(_copies_log(path))
    return [(r.day, r.folder) for r in log.orderBy("logged_at").collect()]


def current_copies(spark: SparkSession, path: str) -> dict:
    """The folder of each date that is read from a copy."""
    return {day: folder for day, folder in dict(copies_log(spark, path)).items() if folder}


def read_dates(spark: SparkSession, path: str, schema: T.StructType,
               partition_column: str, start=None, end=None) -> DataFrame:
    """Read a stored table with its declared schema, pruned to ``[start, end]``."""
    df = spark.read.schema(schema).parquet(path)
    copies = current_copies(spark, path)
    if copies:
        df = df.where(~F.col(partition_column).isin(list(copies)))
    for folder in sorted(set(copies.values())):
        days = [d for d, f in copies.items() if f == folder]
        df = df.unionByName(spark.read.schema(schema).parquet(folder).where(F.col(partition_column).isin(days)))
    if start is not None:
        df = df.where(F.col(partition_column) >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col(partition_column) <= F.lit(as_date(end)))
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored folder exists (through the cluster's file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def merge_by_key(spark: SparkSession, updates: DataFrame, path: str, keys: list[str],
                 buckets: int = 64, bucket_by: list[str] | None = None) -> None:
    """Insert or replace rows by key in a keyed table stored in hash buckets.

    Only the buckets the updates touch are rewritten.  The merge result is
    checkpointed to the session's shared checkpoint folder first, which cuts
    its lineage from the stored table, so the table can then be overwritten.
    Merging the same updates twice leaves the same table.  ``bucket_by``
    (default: the keys) chooses the columns that place a row in a bucket, so
    that, for example, all rows of one day share a bucket.
    """
    placed_by = bucket_by or keys
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in placed_by]), F.lit(buckets)).cast("int")
    incoming = updates.withColumn("bucket", bucket)
    if path_exists(spark, path):
        stored = spark.read.schema(incoming.schema).parquet(path)
        touched = incoming.select("bucket").distinct()
        kept = (stored.join(F.broadcast(touched), "bucket", "left_semi")
                .join(incoming.select(*keys), keys, "left_anti"))
        merged = kept.unionByName(incoming)
    else:
        merged = incoming
    merged = merged.checkpoint(eager=True)
    (merged.repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed table without its bucket column."""
    return spark.read.parquet(path).drop("bucket")


def subfolder(root: str, *parts: str) -> str:
    return posixpath.join(root.rstrip("/"), *parts)
