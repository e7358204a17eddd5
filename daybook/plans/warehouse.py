"""Warehouse loads: the four date-partitioned tables, in dependency order.

A load computes the snapshot for its dates and stores it first, then reads it
back (partition-pruned) to derive the metrics, the KPI and the transaction
fact, so the expensive window pass runs once per load.  Every write replaces
only the requested dates (see :mod:`daybook.plans.store`), so reruns are
idempotent and other stored dates survive.  A progress log records which
dates of which tables finished, which lets an interrupted backfill resume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.dates import as_date
from daybook.operators import fact, kpi, metrics, snapshot, views
from daybook.operators.snapshot import AS_WRITTEN, CORRECTED, report_days
from daybook.plans import store
from daybook.sources import schemas
from daybook.sources.ingest import ACCOUNT, CleanSources

TABLES = ["dim_accounts", "dim_account_metrics_daily", "fact_7d_active_users",
          "fact_account_trans_daily"]

PROGRESS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("partition_date", T.DateType()),
    T.StructField("semantics", T.StringType()),
    T.StructField("done", T.BooleanType()),
    T.StructField("logged_at", T.TimestampType()),
])

_BASE_SCHEMAS = {
    "dim_accounts": schemas.DIM_ACCOUNTS,
    "dim_account_metrics_daily": schemas.DIM_ACCOUNT_METRICS_DAILY,
    "fact_7d_active_users": schemas.FACT_7D_ACTIVE_USERS,
    "fact_account_trans_daily": schemas.FACT_ACCOUNT_TRANS_DAILY,
}


def stored_schema(table: str, semantics: str) -> T.StructType:
    """Schema of a stored table: its columns, the load time, the partition column last."""
    fields = list(_BASE_SCHEMAS[table].fields)
    if table == "dim_accounts" and semantics == CORRECTED:
        fields.append(T.StructField("last_closed_ts", T.TimestampType()))
    fields.append(T.StructField("load_timestamp", T.TimestampType()))
    part = schemas.PARTITION_COLUMN[table]
    return T.StructType([f for f in fields if f.name != part]
                        + [f for f in fields if f.name == part])


@dataclass(frozen=True)
class Warehouse:
    """Location of the four stored tables of one semantics, and of the progress log."""

    root: str
    semantics: str = AS_WRITTEN

    def path(self, table: str) -> str:
        suffix = "" if self.semantics == AS_WRITTEN else "_corrected"
        return store.subfolder(self.root, table + suffix)

    @property
    def progress_path(self) -> str:
        return store.subfolder(self.root, "_progress")

    def read(self, spark: SparkSession, table: str, start=None, end=None) -> DataFrame:
        return store.read_dates(spark, self.path(table), stored_schema(table, self.semantics),
                                schemas.PARTITION_COLUMN[table], start, end)


def _record_progress(spark: SparkSession, warehouse: Warehouse, tables, dates, done=True) -> None:
    rows = [(table, d, warehouse.semantics, done) for table in tables for d in dates]
    (spark.createDataFrame(rows, "table_name string, partition_date date, semantics string, done boolean")
     .withColumn("logged_at", F.current_timestamp())
     .write.mode("append").parquet(warehouse.progress_path))


def finished_dates(spark: SparkSession, warehouse: Warehouse) -> dict[str, set]:
    """Dates whose last load each table finished, from the progress log (a few rows per date)."""
    if not store.path_exists(spark, warehouse.progress_path):
        return {t: set() for t in TABLES}
    log = (spark.read.schema(PROGRESS_SCHEMA).parquet(warehouse.progress_path)
           .where(F.col("semantics") == warehouse.semantics)
           .groupBy("table_name", "partition_date").agg(F.max_by("done", "logged_at").alias("done"))
           .where("done").collect())
    out = {t: set() for t in TABLES}
    for row in log:
        out.setdefault(row.table_name, set()).add(row.partition_date)
    return out


def load_snapshot(spark: SparkSession, clean: CleanSources, warehouse: Warehouse, dates,
                  **partials) -> dict:
    """Compute and store the snapshot of ``dates``; returns rows written per date.

    All four tables count as unfinished on these dates until they are loaded
    again, so a run that stops half-way is resumed from here.
    """
    semantics = warehouse.semantics
    listed = report_days(days=dates)
    _record_progress(spark, warehouse, TABLES, listed, done=False)
    contiguous = len(listed) == (listed[-1] - listed[0]).days + 1
    snap = snapshot.account_snapshots(clean, listed[0], listed[-1], semantics,
                                      days=None if contiguous else listed, gathered=True, **partials)
    written = store.write_dates(spark, snap, warehouse.path("dim_accounts"), "metric_date",
                                listed, schemas.REQUIRED_COLUMNS["dim_accounts"],
                                "dim_accounts", gathered=True)
    _record_progress(spark, warehouse, ["dim_accounts"], listed)
    return written


def load_dependents(spark: SparkSession, clean: CleanSources, warehouse: Warehouse,
                    dates, tables=TABLES, full_refresh: bool = False) -> None:
    """Store metrics, KPI and fact of ``dates`` from the stored snapshot.

    ``tables`` limits which of them; after a ``full_refresh`` a table holds
    these dates only.
    """
    semantics = warehouse.semantics
    listed = report_days(days=dates)
    snap = warehouse.read(spark, "dim_accounts").where(F.col("metric_date").isin(listed))
    outputs = {
        "dim_account_metrics_daily": metrics.account_metrics_daily(snap, semantics),
        "fact_7d_active_users": kpi.active_users_7d(spark, snap, semantics=semantics,
                                                    days=listed),
        "fact_account_trans_daily": fact.transaction_fact(
            clean.transactions, snap, listed[0], listed[-1], semantics).where(
                F.col("trans_date").isin(listed)),
    }
    for table in (t for t in outputs if t in tables):
        part = schemas.PARTITION_COLUMN[table]
        store.write_dates(spark, outputs[table], warehouse.path(table), part, listed,
                          schemas.REQUIRED_COLUMNS[table], table, full_refresh=full_refresh,
                          gathered=table == "dim_account_metrics_daily")
        _record_progress(spark, warehouse, [table], listed)


def load_dates(spark: SparkSession, clean: CleanSources, warehouse: Warehouse, dates) -> None:
    """Load all four tables for ``dates``, snapshot first."""
    load_snapshot(spark, clean, warehouse, dates)
    load_dependents(spark, clean, warehouse, dates)


def load_table(spark: SparkSession, clean: CleanSources, warehouse: Warehouse, table: str, start,
               end) -> DataFrame:
    """Store one table for a range, from the stored snapshot, and read the range back.

    The metrics table is emptied first and then holds the range only; the other
    tables keep their other dates.
    """
    listed = report_days(start, end)
    load_snapshot(spark, clean, warehouse, listed)
    load_dependents(spark, clean, warehouse, listed, [table],
                    full_refresh=table == "dim_account_metrics_daily")
    columns = (snapshot.snapshot_columns(warehouse.semantics) if table == "dim_accounts"
               else _BASE_SCHEMAS[table].names)
    return warehouse.read(spark, table, start, end).select(*columns)


def partition_counts(spark: SparkSession, warehouse: Warehouse, start, end) -> DataFrame:
    """Rows per stored table and partition date in ``[start, end]``, read back."""
    parts = []
    for table in TABLES:
        if not store.path_exists(spark, warehouse.path(table)):
            continue
        part = schemas.PARTITION_COLUMN[table]
        parts.append(warehouse.read(spark, table, start, end)
                     .groupBy(F.col(part).alias("partition_date"))
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(table).alias("table_name"), "partition_date", "row_count"))
    if not parts:
        return spark.createDataFrame([], "table_name string, partition_date date, row_count long")
    out = parts[0]
    for part_df in parts[1:]:
        out = out.unionByName(part_df)
    return out


def backfill(spark: SparkSession, clean: CleanSources, warehouse: Warehouse, start,
             end) -> DataFrame:
    """Load ``[start, end]`` and report what each stored partition holds."""
    load_dates(spark, clean, warehouse, report_days(start, end))
    return partition_counts(spark, warehouse, start, end)


def refresh_day(spark: SparkSession, clean: CleanSources, warehouse: Warehouse,
                day) -> DataFrame:
    """Refresh one run date in all four tables; other dates stay as stored."""
    day = as_date(day)
    load_dates(spark, clean, warehouse, [day])
    return partition_counts(spark, warehouse, day, day)


def resume_backfill(spark: SparkSession, clean: CleanSources, warehouse: Warehouse, start,
                    end) -> DataFrame:
    """Finish an interrupted backfill: reload every date some table did not finish.

    Dates all four tables finished are skipped and stay untouched; a partly
    written partition is replaced whole, so no row is stored twice.
    """
    done = finished_dates(spark, warehouse)
    wanted = report_days(start, end)
    missing = [d for d in wanted if not all(d in done.get(t, set()) for t in TABLES)]
    if missing:
        load_dates(spark, clean, warehouse, missing)
    return partition_counts(spark, warehouse, start, end)


def _reload(spark: SparkSession, clean: CleanSources, warehouse: Warehouse, dates) -> None:
    """Load the snapshot of ``dates`` again, and those of its derived tables that are stored."""
    load_snapshot(spark, clean, warehouse, dates)
    derived = [t for t in TABLES if t != "dim_accounts" and store.path_exists(spark, warehouse.path(t))]
    if derived:
        load_dependents(spark, clean, warehouse, dates, derived)


def reload_after_late_transactions(spark: SparkSession, clean: CleanSources,
                                   warehouse: Warehouse, late_rows: DataFrame) -> list:
    """Recompute stored snapshot dates that late transaction rows can change.

    A transaction dated ``t`` changes snapshot values from ``t`` on, so every
    stored date from the earliest late date to the last stored date is
    replaced; earlier partitions are left untouched.  Returns the dates reloaded.
    """
    earliest = late_rows.agg(F.min("date").alias("d")).collect()[0].d
    if earliest is None:
        return []
    stored = warehouse.read(spark, "dim_accounts").agg(
        F.min("metric_date").alias("lo"), F.max("metric_date").alias("hi")).collect()[0]
    if stored.hi is None or earliest > stored.hi:
        return []
    dates = report_days(max(earliest, stored.lo), stored.hi)
    _reload(spark, clean, warehouse, dates)
    return dates


def _snapshot_changes(stored: DataFrame, fresh: DataFrame, columns: list[str]) -> DataFrame:
    """Dates on which stored and fresh rows differ in ``columns`` (or exist on one side)."""
    key = ["metric_date", ACCOUNT]
    left = stored.select(*key, F.struct(*columns).alias("_old"))
    right = fresh.select(*key, F.struct(*columns).alias("_new"))
    joined = left.join(right, key, "full_outer")
    differs = ~F.col("_old").eqNullSafe(F.col("_new"))
    return joined.where(differs).select("metric_date").distinct()


def reload_after_late_events(spark: SparkSession, clean: CleanSources, warehouse: Warehouse,
                             late_events: DataFrame) -> list:
    """Rewrite every stored snapshot date that late lifecycle events change.

    As written, lifecycle counts depend on all of an account's events, so a
    late event may change dates before it.  The affected accounts' rows are
    recomputed for all stored dates and compared with the stored rows; every
    date with a difference is then reloaded in full.  Returns those dates.
    """
    accounts = late_events.select(ACCOUNT).distinct()
    bounds = warehouse.read(spark, "dim_accounts").agg(
        F.min("metric_date").alias("lo"), F.max("metric_date").alias("hi")).collect()[0]
    if bounds.hi is None:
        return []
    affected = CleanSources(
        accounts=clean.accounts.join(accounts, ACCOUNT, "left_semi"),
        closures=clean.closures.join(accounts, ACCOUNT, "left_semi"),
        reopenings=clean.reopenings.join(accounts, ACCOUNT, "left_semi"),
        transactions=clean.transactions.join(accounts, ACCOUNT, "left_semi"))
    columns = snapshot.snapshot_columns(warehouse.semantics)[2:]
    fresh = snapshot.account_snapshots(affected, bounds.lo, bounds.hi, warehouse.semantics)
    stored = (warehouse.read(spark, "dim_accounts", bounds.lo, bounds.hi)
              .join(accounts, ACCOUNT, "left_semi"))
    changed = sorted(r.metric_date for r in
                     _snapshot_changes(stored, fresh, columns).collect())
    if changed:
        _reload(spark, clean, warehouse, changed)
    return changed


def validate(spark: SparkSession, warehouse: Warehouse, start, end) -> DataFrame:
    """Violations per stored table and check; a correct load gives 0 everywhere."""
    snap = warehouse.read(spark, "dim_accounts", start, end)
    met = warehouse.read(spark, "dim_account_metrics_daily", start, end)
    kpis = warehouse.read(spark, "fact_7d_active_users", start, end)
    facts = warehouse.read(spark, "fact_account_trans_daily", start, end)

    def nulls(df: DataFrame, table: str) -> DataFrame:
        cond = None
        for c in schemas.REQUIRED_COLUMNS[table]:
            cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
        return df.agg(F.count_if(cond).alias("v")).select(
            F.lit(table).alias("table_name"), F.lit("null_required").alias("check"),
            F.col("v").cast("long").alias("violations"))

    def duplicates(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
                .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("check"),
                        F.col("v").cast("long").alias("violations")))

    def rule(df: DataFrame, table: str, check: str, bad) -> DataFrame:
        return df.agg(F.count_if(bad).alias("v")).select(
            F.lit(table).alias("table_name"), F.lit(check).alias("check"),
            F.col("v").cast("long").alias("violations"))

    orphans = facts.join(
        snap.select(ACCOUNT, F.col("metric_date").alias("trans_date")),
        [ACCOUNT, "trans_date"], "left_anti")
    parts = [
        nulls(snap, "dim_accounts"), nulls(met, "dim_account_metrics_daily"),
        nulls(kpis, "fact_7d_active_users"), nulls(facts, "fact_account_trans_daily"),
        duplicates(snap, "dim_accounts", ["metric_date", ACCOUNT]),
        duplicates(met, "dim_account_metrics_daily", ["metric_date", ACCOUNT]),
        duplicates(kpis, "fact_7d_active_users", ["metric_date"]),
        rule(snap, "dim_accounts", "rolling_order",
             (F.col("transactions_last_7d") < 0)
             | (F.col("transactions_last_7d") > F.col("transactions_last_30d"))),
        rule(kpis, "fact_7d_active_users", "kpi_order",
             ~((F.col("active_users_7d") <= F.col("total_users_with_open_accounts"))
               & (F.col("total_users_with_open_accounts") <= F.col("total_open_accounts")))),
        orphans.agg(F.count(F.lit(1)).alias("v")).select(
            F.lit("fact_account_trans_daily").alias("table_name"),
            F.lit("orphan_row").alias("check"), F.col("v").cast("long").alias("violations")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class ValidationFailed(RuntimeError):
    """A stored table broke at least one check."""


def assert_valid(report: DataFrame) -> DataFrame:
    """Raise when any check of a validation report has violations; else return it."""
    failing = report.where(F.col("violations") != 0).collect()
    if failing:
        raise ValidationFailed(", ".join(f"{r.table_name}.{r.check}={r.violations}"
                                         for r in failing))
    return report


def reconcile_fact(spark: SparkSession, clean: CleanSources, raw_transactions: DataFrame,
                   fact_rows: DataFrame, start, end) -> DataFrame:
    """Per day: positive source rows, fact rows, and source rows dropped by reason.

    Source rows are summed per account and day before meeting the accounts,
    so the join carries one row per account-day, however busy the account.
    """
    days = report_days(start, end)
    source = (raw_transactions.where(F.col(ACCOUNT).isNotNull()
                                     & F.col("date").isin(days)
                                     & (F.col("transactions_num") > 0))
              .groupBy(ACCOUNT, "date").agg(F.count(F.lit(1)).alias("rows"),
                                            F.sum("transactions_num").alias("total")))
    classified = source.join(clean.accounts.select(ACCOUNT, "created_date"), ACCOUNT, "left")
    unknown = F.col("created_date").isNull()
    before = ~unknown & (F.col("date") < F.col("created_date"))
    per_day = classified.groupBy(F.col("date").alias("trans_date")).agg(
        F.sum("rows").alias("source_rows"), F.sum("total").alias("source_total"),
        F.sum(F.when(unknown, F.col("rows"))).alias("dropped_unknown_account"),
        F.sum(F.when(before, F.col("rows"))).alias("dropped_before_creation"))
    stored = (fact_rows.where(F.col("trans_date").isin(days)).groupBy("trans_date")
              .agg(F.count(F.lit(1)).alias("fact_rows"),
                   F.sum("transactions_num").alias("fact_total")))
    spine = spark.createDataFrame([(d,) for d in days], "trans_date date")
    joined = (spine.join(F.broadcast(per_day), "trans_date", "left")
              .join(F.broadcast(stored), "trans_date", "left"))
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
            ["source_rows", "source_total", "fact_rows", "fact_total",
             "dropped_unknown_account", "dropped_before_creation"]]
    return joined.select("trans_date", *zero)


STATE_COLUMNS = ["account_id_hashed", "user_id_hashed", "account_type", "current_status",
                 "created_ts", "last_closed_ts", "last_reopened_ts", "total_transactions",
                 "last_transaction_date", "transactions_last_30d", "state_date"]


def merge_current_state(spark: SparkSession, corrected_snapshot: DataFrame, path: str,
                        days) -> None:
    """Merge the corrected snapshot of each day, in order, into a one-row-per-account table."""
    for day in report_days(days=days):
        rows = corrected_snapshot.where(F.col("metric_date") == F.lit(day)).select(
            *STATE_COLUMNS[:-1], F.col("metric_date").alias("state_date"))
        store.merge_by_key(spark, rows, path, [ACCOUNT])


def current_state_path(spark: SparkSession, root: str, day) -> str:
    """Where the state as of ``day`` is kept: the current table, unless that is newer already."""
    path = store.subfolder(root, "account_current_state")
    if store.path_exists(spark, path):
        newest = read_current_state(spark, path).agg(F.max("state_date")).first()[0]
        if newest is not None and newest > as_date(day):
            return store.subfolder(root, f"account_state_{as_date(day).isoformat()}")
    return path


def read_current_state(spark: SparkSession, path: str) -> DataFrame:
    return store.read_keyed(spark, path).select(*STATE_COLUMNS)



VIEW_NAMES = {
    "dim_accounts": "dim_accounts_view",
    "dim_account_metrics_daily": "dim_account_metrics_daily_view",
    "fact_7d_active_users": "fact_7d_active_users_view",
    "fact_account_trans_daily": "fact_account_trans_daily_view",
}


def register_views(spark: SparkSession, warehouse: Warehouse, as_of) -> list[str]:
    """Name the stored tables and their analyst views for SQL users of this session.

    Registers each of the four stored tables under its own name and each
    analyst view under ``<table>_view``; the profile and KPI report views
    describe ``as_of``.  The views are lazy: every query reads the stored
    partitions it needs, with the date filters pushed to the scan.
    Returns the registered names.
    """
    tables = {table: warehouse.read(spark, table) for table in TABLES}
    derived = {
        "dim_accounts": views.account_profile(tables["dim_accounts"], as_of),
        "dim_account_metrics_daily": views.account_engagement(
            tables["dim_account_metrics_daily"]),
        "fact_7d_active_users": views.active_users_report(
            tables["fact_7d_active_users"], as_of, warehouse.semantics),
        "fact_account_trans_daily": views.transaction_report(
            tables["fact_account_trans_daily"]),
    }
    for table in TABLES:
        tables[table].createOrReplaceTempView(table)
        derived[table].createOrReplaceTempView(VIEW_NAMES[table])
    return sorted(list(TABLES) + list(VIEW_NAMES.values()))
