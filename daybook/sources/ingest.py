"""Ingest: turn the raw feeds into the clean inputs of every warehouse load.

Rules (applied identically by every job):

* an ``account_created`` row needs an account id, a user id and ``created_ts``;
  identical rows collapse to one, and an account that still has two or more
  distinct rows conflicts and is set aside entirely;
* a closure or reopening needs an account id and a timestamp;
* a transaction row needs an account id, a date and a count.

Nothing else is dropped or changed: repeated events and transaction rows,
zero and negative counts, unknown accounts and out-of-range dates stay.

Every rule is one aggregation or filter, so the work is distributed and each
aggregation combines map-side before its shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import UTC_DATE_SQL
from daybook.sources.raw import RawSources

ACCOUNT = "account_id_hashed"


@dataclass(frozen=True)
class CleanSources:
    """Clean inputs of the loads.

    ``accounts`` has one row per accepted account with ``created_date`` (UTC)
    and ``copies`` (how many identical rows the feed sent).  ``closures`` and
    ``reopenings`` have ``account_id_hashed, ts``.  ``transactions`` keeps the
    source columns.
    """

    accounts: DataFrame
    closures: DataFrame
    reopenings: DataFrame
    transactions: DataFrame


def accepted_accounts(created: DataFrame) -> DataFrame:
    """One row per accepted account: id, user, raw type, created_ts, created_date, copies.

    A single aggregation by account decides acceptance: the account's rows are
    all identical exactly when the minimum and maximum of every column agree
    and ``account_type`` is either always or never NULL.  The expressions are
    SQL lists, so building the plan takes a handful of calls.
    """
    keyed = created.where(f"{ACCOUNT} IS NOT NULL AND user_id_hashed IS NOT NULL "
                          "AND created_ts IS NOT NULL")
    per_account = keyed.groupBy(ACCOUNT).agg(
        F.expr("count(1) AS copies"),
        F.expr("min(user_id_hashed) AS user_id_hashed"),
        F.expr("max(user_id_hashed) AS _user_max"),
        F.expr("min(created_ts) AS created_ts"),
        F.expr("max(created_ts) AS _ts_max"),
        F.expr("min(account_type) AS account_type"),
        F.expr("max(account_type) AS _type_max"),
        F.expr("count(account_type) AS _type_rows"),
    )
    consistent = ("user_id_hashed <=> _user_max AND created_ts <=> _ts_max "
                  "AND account_type <=> _type_max "
                  "AND (_type_rows = 0 OR _type_rows = copies)")
    return per_account.where(consistent).selectExpr(
        ACCOUNT, "user_id_hashed", "account_type", "created_ts",
        f"{UTC_DATE_SQL.format('created_ts')} AS created_date",
        "CAST(copies AS BIGINT) AS copies",
    )


def clean_events(events: DataFrame, ts_column: str) -> DataFrame:
    """Closure or reopening rows with an account and a timestamp, as ``(account, ts)``."""
    return (events.where(F.col(ACCOUNT).isNotNull() & F.col(ts_column).isNotNull())
            .select(ACCOUNT, F.col(ts_column).alias("ts")))


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Transaction rows with an account, a date and a count."""
    return transactions.where(F.col(ACCOUNT).isNotNull() & F.col("date").isNotNull()
                              & F.col("transactions_num").isNotNull())


def clean_sources(raw: RawSources) -> CleanSources:
    """Apply the ingest rules to all four feeds."""
    return CleanSources(
        accounts=accepted_accounts(raw.created),
        closures=clean_events(raw.closed, "closed_ts"),
        reopenings=clean_events(raw.reopened, "reopened_ts"),
        transactions=clean_transactions(raw.transactions),
    )


def _created_row_counts(created: DataFrame) -> DataFrame:
    """rows_read, rows_rejected and rows_collapsed of ``account_created``.

    Two aggregations: identical rows per account first, then distinct rows
    per account.  Both combine map-side before shuffling.
    """
    key_ok = (F.col(ACCOUNT).isNotNull() & F.col("user_id_hashed").isNotNull()
              & F.col("created_ts").isNotNull())
    flagged = created.withColumn("_key_ok", key_ok)
    distinct_rows = (flagged.where("_key_ok")
                     .groupBy(ACCOUNT, "user_id_hashed", "account_type", "created_ts")
                     .agg(F.count(F.lit(1)).alias("copies"))
                     .groupBy(ACCOUNT)
                     .agg(F.count(F.lit(1)).alias("distinct_rows"),
                          F.sum("copies").alias("rows")))
    keyed_totals = distinct_rows.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("keyed_rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).alias("distinct_keyed_rows"),
        F.coalesce(F.sum(F.when(F.col("distinct_rows") > 1, F.col("distinct_rows"))),
                   F.lit(0)).alias("conflicting_rows"),
    )
    read = created.agg(F.count(F.lit(1)).alias("rows_read"),
                       F.count_if(~key_ok).alias("null_key_rows"))
    # Two one-row aggregates, combined by a union and a final sum.
    both = read.unionByName(keyed_totals, allowMissingColumns=True).agg(
        *[F.sum(c).alias(c) for c in ["rows_read", "null_key_rows", "keyed_rows",
                                      "distinct_keyed_rows", "conflicting_rows"]])
    return both.select(
        F.lit("account_created").alias("source_table"),
        F.col("rows_read").cast("long").alias("rows_read"),
        (F.col("null_key_rows") + F.col("conflicting_rows")).cast("long").alias("rows_rejected"),
        (F.col("keyed_rows") - F.col("distinct_keyed_rows")).cast("long").alias("rows_collapsed"),
    )


def _simple_row_counts(name: str, df: DataFrame, required: list[str]) -> DataFrame:
    ok = None
    for column in required:
        cond = F.col(column).isNotNull()
        ok = cond if ok is None else ok & cond
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("rows_read"),
        F.count_if(~ok).cast("long").alias("rows_rejected"),
    ).select(F.lit(name).alias("source_table"), "rows_read", "rows_rejected",
             F.lit(0).cast("long").alias("rows_collapsed"))


def ingest_report(raw: RawSources) -> DataFrame:
    """One row per source table: rows read, kept, rejected and collapsed."""
    parts = [
        _created_row_counts(raw.created),
        _simple_row_counts("account_closed", raw.closed, [ACCOUNT, "closed_ts"]),
        _simple_row_counts("account_reopened", raw.reopened, [ACCOUNT, "reopened_ts"]),
        _simple_row_counts("account_transactions", raw.transactions,
                           [ACCOUNT, "date", "transactions_num"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "source_table", "rows_read",
        (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_collapsed"))
        .cast("long").alias("rows_kept"),
        "rows_rejected", "rows_collapsed")


def quarantine(raw: RawSources) -> DataFrame:
    """Rejected rows of all four feeds with table name, reason and the row as JSON."""
    created = raw.created
    key_ok = (F.col(ACCOUNT).isNotNull() & F.col("user_id_hashed").isNotNull()
              & F.col("created_ts").isNotNull())
    accepted_ids = accepted_accounts(created).select(ACCOUNT)
    null_key = created.where(~key_ok).select(
        F.lit("account_created").alias("source_table"), F.lit("null_key").alias("reason"),
        F.col(ACCOUNT), F.to_json(F.struct(*created.columns)).alias("row_json"))
    conflicting = (created.where(key_ok).join(accepted_ids, ACCOUNT, "left_anti")
                   .select(F.lit("account_created").alias("source_table"),
                           F.lit("conflicting_account").alias("reason"), F.col(ACCOUNT),
                           F.to_json(F.struct(*created.columns)).alias("row_json")))

    def rejected(name: str, df: DataFrame, required: list[str]) -> DataFrame:
        ok = None
        for column in required:
            cond = F.col(column).isNotNull()
            ok = cond if ok is None else ok & cond
        return df.where(~ok).select(
            F.lit(name).alias("source_table"), F.lit("null_required").alias("reason"),
            F.col(ACCOUNT), F.to_json(F.struct(*df.columns)).alias("row_json"))

    return (null_key.unionByName(conflicting)
            .unionByName(rejected("account_closed", raw.closed, [ACCOUNT, "closed_ts"]))
            .unionByName(rejected("account_reopened", raw.reopened, [ACCOUNT, "reopened_ts"]))
            .unionByName(rejected("account_transactions", raw.transactions,
                                  [ACCOUNT, "date", "transactions_num"])))


def clean_copies(raw: RawSources) -> dict[str, DataFrame]:
    """Clean typed copies of the four feeds, in their source schemas."""
    clean = clean_sources(raw)
    return {
        "account_created": clean.accounts.select(ACCOUNT, "user_id_hashed", "account_type",
                                                 "created_ts"),
        "account_closed": clean.closures.withColumnRenamed("ts", "closed_ts"),
        "account_reopened": clean.reopenings.withColumnRenamed("ts", "reopened_ts"),
        "account_transactions": clean.transactions,
    }
