"""Transaction fact (``fact_account_trans_daily``).

One row per positive source transaction row that matches a snapshot row on
the same account and day, enriched with that day's snapshot values and a
first-transaction flag.  Repeated source rows stay repeated.

Skew: one busy account may hold a large share of all rows, many of them exact
repeats.  Source rows are therefore first counted per (account, day, count)
with map-side combining, joined in that compact form, and expanded back to
one row per source row only after the join, inside the same task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import as_date, days_between
from daybook.functions.keys import short_key
from daybook.operators.snapshot import AS_WRITTEN, check_semantics
from daybook.sources.ingest import ACCOUNT

FACT_COLUMNS = [
    "trans_date", "account_id_hashed", "user_id_hashed", "account_type", "account_status",
    "transactions_num", "transactions_num_7d_rolling", "transactions_num_30d_rolling",
    "is_first_transaction", "days_since_account_created", "days_since_last_transaction",
]


def positive_transactions(transactions: DataFrame) -> DataFrame:
    """Rows with an account, a date and a positive count; nothing is summed."""
    return transactions.where(F.col(ACCOUNT).isNotNull() & F.col("date").isNotNull()
                              & (F.col("transactions_num") > 0))


def positive_days(transactions: DataFrame) -> DataFrame:
    """Each account's distinct days with a positive transaction, as ``(account, date)``.

    Days travel as bits, 64 to a row, and are listed where an account's rows meet,
    so a window per account can follow without moving them again.
    """
    number = "unix_date(date)"
    marked = positive_transactions(transactions).groupBy(ACCOUNT, F.expr(f"{number} - pmod({number}, 64) AS first")).agg(
        F.expr(f"bit_or(shiftleft(1L, pmod({number}, 64))) AS bits"))
    return marked.repartition(ACCOUNT).select(ACCOUNT, F.expr(
        "explode(filter(sequence(0, 63), n -> getbit(bits, n) = 1)) AS n"), "first").select(
        ACCOUNT, F.expr("date_from_unix_date(first + n) AS date"))


def positive_day_history(transactions: DataFrame, start, end) -> DataFrame:
    """Per account and positive day of ``[start, end]``: first positive day and previous one.

    ``first_positive_date`` is the account's earliest positive day over its
    whole history; ``previous_positive_date`` the latest positive day strictly
    before this one (NULL for the first).  Positive days before ``start`` fold
    into one row per account that keeps only their earliest and latest day, so
    the window sorts one row per account plus its days in the range, however
    long the history is.
    """
    start, end = as_date(start), as_date(end)
    date = F.col("date")
    bucket = F.when(date < F.lit(start), F.lit(start - dt.timedelta(days=1))).otherwise(date)
    days = (positive_transactions(transactions)
            .where(date <= F.lit(end))
            .groupBy(ACCOUNT, bucket.alias("bucket"))
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day")))
    ordered = Window.partitionBy(ACCOUNT).orderBy("bucket")
    return days.select(
        ACCOUNT, F.col("bucket").alias("date"),
        F.min("first_day").over(Window.partitionBy(ACCOUNT)).alias("first_positive_date"),
        F.lag("last_day").over(ordered).alias("previous_positive_date"),
    ).where(F.col("date") >= F.lit(start))


def transaction_fact(transactions: DataFrame, snapshot: DataFrame, start, end,
                     semantics: str = AS_WRITTEN) -> DataFrame:
    """Positive transaction rows of ``[start, end]`` with that day's snapshot values.

    ``transactions`` are raw or clean source rows; ``snapshot`` is the
    snapshot of the same range, semantics and transactions.  So only its rows of
    days on which the account transacted can match, and no others are shuffled.
    """
    check_semantics(semantics)
    start, end = as_date(start), as_date(end)
    # Only the snapshot's rows carry the account's id; all rows meet by a short key of it.
    keyed = positive_transactions(transactions).withColumn(ACCOUNT, short_key(ACCOUNT))
    in_range = keyed.where(F.col("date").between(F.lit(start), F.lit(end)))
    compact = in_range.groupBy(ACCOUNT, "date", "transactions_num").agg(
        F.count(F.lit(1)).alias("copies"))
    snap = snapshot.where(F.col("metric_date").between(F.lit(start), F.lit(end))
                          & (F.col("days_since_last_transaction") == 0)).select(
        short_key(ACCOUNT), F.col(ACCOUNT).alias("account_id"), F.col("metric_date").alias("date"),
        "user_id_hashed", "account_type", "current_status", "transactions_last_7d", "transactions_last_30d", "days_active",
        "days_since_last_transaction")
    history = positive_day_history(keyed, start, end)
    joined = compact.join(snap, [ACCOUNT, "date"], "inner").join(history, [ACCOUNT, "date"],
                                                                 "left")
    if semantics == AS_WRITTEN:
        recency = F.coalesce(F.col("days_since_last_transaction"), F.lit(0))
    else:
        recency = F.coalesce(days_between(F.col("date"), F.col("previous_positive_date")),
                             F.lit(0))
    expanded = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return expanded.select(
        F.col("date").alias("trans_date"),
        F.col("account_id").alias(ACCOUNT),
        "user_id_hashed",
        "account_type",
        F.col("current_status").alias("account_status"),
        F.col("transactions_num").cast("long").alias("transactions_num"),
        F.col("transactions_last_7d").alias("transactions_num_7d_rolling"),
        F.col("transactions_last_30d").alias("transactions_num_30d_rolling"),
        F.coalesce(F.col("date") == F.col("first_positive_date"), F.lit(False))
        .alias("is_first_transaction"),
        F.col("days_active").alias("days_since_account_created"),
        recency.cast("long").alias("days_since_last_transaction"),
    )
