"""Account behaviour: status changes per day, accounts held per user, unusual days, and returns after a pause."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import as_date, date_spine, utc_date
from daybook.functions.keys import short_key
from daybook.functions.labels import account_type_label
from daybook.operators.fact import positive_transactions
from daybook.sources.ingest import ACCOUNT


def status_transitions(history: DataFrame, start, end) -> DataFrame:
    """Per day of ``[start, end]``: accounts that closed, reopened or are new, and all open ones.

    ``history`` is the account status history.  Only an account's last status
    of a day counts.  Work grows with status changes, not with accounts times
    days; the running total has one row for each day.
    """
    start, end = as_date(start), as_date(end)
    days = history.groupBy(ACCOUNT, utc_date(F.col("valid_from")).alias("day")).agg(
        F.max_by("status", "period_number").alias("status"))
    before = F.lag("status").over(Window.partitionBy(ACCOUNT).orderBy("day"))
    changes = days.withColumn("before", before).where(F.col("day") <= F.lit(end))
    # Everything before the range makes up the balance it starts from.
    daily = changes.groupBy(
        F.greatest("day", F.lit(start - dt.timedelta(days=1))).alias("metric_date")).agg(
        F.expr("count_if(before = 'OPEN' AND status = 'CLOSED') AS open_to_closed"),
        F.expr("count_if(before = 'CLOSED' AND status = 'OPEN') AS closed_to_open"),
        F.expr("count_if(before IS NULL AND status = 'OPEN') AS new_open"))
    spine = date_spine(history.sparkSession, start - dt.timedelta(days=1), end)
    counts = spine.join(daily, "metric_date", "left").na.fill(0)
    return counts.withColumn("open_accounts", F.expr(
        "sum(new_open + closed_to_open - open_to_closed) OVER (ORDER BY metric_date)")
    ).where(F.col("metric_date") >= F.lit(start))


def multi_account_mix(snapshot: DataFrame) -> DataFrame:
    """Users by number and types of the open accounts they hold, from one day's snapshot."""
    held = F.col("current_status") == "OPEN"
    users = snapshot.groupBy(short_key("user_id_hashed")).agg(
        F.count_if(held).alias("accounts"),
        F.array_join(F.array_sort(F.collect_set(F.when(held, F.col("account_type")))), " + ")
        .alias("type_mix"))
    return users.groupBy("accounts", "type_mix").agg(F.count("*").alias("users")).withColumn(
        "share", F.expr("users * 100D / sum(users) OVER ()"))


def anomaly_days(transactions: DataFrame, start, end, multiple: float = 5) -> DataFrame:
    """Account-days whose count exceeds ``multiple`` times the mean of the 30 days before.

    The mean covers the days on which the account has transactions.  Repeated
    rows add up, since double deliveries are among the things to review.
    """
    start, end = as_date(start), as_date(end)
    daily = (positive_transactions(transactions)
             .where(F.col("date").between(F.lit(start - dt.timedelta(days=30)), F.lit(end)))
             .groupBy(ACCOUNT, F.col("date").alias("trans_date"))
             .agg(F.sum("transactions_num").alias("transactions"), F.count("*").alias("source_rows")))
    trailing = Window.partitionBy(ACCOUNT).orderBy(F.unix_date("trans_date")).rangeBetween(-30, -1)
    compared = daily.withColumn("total", F.sum("transactions").over(trailing)).withColumn(
        "days", F.count("*").over(trailing))
    return compared.where((F.col("trans_date") >= F.lit(start))
                          & (F.col("transactions") * F.col("days") > F.lit(multiple) * F.col("total"))
                          ).select("trans_date", ACCOUNT, "transactions", "source_rows",
                                   (F.col("total") / F.col("days")).alias("trailing_mean"),
                                   (F.col("transactions") * F.col("days") / F.col("total")).alias("ratio"))


def _returns(transactions: DataFrame, start, end, min_idle_days: int) -> DataFrame:
    """Each account's positive days of ``[start, end]`` that end a pause, with its length.

    An account's days travel as bits, 64 to a row, and all days before ``start``
    as the last of them.
    """
    rows = positive_transactions(transactions).where(F.col("date") <= F.lit(end)).selectExpr(
        ACCOUNT, "date", f"datediff(date, DATE'{start}') AS n").selectExpr(
        ACCOUNT, "date", "IF(n < 0, -1, n div 64) AS word", "IF(n < 0, 0L, shiftleft(1L, n % 64)) AS bit")
    words = rows.groupBy(ACCOUNT, "word").agg(F.bit_or("bit").alias("bits"), F.max("date").alias("last_day"))
    listed = words.selectExpr(
        ACCOUNT, f"lag(last_day) OVER (PARTITION BY {ACCOUNT} ORDER BY word) AS before",
        f"transform(filter(sequence(0, 63), n -> getbit(bits, n) = 1), "
        f"n -> date_add(DATE'{start}', CAST(word * 64 + n AS INT))) AS days")
    pauses = listed.selectExpr(ACCOUNT, (
        "inline(transform(days, (day, i) -> struct(day AS reactivation_date, "
        "CAST(datediff(day, IF(i = 0, before, get(days, i - 1))) AS BIGINT) AS idle_days)))"))
    return pauses.where(F.col("idle_days") >= min_idle_days)


def reactivations(history: DataFrame, accounts: DataFrame, transactions: DataFrame, start, end,
                  min_idle_days: int = 30) -> DataFrame:
    """Days of ``[start, end]`` on which an account transacts after ``min_idle_days`` or more without.

    Each row has the account's status at the end of that day.  The first
    transaction of an account ends no pause.  ``history`` is the account status
    history; an account has few periods, so they are joined by account alone.
    """
    returned = _returns(transactions, as_date(start), as_date(end), min_idle_days)
    status = returned.join(history, ACCOUNT).where(
        utc_date(F.col("valid_from")) <= F.col("reactivation_date")).groupBy(
        ACCOUNT, "user_id_hashed", "reactivation_date", "idle_days").agg(
        F.max_by("status", "period_number").alias("account_status"))
    types = accounts.select(ACCOUNT, account_type_label(F.col("account_type")).alias("account_type"))
    return status.join(types, ACCOUNT).select(
        F.next_day(F.date_sub("reactivation_date", 1), "Sunday").alias("week_ending"), ACCOUNT,
        "user_id_hashed", "account_type", "account_status", "reactivation_date", "idle_days")


def reactivations_per_week(reactivated: DataFrame) -> DataFrame:
    """Accounts that came back in each week, with their mean pause."""
    return reactivated.groupBy("week_ending").agg(
        F.count_distinct(ACCOUNT).alias("accounts"), F.avg("idle_days").alias("mean_idle_days"))
