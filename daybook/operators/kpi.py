"""Daily 7-day active users KPI (``fact_7d_active_users``) and the user grain under it.

Two aggregations replace the distinct counts of a set-based formulation:
first per day and user (open accounts, active open accounts, their 7-day
volume), then per day.  A user holds a handful of accounts, so neither level
has a hot key.  The per-day result has one row per day of the range, a bound
known before the job runs, so it is broadcast into the date spine join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import as_date, date_spine, utc_date
from daybook.functions.keys import short_key
from daybook.functions.labels import account_maturity
from daybook.functions.numeric import guarded_ratio
from daybook.operators.fact import positive_days, positive_transactions
from daybook.operators.snapshot import (AS_WRITTEN, DEFAULT_END, DEFAULT_START, check_semantics,
                                        report_days)
from daybook.sources.ingest import ACCOUNT

KPI_COLUMNS = [
    "metric_date", "total_users_with_open_accounts", "active_users_7d", "active_rate_7d",
    "total_open_accounts", "active_accounts_7d", "active_accounts_rate_7d",
    "total_transactions_7d", "avg_transactions_per_active_user",
    "avg_transactions_per_active_account",
]


def user_daily_activity(snapshot: DataFrame) -> DataFrame:
    """Per day and user: accounts, open accounts, active open accounts and open volume."""
    is_open = F.col("current_status") == "OPEN"
    active = is_open & (F.col("transactions_last_7d") > 0)
    return snapshot.groupBy("metric_date", "user_id_hashed").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(is_open).alias("open_accounts"),
        F.count_if(active).alias("active_open_accounts"),
        F.coalesce(F.sum(F.when(is_open, F.col("transactions_last_7d"))), F.lit(0))
        .cast("long").alias("open_transactions_7d"),
        F.coalesce(F.sum(F.when(is_open, F.col("transactions_last_30d"))), F.lit(0))
        .cast("long").alias("open_transactions_30d"),
        F.coalesce(F.sum(F.when(active, F.col("transactions_last_7d"))), F.lit(0))
        .cast("long").alias("active_transactions_7d"),
    ).withColumn("is_active_7d", F.col("active_open_accounts") > 0)


def active_users_7d(spark: SparkSession, snapshot: DataFrame, start=DEFAULT_START,
                    end=DEFAULT_END, semantics: str = AS_WRITTEN, days=None) -> DataFrame:
    """One KPI row per day of ``[start, end]`` (or of ``days``); empty days give zeros.

    As written, a user's 7-day volume is counted once per open account the
    user holds; corrected, once.
    """
    check_semantics(semantics)
    listed = report_days(start, end, days)
    start, end = listed[0], listed[-1]
    open_rows = snapshot.where((F.col("current_status") == "OPEN")
                               & F.col("metric_date").isin(listed))
    per_user = open_rows.groupBy("metric_date", short_key("user_id_hashed")).agg(
        F.count(F.lit(1)).alias("open_accounts"),
        F.count_if(F.col("transactions_last_7d") > 0).alias("active_accounts"),
        F.coalesce(F.sum(F.when(F.col("transactions_last_7d") > 0,
                                F.col("transactions_last_7d"))), F.lit(0)).alias("volume"),
    )
    volume = (F.col("volume") * F.col("open_accounts") if semantics == AS_WRITTEN
              else F.col("volume"))
    per_day = per_user.groupBy("metric_date").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("active_accounts") > 0).alias("active_users"),
        F.sum("open_accounts").alias("accounts"),
        F.sum("active_accounts").alias("active_accounts"),
        F.sum(volume).alias("volume"),
    )
    spine = spark.createDataFrame([(d,) for d in listed], "metric_date date")
    joined = spine.join(F.broadcast(per_day), "metric_date", "left")

    def zero(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    counted = joined.select(
        "metric_date",
        zero("users").alias("total_users_with_open_accounts"),
        zero("active_users").alias("active_users_7d"),
        zero("accounts").alias("total_open_accounts"),
        zero("active_accounts").alias("active_accounts_7d"),
        zero("volume").alias("total_transactions_7d"),
    )
    return counted.select(
        "metric_date",
        "total_users_with_open_accounts",
        "active_users_7d",
        guarded_ratio(F.col("active_users_7d"), F.col("total_users_with_open_accounts"), 6)
        .alias("active_rate_7d"),
        "total_open_accounts",
        "active_accounts_7d",
        guarded_ratio(F.col("active_accounts_7d"), F.col("total_open_accounts"), 6)
        .alias("active_accounts_rate_7d"),
        "total_transactions_7d",
        guarded_ratio(F.col("total_transactions_7d"), F.col("active_users_7d"), 2)
        .alias("avg_transactions_per_active_user"),
        guarded_ratio(F.col("total_transactions_7d"), F.col("active_accounts_7d"), 2)
        .alias("avg_transactions_per_active_account"),
    )


def active_rate_by_day(history: DataFrame, transactions: DataFrame, start, end) -> DataFrame:
    """Users with an open account, active ones and their rate, for every day of ``[start, end]``.

    The same figures as the corrected KPI, from the days on which something
    changes: an account opens or closes, comes into use, or last transacted a week
    ago.  A first pass turns them into changes of each account's state, a second
    into changes of each user's; a running total over the days adds those up.
    Accounts without events in the range cost one row, however long it is.
    ``history`` is the account status history.
    """
    start, end = as_date(start), as_date(end)
    first = F.lit(start)  # what happened before only sets the state to begin with
    periods = history.select(
        short_key(ACCOUNT), short_key("user_id_hashed"),
        F.greatest(utc_date(F.col("valid_from")), first).alias("day"),
        F.struct("period_number", "status").alias("period"))
    used = positive_days(positive_transactions(transactions).where(
        F.col("date").between(F.lit(start - dt.timedelta(days=6)), F.lit(end))).withColumn(ACCOUNT, short_key(ACCOUNT)))
    # Use goes on while the next day of use is at most a week away: only its start and end are kept.
    by_day = f"OVER (PARTITION BY {ACCOUNT} ORDER BY date)"
    weeks = used.selectExpr(
        ACCOUNT, "date", f"coalesce(datediff(date, lag(date) {by_day}) > 7, true) AS starts",
        f"coalesce(datediff(lead(date) {by_day}, date) > 7, true) AS ends",
    ).where("starts OR ends").select(ACCOUNT, F.inline(F.array(
        F.struct(F.greatest("date", first).alias("day"), F.col("starts").cast("int").alias("used")),
        F.struct(F.date_add("date", 7).alias("day"), (-F.col("ends").cast("int")).alias("used"))))).where("used <> 0")
    points = (periods.unionByName(weeks, allowMissingColumns=True).where(F.col("day") <= F.lit(end))
              .groupBy(ACCOUNT, "day").agg(F.max("user_id_hashed").alias("user_id_hashed"),
                                           F.max("period").alias("period"),
                                           F.coalesce(F.sum("used"), F.lit(0)).alias("used")))

    per_account = f"OVER (PARTITION BY {ACCOUNT} ORDER BY day)"
    accounts = points.selectExpr(
        ACCOUNT, "day", f"last(user_id_hashed, true) {per_account} AS user_id_hashed",
        f"int(coalesce(last(period, true) {per_account}.status = 'OPEN', false)) AS is_open",
        f"int(sum(used) {per_account} > 0) AS is_used",
    ).withColumn("is_active", F.col("is_open") * F.col("is_used"))
    moved = accounts.selectExpr(
        "user_id_hashed", "day", f"is_open - lag(is_open, 1, 0) {per_account} AS opened",
        f"is_active - lag(is_active, 1, 0) {per_account} AS activated").where("opened <> 0 OR activated <> 0")

    per_user = "OVER (PARTITION BY user_id_hashed ORDER BY day)"
    users = moved.groupBy("user_id_hashed", "day").agg(
        F.sum("opened").alias("opened"), F.sum("activated").alias("activated")).selectExpr(
        "user_id_hashed", "day", f"int(sum(opened) {per_user} > 0) AS is_open",
        f"int(sum(activated) {per_user} > 0) AS is_active")
    daily = users.selectExpr(
        "day AS metric_date", f"is_open - lag(is_open, 1, 0) {per_user} AS users",
        f"is_active - lag(is_active, 1, 0) {per_user} AS active").groupBy("metric_date").agg(
        F.sum("users").alias("users"), F.sum("active").alias("active"))
    totals = date_spine(history.sparkSession, start, end).join(daily, "metric_date", "left").na.fill(0).selectExpr(
        "metric_date", "sum(users) OVER (ORDER BY metric_date) AS total_users_with_open_accounts",
        "sum(active) OVER (ORDER BY metric_date) AS active_users_7d")
    return totals.withColumn("active_rate_7d", guarded_ratio(
        F.col("active_users_7d"), F.col("total_users_with_open_accounts"), 6))


def active_rate_drivers(snapshot: DataFrame, before, after) -> DataFrame:
    """What each user group adds to the change of the 7-day active rate between two days.

    Users with an open account are grouped by the number of accounts they hold
    open, by the mix of types, and by the maturity of the oldest.  ``mix_effect``
    is what a group adds by growing or shrinking, ``rate_effect`` by becoming
    more or less active, both in percentage points; they add up to the whole
    change in each dimension.  ``snapshot`` is the corrected one of both days.
    """
    before, after = F.lit(as_date(before)), F.lit(as_date(after))
    users = snapshot.where("current_status = 'OPEN'").groupBy("metric_date", short_key("user_id_hashed")).agg(
        F.count("*").alias("accounts"), F.max("days_active").alias("age"),
        F.array_join(F.array_sort(F.collect_set("account_type")), " + ").alias("type_mix"),
        F.max(F.col("transactions_last_7d") > 0).alias("active"))
    groups = {"open_accounts": F.col("accounts").cast("string"), "type_mix": F.col("type_mix"),
              "maturity": account_maturity(F.col("age"))}
    placed = users.select("metric_date", "active", F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), group.alias("segment")) for name, group in groups.items()])))
    earlier, later = F.col("metric_date") == before, F.col("metric_date") == after
    counts = placed.groupBy("dimension", "segment").agg(
        F.count_if(earlier).alias("users_before"), F.count_if(earlier & F.col("active")).alias("active_before"),
        F.count_if(later).alias("users_after"), F.count_if(later & F.col("active")).alias("active_after"))
    whole = "OVER (PARTITION BY dimension)"
    rates = counts.selectExpr(
        "*", f"nullif(sum(users_before) {whole}, 0) AS all_before", f"nullif(sum(users_after) {whole}, 0) AS all_after",
        f"sum(active_before) {whole} / nullif(sum(users_before) {whole}, 0) AS whole_rate",
    ).withColumn("rate", F.expr("coalesce(active_before / nullif(users_before, 0), whole_rate)"))
    return rates.selectExpr(
        *counts.columns,
        "100 * (users_after / all_after - users_before / all_before) * (rate - whole_rate) AS mix_effect",
        # The share of users times their rate is active_after / all_after, also for a group that is gone.
        "100 * (active_after / all_after - users_after / all_after * rate) AS rate_effect")
