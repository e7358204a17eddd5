"""How long accounts stay open, how many users stay active, and what closed accounts still do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import as_date, utc_date
from daybook.functions.labels import account_type_label_sql
from daybook.operators.fact import positive_transactions
from daybook.sources.ingest import ACCOUNT, CleanSources


def closure_survival(clean: CleanSources, as_of) -> DataFrame:
    """Share of accounts not yet closed, by account type and age in days.

    The estimate is Kaplan and Meier's: an account that is still open counts as
    at risk up to its present age, and leaves without a closure after it.  The
    first closure counts; reopenings don't undo it.  Accounts are counted per type
    and age first, so the running sums see one row for each day of age.
    """
    as_of = F.lit(as_date(as_of))
    accounts = clean.accounts.where(F.col("created_date") <= as_of)
    closures = clean.closures.withColumn("day", utc_date(F.col("ts"))).where(F.col("day") <= as_of).join(
        accounts.select(ACCOUNT, "created_ts"), ACCOUNT).where("ts >= created_ts")
    first = closures.groupBy(ACCOUNT).agg(F.min("day").alias("closed_on"))
    ages = accounts.join(first, ACCOUNT, "left").select(
        F.expr(account_type_label_sql("account_type") + " AS account_type"),
        F.datediff(F.coalesce("closed_on", as_of), "created_date").cast("long").alias("age_days"),
        F.col("closed_on").isNotNull().alias("closed"))
    counts = ages.groupBy("account_type", "age_days").agg(
        F.count("*").alias("leaving"), F.count_if("closed").alias("closed"))
    at_risk = counts.withColumn("at_risk", F.expr(
        "sum(leaving) OVER (PARTITION BY account_type ORDER BY age_days DESC)")).where("closed > 0")
    # Survivors of each step over those at risk, multiplied up to this age.
    steps = at_risk.withColumn("steps", F.expr(
        "collect_list((at_risk - closed) / at_risk) OVER (PARTITION BY account_type ORDER BY age_days)"))
    return steps.select("account_type", "age_days", "at_risk", "closed", F.expr(
        "aggregate(steps, 1D, (product, step) -> product * step)").alias("survival"))


def closed_account_activity(history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Closed periods during which an account kept transacting.

    ``history`` is the account status history.  An account has few closed periods,
    and they don't overlap, so each transaction row meets them by account alone and
    stays in one at most.  The periods are looked up in memory: rows are neither
    sorted nor summed before most of them are dropped.
    The days of closing and reopening don't count, as transactions carry no time.
    """
    closed = history.where("status = 'CLOSED'").select(
        ACCOUNT, "user_id_hashed", F.col("valid_from").alias("closed_from"), F.col("valid_to").alias("closed_to"))
    inside = positive_transactions(transactions).join(closed.hint("shuffle_hash"), ACCOUNT).where(
        (F.col("date") > utc_date(F.col("closed_from")))
        & (F.col("closed_to").isNull() | (F.col("date") < utc_date(F.col("closed_to")))))
    period = [ACCOUNT, "user_id_hashed", "closed_from", "closed_to"]
    return inside.groupBy(*period, "date").agg(F.sum("transactions_num").alias("transactions")).groupBy(*period).agg(
        F.count("*").alias("transaction_days"), F.sum("transactions").alias("transactions"),
        F.min("date").alias("first_transaction_date"), F.max("date").alias("last_transaction_date"))


def monthly_user_growth(clean: CleanSources, as_of) -> DataFrame:
    """Users that are new, retained, returned or lost, for each month up to the report date.

    Each user keeps the set of months in which one of their accounts transacted.
    Whether a month is the user's first, follows an active one or ends a streak
    is read from that set, so users are shuffled once and never sorted by month.
    """
    as_of = as_date(as_of)
    month = "year({0}) * 12 + month({0}) - 1"
    months = positive_transactions(clean.transactions).where(F.col("date") <= F.lit(as_of)).groupBy(
        ACCOUNT, F.expr(month.format("date") + " AS month")).agg(F.max("date").alias("latest"))
    active = months.join(clean.accounts.select(ACCOUNT, "user_id_hashed", "created_date"), ACCOUNT).where(
        "latest >= created_date").groupBy("user_id_hashed").agg(F.collect_set("month").alias("months"))
    last = as_of.year * 12 + as_of.month - 1
    moves = active.select("months", F.array_min("months").alias("first"), F.explode("months").alias("month")).select(
        "month", F.expr("CASE WHEN month = first THEN 'new' WHEN array_contains(months, month - 1) THEN 'retained' "
                        "ELSE 'returned' END AS move"), F.expr("NOT array_contains(months, month + 1) AS leaves"))
    counts = moves.groupBy("month").agg(*[F.count_if(F.col("move") == m).alias(f"{m}_users")
                                          for m in ("new", "retained", "returned")],
                                        F.count_if("leaves").alias("leaving"))
    spine = counts.agg(F.min("month").alias("first")).select(
        F.explode(F.sequence("first", F.lit(last))).alias("month"))
    lost = counts.select((F.col("month") + 1).alias("month"), F.col("leaving").alias("lost_users"))
    rows = spine.join(counts.drop("leaving"), "month", "left").join(lost, "month", "left").na.fill(0)
    return rows.select(F.expr("make_date(CAST(month div 12 AS INT), CAST(month % 12 + 1 AS INT), 1) AS month_start"),
                       F.expr("new_users + retained_users + returned_users AS active_users"),
                       "new_users", "retained_users", "returned_users", "lost_users")
