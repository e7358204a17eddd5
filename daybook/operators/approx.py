"""Approximate monitoring queries: sketch-based distinct counts and quantiles.

``approx_active_users_7d`` keeps one HyperLogLog sketch of active users per
calendar day, then merges the seven sketches of each trailing week.  The
sketches are a few kilobytes each, so the trailing-week merge moves sketches,
not users, and costs the same at any data size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import as_date
from daybook.operators.fact import positive_transactions
from daybook.operators.snapshot import report_days
from daybook.sources.ingest import ACCOUNT

# 2**14 registers: relative standard error about 0.8%.
SKETCH_LG_K = 14


def approx_active_users_7d(spark: SparkSession, transactions: DataFrame, accounts: DataFrame,
                           start, end, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct users with a positive transaction in ``[d-6, d]``, per day."""
    days = report_days(start, end)
    first, last = days[0] - dt.timedelta(days=6), days[-1]
    active_days = (positive_transactions(transactions)
                   .where(F.col("date").between(F.lit(first), F.lit(last)))
                   .groupBy(ACCOUNT, "date").agg(F.count(F.lit(1)).alias("_rows")))
    users = active_days.join(accounts.select(ACCOUNT, "user_id_hashed"), ACCOUNT)
    daily = users.groupBy("date").agg(
        F.hll_sketch_agg("user_id_hashed", lg_k).alias("sketch"))
    # Each day's sketch counts towards the seven report days it precedes.
    spread = daily.select(F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), 6)))
                          .alias("metric_date"), "sketch")
    weekly = (spread.where(F.col("metric_date").between(F.lit(days[0]), F.lit(last)))
              .groupBy("metric_date")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate")))
    spine = spark.createDataFrame([(d,) for d in days], "metric_date date")
    return spine.join(weekly, "metric_date", "left").select(
        "metric_date",
        F.coalesce(F.col("estimate"), F.lit(0)).cast("long").alias("approx_active_users"))


def approx_activity_quantiles(snapshot: DataFrame, as_of, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of 30-day counts of open accounts per account type.

    ``percentile_approx`` keeps a bounded summary per type; its rank error is
    at most ``1 / accuracy`` of the group size.
    """
    rows = snapshot.where((F.col("metric_date") == F.lit(as_date(as_of)))
                          & (F.col("current_status") == "OPEN"))
    q = F.percentile_approx(F.col("transactions_last_30d"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("account_type").agg(F.count(F.lit(1)).alias("accounts"),
                                            q.alias("_q")).select(
        "account_type", F.col("accounts").cast("long"),
        F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"))
