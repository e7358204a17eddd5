"""Daily account metrics (``dim_account_metrics_daily``) derived from the snapshot.

A projection of the snapshot: no shuffle.  As written, days since the last
closure are counted from the *first* closure; corrected, from the latest
closure on or before the metric date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import days_between, utc_date
from daybook.operators.snapshot import AS_WRITTEN, check_semantics

METRICS_COLUMNS = [
    "metric_date", "account_id_hashed", "user_id_hashed", "account_type", "account_status",
    "days_since_creation", "days_since_last_closure", "days_since_last_reopening",
    "is_active_7d", "is_active_30d", "cumulative_transactions", "transactions_last_7d",
    "transactions_last_30d",
]


def account_metrics_daily(snapshot: DataFrame, semantics: str = AS_WRITTEN) -> DataFrame:
    """One metrics row per snapshot row."""
    check_semantics(semantics)
    closure_ts = "first_closed_ts" if semantics == AS_WRITTEN else "last_closed_ts"
    d = F.col("metric_date")
    return snapshot.select(
        d,
        "account_id_hashed",
        "user_id_hashed",
        F.coalesce(F.col("account_type"), F.lit("UNKNOWN")).alias("account_type"),
        F.col("current_status").alias("account_status"),
        F.col("days_active").alias("days_since_creation"),
        days_between(d, utc_date(F.col(closure_ts))).alias("days_since_last_closure"),
        days_between(d, utc_date(F.col("last_reopened_ts"))).alias("days_since_last_reopening"),
        F.coalesce(F.col("transactions_last_7d") > 0, F.lit(False)).alias("is_active_7d"),
        F.coalesce(F.col("transactions_last_30d") > 0, F.lit(False)).alias("is_active_30d"),
        F.col("total_transactions").alias("cumulative_transactions"),
        "transactions_last_7d",
        "transactions_last_30d",
    )
