"""Declared schemas of the four raw feeds and the four warehouse tables.

The raw feeds carry no constraints, so every source column is nullable.  The
warehouse tables list their required (NOT NULL) columns separately; Parquet
accepts the NOT NULL flag but still stores NULLs, so loads check them before
writing (see :func:`daybook.plans.store.require_not_null`).
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNT_CREATED = T.StructType([
    T.StructField("account_id_hashed", T.StringType()),
    T.StructField("user_id_hashed", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("created_ts", T.TimestampType()),
])

ACCOUNT_CLOSED = T.StructType([
    T.StructField("account_id_hashed", T.StringType()),
    T.StructField("closed_ts", T.TimestampType()),
])

ACCOUNT_REOPENED = T.StructType([
    T.StructField("account_id_hashed", T.StringType()),
    T.StructField("reopened_ts", T.TimestampType()),
])

ACCOUNT_TRANSACTIONS = T.StructType([
    T.StructField("account_id_hashed", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("transactions_num", T.LongType()),
])

SOURCE_SCHEMAS = {
    "account_created": ACCOUNT_CREATED,
    "account_closed": ACCOUNT_CLOSED,
    "account_reopened": ACCOUNT_REOPENED,
    "account_transactions": ACCOUNT_TRANSACTIONS,
}


_TYPES = {"DATE": T.DateType(), "STRING": T.StringType(), "TIMESTAMP": T.TimestampType(),
          "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType()}


def _schema(spec: str) -> T.StructType:
    """Schema from ``"name TYPE, name TYPE"`` using the few types the tables need."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


DIM_ACCOUNTS = _schema(
    "metric_date DATE, account_id_hashed STRING, user_id_hashed STRING, account_type STRING, "
    "created_ts TIMESTAMP, first_closed_ts TIMESTAMP, last_reopened_ts TIMESTAMP, "
    "current_status STRING, total_closures BIGINT, total_reopenings BIGINT, days_active BIGINT, "
    "total_transactions BIGINT, total_transaction_days BIGINT, first_transaction_date DATE, "
    "last_transaction_date DATE, avg_daily_transactions DOUBLE, max_daily_transactions BIGINT, "
    "transactions_last_7d BIGINT, transactions_last_30d BIGINT, days_since_last_transaction BIGINT")

DIM_ACCOUNT_METRICS_DAILY = _schema(
    "metric_date DATE, account_id_hashed STRING, user_id_hashed STRING, account_type STRING, "
    "account_status STRING, days_since_creation BIGINT, days_since_last_closure BIGINT, "
    "days_since_last_reopening BIGINT, is_active_7d BOOLEAN, is_active_30d BOOLEAN, "
    "cumulative_transactions BIGINT, transactions_last_7d BIGINT, transactions_last_30d BIGINT")

FACT_7D_ACTIVE_USERS = _schema(
    "metric_date DATE, total_users_with_open_accounts BIGINT, active_users_7d BIGINT, "
    "active_rate_7d DOUBLE, total_open_accounts BIGINT, active_accounts_7d BIGINT, "
    "active_accounts_rate_7d DOUBLE, total_transactions_7d BIGINT, "
    "avg_transactions_per_active_user DOUBLE, avg_transactions_per_active_account DOUBLE")

FACT_ACCOUNT_TRANS_DAILY = _schema(
    "trans_date DATE, account_id_hashed STRING, user_id_hashed STRING, account_type STRING, "
    "account_status STRING, transactions_num BIGINT, transactions_num_7d_rolling BIGINT, "
    "transactions_num_30d_rolling BIGINT, is_first_transaction BOOLEAN, "
    "days_since_account_created BIGINT, days_since_last_transaction BIGINT")

# Required columns of each stored table (the NOT NULL columns of its DDL).
REQUIRED_COLUMNS = {
    "dim_accounts": ["metric_date", "account_id_hashed", "user_id_hashed", "created_ts",
                     "current_status"],
    "dim_account_metrics_daily": ["metric_date", "account_id_hashed", "user_id_hashed",
                                  "account_status"],
    "fact_7d_active_users": ["metric_date", "total_users_with_open_accounts", "active_users_7d",
                             "active_rate_7d", "total_open_accounts", "active_accounts_7d",
                             "active_accounts_rate_7d", "total_transactions_7d"],
    "fact_account_trans_daily": ["trans_date", "account_id_hashed", "user_id_hashed",
                                 "account_status", "transactions_num"],
}

# Date column each stored table is partitioned by.
PARTITION_COLUMN = {
    "dim_accounts": "metric_date",
    "dim_account_metrics_daily": "metric_date",
    "fact_7d_active_users": "metric_date",
    "fact_account_trans_daily": "trans_date",
}
