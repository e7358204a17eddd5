"""The warehouse tables and their analyst views as lasting objects of the catalog.

The tables are external: the catalog holds their columns, description and
location, and dropping one never touches its files.  The views are stored as SQL,
so any later session that shares the catalog can query them by name, without this
library.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import UTC_DATE_SQL, as_date
from daybook.functions.numeric import round_ratio_sql
from daybook.plans.warehouse import TABLES, VIEW_NAMES, Warehouse, stored_schema
from daybook.sources.schemas import PARTITION_COLUMN

DATABASE = "daybook"

DESCRIPTIONS = {
    "dim_accounts": "Dimension table containing consolidated account information with lifecycle status and "
                    "transaction metrics",
    "dim_account_metrics_daily": "Daily snapshot of account metrics for historical analysis and trending",
    "fact_7d_active_users": "Daily 7-day active user metrics for business KPI tracking and analysis",
    "fact_account_trans_daily": "Daily aggregated transaction facts at account level with rolling metrics",
    "dim_accounts_view": "Identity, lifecycle and age of every account on the report date",
    "dim_account_metrics_daily_view": "Daily account metrics with activity segment, maturity and engagement score",
    "fact_7d_active_users_view": "Active users of the report date in percent, with ratios and a performance band",
    "fact_account_trans_daily_view": "Transactions with velocity, lifecycle phase, recency and calendar parts",
}

_CREATED, _CLOSED, _REOPENED = (UTC_DATE_SQL.format(c) for c in ("created_ts", "first_closed_ts", "last_reopened_ts"))
_PERCENT = "CAST(round({} * 100, 2) AS DOUBLE)"
_RATE = "CAST(active_rate_7d AS DECIMAL(12, 6))"

# {db} is the database and {day} the report date.
VIEWS = {
    "dim_accounts_view": f"""
SELECT account_id_hashed, user_id_hashed, account_type, created_ts, first_closed_ts, last_reopened_ts,
  current_status, total_closures, total_reopenings, days_active,
  CASE WHEN total_closures = 0 THEN 'NEVER_CLOSED' WHEN total_reopenings > 0 THEN 'REOPENED'
       WHEN current_status = 'CLOSED' THEN 'CLOSED' ELSE 'ACTIVE' END AS account_lifecycle_category,
  coalesce(total_closures > 0 AND total_reopenings > 0, false) AS has_been_reopened,
  {_CREATED} AS created_date, {_CLOSED} AS first_closed_date, {_REOPENED} AS last_reopened_date,
  CAST(datediff(metric_date, {_CREATED}) AS BIGINT) AS account_age_days,
  CAST((year(metric_date) - year({_CREATED})) * 12 + month(metric_date) - month({_CREATED}) AS BIGINT)
    AS account_age_months,
  CAST(year(metric_date) - year({_CREATED}) AS BIGINT) AS account_age_years,
  load_timestamp
FROM {{db}}.dim_accounts WHERE metric_date = DATE'{{day}}'""",
    "dim_account_metrics_daily_view": """
SELECT metric_date, account_id_hashed, user_id_hashed, account_type, account_status, days_since_creation,
  days_since_last_closure, days_since_last_reopening, is_active_7d, is_active_30d, cumulative_transactions,
  transactions_last_7d, transactions_last_30d,
  CASE WHEN is_active_7d THEN 'ACTIVE_7D' WHEN is_active_30d THEN 'ACTIVE_30D' ELSE 'INACTIVE' END
    AS activity_segment,
  CASE WHEN transactions_last_7d >= 10 THEN 'HIGH' WHEN transactions_last_7d >= 5 THEN 'MEDIUM'
       WHEN transactions_last_7d >= 1 THEN 'LOW' ELSE 'NONE' END AS transaction_intensity_7d,
  CASE WHEN days_since_creation <= 30 THEN 'NEW' WHEN days_since_creation <= 90 THEN 'GROWING'
       WHEN days_since_creation <= 365 THEN 'ESTABLISHED' ELSE 'MATURE' END AS account_maturity,
  CAST(CASE WHEN is_active_7d AND transactions_last_7d >= 10 THEN 5
            WHEN is_active_7d AND transactions_last_7d >= 5 THEN 4
            WHEN is_active_7d THEN 3 WHEN is_active_30d THEN 2 ELSE 1 END AS BIGINT) AS engagement_score,
  year(metric_date) AS metric_year, month(metric_date) AS metric_month, quarter(metric_date) AS metric_quarter,
  date_format(metric_date, 'yyyy-MM') AS metric_year_month, date_format(metric_date, 'EEEE') AS day_of_week,
  load_timestamp
FROM {db}.dim_account_metrics_daily""",
    "fact_7d_active_users_view": f"""
SELECT metric_date, total_users_with_open_accounts, active_users_7d,
  {_PERCENT.format(_RATE)} AS active_rate_7d_pct, total_open_accounts, active_accounts_7d,
  {_PERCENT.format("CAST(active_accounts_rate_7d AS DECIMAL(12, 6))")} AS active_accounts_rate_7d_pct,
  total_transactions_7d, round(avg_transactions_per_active_user, 2) AS avg_transactions_per_active_user,
  round(avg_transactions_per_active_account, 2) AS avg_transactions_per_active_account,
  {round_ratio_sql("total_open_accounts", "total_users_with_open_accounts", 2)} AS accounts_per_user,
  total_users_with_open_accounts - active_users_7d AS inactive_users_7d,
  {_PERCENT.format(f"(CAST(1 AS DECIMAL(12, 6)) - {_RATE})")} AS inactive_rate_7d_pct,
  year(metric_date) AS metric_year, month(metric_date) AS metric_month, quarter(metric_date) AS metric_quarter,
  dayofweek(metric_date) AS metric_day_of_week, date_format(metric_date, 'yyyy-MM') AS metric_year_month,
  concat(year(metric_date), '-Q', quarter(metric_date)) AS metric_year_quarter,
  date_format(metric_date, 'MMMM yyyy') AS metric_month_name, date_format(metric_date, 'EEEE') AS metric_day_name,
  CASE WHEN active_rate_7d >= 0.7D THEN 'EXCELLENT' WHEN active_rate_7d >= 0.5D THEN 'GOOD'
       WHEN active_rate_7d >= 0.3D THEN 'AVERAGE' ELSE 'NEEDS_ATTENTION' END AS performance_category,
  -- The report holds a single day, so it has no earlier rates to compare with.
  CAST(NULL AS DOUBLE) AS active_rate_7d_prev_day, CAST(NULL AS DOUBLE) AS active_rate_7d_day_change,
  CAST(NULL AS DOUBLE) AS active_rate_7d_prev_week, CAST(NULL AS DOUBLE) AS active_rate_7d_week_change,
  load_timestamp
FROM {{db}}.fact_7d_active_users WHERE metric_date = DATE'{{day}}'""",
    "fact_account_trans_daily_view": """
SELECT trans_date, account_id_hashed, user_id_hashed, account_type, account_status, transactions_num,
  transactions_num_7d_rolling, transactions_num_30d_rolling, is_first_transaction, days_since_account_created,
  days_since_last_transaction,
  CASE WHEN transactions_num_7d_rolling >= 20 THEN 'VERY_HIGH' WHEN transactions_num_7d_rolling >= 10 THEN 'HIGH'
       WHEN transactions_num_7d_rolling >= 5 THEN 'MEDIUM' WHEN transactions_num_7d_rolling >= 1 THEN 'LOW'
       ELSE 'NONE' END AS transaction_velocity_7d,
  CASE WHEN is_first_transaction THEN 'ACTIVATION' WHEN days_since_account_created <= 30 THEN 'ONBOARDING'
       WHEN days_since_account_created <= 90 THEN 'GROWTH' ELSE 'MATURE' END AS lifecycle_phase,
  CASE WHEN days_since_last_transaction = 0 THEN 'CURRENT' WHEN days_since_last_transaction <= 7 THEN 'RECENT'
       WHEN days_since_last_transaction <= 30 THEN 'CASUAL' ELSE 'DORMANT' END AS recency_segment,
  year(trans_date) AS trans_year, month(trans_date) AS trans_month, quarter(trans_date) AS trans_quarter,
  dayofweek(trans_date) AS trans_day_of_week, date_format(trans_date, 'yyyy-MM') AS trans_year_month,
  concat(year(trans_date), '-Q', quarter(trans_date)) AS trans_year_quarter,
  date_format(trans_date, 'EEEE') AS trans_day_name, dayofweek(trans_date) IN (1, 7) AS is_weekend,
  load_timestamp
FROM {db}.fact_account_trans_daily""",
}


def _publish_table(spark: SparkSession, warehouse: Warehouse, table: str, database: str) -> None:
    name = f"{database}.{table}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and owns its files; it is not replaced")
        spark.sql(f"DROP TABLE {name}")  # the catalog's entry only
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored_schema(table, warehouse.semantics))
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({PARTITION_COLUMN[table]}) "
              f"LOCATION '{warehouse.path(table)}' COMMENT '{DESCRIPTIONS[table]}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def publish(spark: SparkSession, warehouse: Warehouse, as_of, database: str = DATABASE) -> DataFrame:
    """Publish the stored tables and the views over them, and list them as the catalog has them.

    Publishing again replaces the objects.  A table of the same name that owns
    its files is left alone, with an error.  The objects last as long as the
    catalog: with a shared metastore, for all later sessions.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in TABLES:
        _publish_table(spark, warehouse, table, database)
    for view, sql in VIEWS.items():
        text = sql.format(db=database, day=as_date(as_of).isoformat())
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} COMMENT '{DESCRIPTIONS[view]}' AS {text}")
    return published(spark, database)


def published(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """(object_name, object_type, partition_column, row_count, description) of the eight objects, by name."""
    rows = []
    for name in [*TABLES, *VIEW_NAMES.values()]:
        entry = spark.catalog.getTable(f"{database}.{name}")
        parts = [c.name for c in spark.catalog.listColumns(f"{database}.{name}") if c.isPartition]
        rows.append(spark.table(f"{database}.{name}").agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("object_name"), F.lit("VIEW" if entry.tableType == "VIEW" else "TABLE").alias("object_type"),
            F.lit(parts[0] if parts else None).cast("string").alias("partition_column"), "row_count",
            F.lit(entry.description).alias("description")))
    return reduce(DataFrame.unionByName, rows)
