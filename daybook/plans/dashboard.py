"""All dashboard panels of a report date, built in one run from shared tables.

Each panel alone would build its own snapshot from the whole history.  Here the
run first stores what they have in common: the KPI of every day that some panel
shows, the account snapshot of a few days, and the transaction fact.  The panels
are then small queries over these tables.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.dates import as_date
from daybook.operators import fact, kpi, metrics, reports, snapshot, views
from daybook.operators.snapshot import CORRECTED, DEFAULT_END, DEFAULT_START, report_days
from daybook.plans import store
from daybook.sources.ingest import CleanSources

# The columns that identify a row of each panel.
PANEL_KEYS = {
    "kpi_headline": ["metric_date"],
    "active_rate_vs_target": ["metric_date"],
    "weekly_active_summary": ["week_ending"],
    "active_inactive_split": ["segment"],
    "weekday_pattern": ["day_of_week"],
    "account_totals": ["metric_date"],
    "lifecycle_distribution": ["lifecycle_category"],
    "status_by_type": ["account_type"],
    "churn_risk": ["rank"],
    "reopening_success": [],
    "reopening_success_by_quarter": ["quarter_start"],
    "average_account_age": ["grouping", "group_value"],
    "volume_headline": ["metric_date"],
    "monthly_volume_by_type": ["month_start", "account_type"],
    "velocity_distribution": ["velocity_band"],
    "lifecycle_phase_breakdown": ["lifecycle_phase"],
    "top_segments": ["rank"],
    "cohort_retention": ["cohort_month"],
    "engagement_distribution": ["engagement_score"],
    "engagement_trend": ["month_start"],
    "activity_segment_evolution": ["month_start", "segment"],
    "maturity_analysis": ["maturity"],
}
FIRST_MONTH = "2020-03-01"
LAST_MONTH = "2020-08-31"


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def panels(spark: SparkSession, clean: CleanSources, raw_transactions: DataFrame, as_of,
           shared: str) -> dict[str, DataFrame]:
    """Every panel by name; the tables they share are stored below ``shared``."""
    as_of = as_date(as_of)
    trailing = reports.trailing_days(as_of, 90)
    sundays = reports.week_ending_days(as_of, 6)
    first = min(as_date(DEFAULT_START), as_of)
    compared = [d for d in (as_of - timedelta(days=7), as_of - timedelta(days=1), as_of) if d >= first]

    def snapshots(days) -> DataFrame:
        return snapshot.account_snapshots(clean, semantics=CORRECTED, days=days)

    kpi_days = report_days(days=[*trailing, *sundays, *compared])
    rates = _stored(kpi.active_users_7d(spark, snapshots(kpi_days), semantics=CORRECTED, days=kpi_days),
                    store.subfolder(shared, "kpi"))

    def rates_on(days) -> DataFrame:
        return rates.where(F.col("metric_date").isin(days))

    months = reports.month_report_days(FIRST_MONTH, as_of)
    week = report_days(as_of - timedelta(days=6), as_of)
    fact_range = report_days(DEFAULT_START, DEFAULT_END)
    accounts = _stored(snapshots([*months, *week, *fact_range]), store.subfolder(shared, "accounts"))
    facts = _stored(fact.transaction_fact(clean.transactions, accounts, min(week + fact_range),
                                          max(week + fact_range), CORRECTED), store.subfolder(shared, "fact"))

    def facts_on(days) -> DataFrame:
        return facts.where(F.col("trans_date").isin(days))

    monthly = accounts.where(F.col("metric_date").isin(months))
    today = accounts.where(F.col("metric_date") == F.lit(as_of))
    two_days = accounts.where(F.col("metric_date") >= F.lit(as_of - timedelta(days=1)))
    headline = views.active_users_report(rates_on(compared), as_of, CORRECTED)
    engagement = views.account_engagement(metrics.account_metrics_daily(today, CORRECTED))
    return {
        "kpi_headline": reports.kpi_headline(headline, rates_on(compared), as_of),
        "active_rate_vs_target": reports.active_rate_vs_target(rates_on(trailing)),
        "weekly_active_summary": reports.weekly_active_summary(rates_on(sundays), as_of),
        "active_inactive_split": reports.active_inactive_split(rates_on([as_of]), as_of),
        "weekday_pattern": reports.weekday_pattern(rates_on(trailing)),
        "account_totals": reports.account_totals(two_days, as_of),
        "lifecycle_distribution": reports.lifecycle_distribution(today, as_of),
        "status_by_type": reports.status_by_type(today, as_of),
        "churn_risk": reports.churn_risk(today, as_of),
        "reopening_success": reports.reopening_success(today, as_of),
        "reopening_success_by_quarter": reports.reopening_success_by_quarter(today, as_of),
        "average_account_age": reports.average_account_age(today, as_of),
        "volume_headline": reports.volume_headline(raw_transactions, as_of),
        "monthly_volume_by_type": reports.monthly_volume_by_type(clean.transactions, clean.accounts,
                                                                 FIRST_MONTH, LAST_MONTH),
        "velocity_distribution": reports.velocity_distribution(today, as_of),
        "lifecycle_phase_breakdown": reports.lifecycle_phase_breakdown(facts_on(fact_range)),
        "top_segments": reports.top_segments(facts_on(week)),
        "cohort_retention": reports.cohort_retention(clean.transactions, clean.accounts, as_of,
                                                     (0, 1, 2, 3, 6, 12)),
        "engagement_distribution": reports.engagement_distribution(engagement, as_of),
        "engagement_trend": reports.engagement_trend(monthly, FIRST_MONTH, as_of),
        "activity_segment_evolution": reports.activity_segment_evolution(monthly, FIRST_MONTH, as_of),
        "maturity_analysis": reports.maturity_analysis(today, as_of),
    }


def figures(panel: DataFrame, name: str) -> DataFrame:
    """(panel, item, measure, value): a row for each number in a panel, outside its key."""
    key = PANEL_KEYS[name]
    measures = [f.name for f in panel.schema if isinstance(f.dataType, T.NumericType) and f.name not in key]
    item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    return panel.select(F.lit(name).alias("panel"), item.alias("item"),
                        *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        ["panel", "item"], measures, "measure", "value")


def refresh(spark: SparkSession, clean: CleanSources, raw_transactions: DataFrame, as_of, root: str) -> DataFrame:
    """Store every panel under its name below ``root``, replacing earlier ones, and return all figures."""
    built = panels(spark, clean, raw_transactions, as_of, store.subfolder(root, "shared"))
    return reduce(DataFrame.unionByName, [
        figures(_stored(panel, store.subfolder(root, "panels", name)), name) for name, panel in built.items()])
