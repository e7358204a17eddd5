"""Named jobs: each reads the raw feeds from a folder and returns one DataFrame.

Every job takes ``(spark, source_dir)`` plus keyword parameters whose defaults
are the warehouse's standard run (2020-08-01 to 2020-08-12, report date
2020-08-12).  Jobs that store tables write below the session's shared
checkpoint folder (``spark.checkpoint.dir``) unless given ``store_dir``.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import as_date
from daybook.operators import (approx, behaviour, churn, fact, kpi, lifecycle, metrics, reports,
                               segments, snapshot, survival, usage_shift, views)
from daybook.operators.snapshot import (AS_WRITTEN, CORRECTED, DEFAULT_END, DEFAULT_START,
                                        check_semantics, report_days)
from daybook.plans import compaction, dashboard, publish, store, warehouse
from daybook.session import storage_root
from daybook.sources import ingest, quality
from daybook.sources.ingest import CleanSources, clean_sources
from daybook.sources.raw import read_sources, table_path
from daybook.streaming import feeds

DEFAULT_AS_OF = "2020-08-12"


def load_clean(spark: SparkSession, source_dir: str) -> CleanSources:
    """Read the four feeds and apply the ingest rules."""
    return clean_sources(read_sources(spark, source_dir))


def snapshot_frame(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                   semantics: str = AS_WRITTEN) -> DataFrame:
    return snapshot.account_snapshots(load_clean(spark, source_dir), start, end, semantics)


def _load(spark, source_dir, table, start, end, semantics, store_dir) -> DataFrame:
    """Check and store one warehouse table for the range, and return the rows read back.

    Each load has a store of its own unless ``store_dir`` names one.
    """
    house = warehouse.Warehouse(_store_root(spark, store_dir, f"load_{table}", source_dir), semantics)
    return warehouse.load_table(spark, load_clean(spark, source_dir), house, table, start, end)


def account_snapshot_backfill(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                              end=DEFAULT_END,
                              store_dir: str | None = None) -> DataFrame:
    """Daily account snapshot as the warehouse SQL computes it."""
    return _load(spark, source_dir, "dim_accounts", start, end, AS_WRITTEN, store_dir)


def account_snapshot_backfill_corrected(spark: SparkSession, source_dir: str,
                                        start=DEFAULT_START, end=DEFAULT_END,
                                        store_dir: str | None = None) -> DataFrame:
    """Daily account snapshot with the documented intent."""
    return _load(spark, source_dir, "dim_accounts", start, end, CORRECTED, store_dir)


def _metrics(spark, source_dir, start, end, semantics) -> DataFrame:
    snap = snapshot_frame(spark, source_dir, start, end, semantics)
    return metrics.account_metrics_daily(snap, semantics)


def account_metrics_daily_load(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                               end=DEFAULT_END,
                               store_dir: str | None = None) -> DataFrame:
    """Daily account metrics from the as-written snapshot."""
    return _load(spark, source_dir, "dim_account_metrics_daily", start, end, AS_WRITTEN, store_dir)


def account_metrics_daily_load_corrected(spark: SparkSession, source_dir: str,
                                         start=DEFAULT_START, end=DEFAULT_END,
                                         store_dir: str | None = None) -> DataFrame:
    """Daily account metrics from the corrected snapshot."""
    return _load(spark, source_dir, "dim_account_metrics_daily", start, end, CORRECTED, store_dir)


def kpi_frame(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END,
              semantics: str = AS_WRITTEN) -> DataFrame:
    snap = snapshot_frame(spark, source_dir, start, end, semantics)
    return kpi.active_users_7d(spark, snap, start, end, semantics)


def active_users_7d_load(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                         end=DEFAULT_END,
                         store_dir: str | None = None) -> DataFrame:
    """Daily 7-day active users KPI, as the warehouse SQL computes it."""
    return _load(spark, source_dir, "fact_7d_active_users", start, end, AS_WRITTEN, store_dir)


def active_users_7d_load_corrected(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                                   end=DEFAULT_END,
                                   store_dir: str | None = None) -> DataFrame:
    """Daily 7-day active users KPI with each user's volume counted once."""
    return _load(spark, source_dir, "fact_7d_active_users", start, end, CORRECTED, store_dir)


def fact_frame(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END,
               semantics: str = AS_WRITTEN) -> DataFrame:
    clean = load_clean(spark, source_dir)
    snap = snapshot.account_snapshots(clean, start, end, semantics)
    return fact.transaction_fact(clean.transactions, snap, start, end, semantics)


def transaction_fact_load(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                          end=DEFAULT_END,
                          store_dir: str | None = None) -> DataFrame:
    """Transaction fact, as the warehouse SQL computes it (recency always 0)."""
    return _load(spark, source_dir, "fact_account_trans_daily", start, end, AS_WRITTEN, store_dir)


def transaction_fact_load_corrected(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                                    end=DEFAULT_END,
                                    store_dir: str | None = None) -> DataFrame:
    """Transaction fact with real days since the previous transaction day."""
    return _load(spark, source_dir, "fact_account_trans_daily", start, end, CORRECTED, store_dir)


# --- views and sample queries ------------------------------------------------------------

def _snapshot_on(spark, source_dir, days, semantics) -> DataFrame:
    return snapshot.account_snapshots(load_clean(spark, source_dir), semantics=semantics,
                                      days=days)


def account_profile(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Identity and lifecycle of every account on the report date."""
    return views.account_profile(_snapshot_on(spark, source_dir, [as_of], AS_WRITTEN), as_of)


def account_engagement(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                       end=DEFAULT_END) -> DataFrame:
    """Daily metrics with engagement segments and calendar parts."""
    return views.account_engagement(_metrics(spark, source_dir, start, end, AS_WRITTEN))


def _report(spark, source_dir, as_of, semantics) -> DataFrame:
    as_of = as_date(as_of)
    if semantics == AS_WRITTEN:
        days = [as_of]
    else:
        first = min(as_date(DEFAULT_START), as_of)
        days = [d for d in (as_of - timedelta(days=7), as_of - timedelta(days=1), as_of)
                if d >= first]
    snap = _snapshot_on(spark, source_dir, days, semantics)
    kpi_rows = kpi.active_users_7d(spark, snap, semantics=semantics, days=days)
    return views.active_users_report(kpi_rows, as_of, semantics)


def active_users_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One day's KPI report, as the warehouse view computes it (trend columns NULL)."""
    return _report(spark, source_dir, as_of, AS_WRITTEN)


def active_users_report_corrected(spark: SparkSession, source_dir: str,
                                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """One day's corrected KPI report with day and week changes by calendar day."""
    return _report(spark, source_dir, as_of, CORRECTED)


def transaction_report(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                       end=DEFAULT_END) -> DataFrame:
    """Transaction fact with velocity, phase, recency and calendar labels."""
    return views.transaction_report(fact_frame(spark, source_dir, start, end, AS_WRITTEN))


def transaction_report_corrected(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                                 end=DEFAULT_END) -> DataFrame:
    """Transaction report over the corrected fact (real recency segments)."""
    return views.transaction_report(fact_frame(spark, source_dir, start, end, CORRECTED))


def active_user_trend(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                      end=DEFAULT_END) -> DataFrame:
    """Daily users with open accounts, active users and rate, in date order."""
    return views.active_user_trend(kpi_frame(spark, source_dir, start, end, AS_WRITTEN))


def status_distribution(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts and percentage per status on the report date."""
    return views.status_distribution(_snapshot_on(spark, source_dir, [as_of], AS_WRITTEN), as_of)


def top_active_accounts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        k: int = 10) -> DataFrame:
    """The k open accounts with the most transactions in the last 7 days."""
    return views.top_active_accounts(_snapshot_on(spark, source_dir, [as_of], AS_WRITTEN),
                                     as_of, k)


# --- dashboard reports ---------------------------------------------------------------

def _corrected_on(spark, source_dir, days) -> DataFrame:
    return _snapshot_on(spark, source_dir, days, CORRECTED)


def average_account_age(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean account age overall, by status and by type."""
    return reports.average_account_age(_corrected_on(spark, source_dir, [as_of]), as_of)


def account_totals(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total, open and closed accounts with their change from the day before."""
    as_of = as_date(as_of)
    days = [as_of - timedelta(days=1), as_of]
    return reports.account_totals(_corrected_on(spark, source_dir, days), as_of)


def lifecycle_distribution(spark: SparkSession, source_dir: str,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts and share per lifecycle category."""
    return reports.lifecycle_distribution(_corrected_on(spark, source_dir, [as_of]), as_of)


def status_by_type(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open and closed accounts and open rate per account type."""
    return reports.status_by_type(_corrected_on(spark, source_dir, [as_of]), as_of)


def churn_risk(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 10,
               critical: int = 50, high: int = 36, medium: int = 30) -> DataFrame:
    """Open accounts most at risk of churning."""
    return reports.churn_risk(_corrected_on(spark, source_dir, [as_of]), as_of, k, critical,
                              high, medium)


def reopening_success(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Reopened accounts still open or closed again."""
    return reports.reopening_success(_corrected_on(spark, source_dir, [as_of]), as_of)


def reopening_success_by_quarter(spark: SparkSession, source_dir: str,
                                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Reopening success per quarter of the last reopening."""
    return reports.reopening_success_by_quarter(_corrected_on(spark, source_dir, [as_of]), as_of)


def velocity_distribution(spark: SparkSession, source_dir: str,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of accounts per 7-day velocity band."""
    return reports.velocity_distribution(_corrected_on(spark, source_dir, [as_of]), as_of)


def maturity_analysis(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts, 7-day active accounts and mean 7-day volume per maturity band."""
    return reports.maturity_analysis(_corrected_on(spark, source_dir, [as_of]), as_of)


def engagement_distribution(spark: SparkSession, source_dir: str,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts and share per engagement score."""
    snap = _snapshot_on(spark, source_dir, [as_of], AS_WRITTEN)
    engagement = views.account_engagement(metrics.account_metrics_daily(snap, AS_WRITTEN))
    return reports.engagement_distribution(engagement, as_of)


def engagement_trend(spark: SparkSession, source_dir: str, first_month="2020-03-01",
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean engagement score on each month's last snapshot day."""
    days = reports.month_report_days(first_month, as_of)
    return reports.engagement_trend(_corrected_on(spark, source_dir, days), first_month, as_of)


def activity_segment_evolution(spark: SparkSession, source_dir: str, first_month="2020-03-01",
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of accounts per activity segment on each month's last snapshot day."""
    days = reports.month_report_days(first_month, as_of)
    return reports.activity_segment_evolution(_corrected_on(spark, source_dir, days),
                                              first_month, as_of)


def _corrected_kpi(spark, source_dir, days) -> DataFrame:
    snap = _corrected_on(spark, source_dir, days)
    return kpi.active_users_7d(spark, snap, semantics=CORRECTED, days=days)


def _daily_rates(spark, source_dir, days) -> DataFrame:
    """The corrected active rate of each day of a period without gaps."""
    clean = load_clean(spark, source_dir)
    return kpi.active_rate_by_day(lifecycle.account_status_history(clean), clean.transactions, days[0], days[-1])


def kpi_headline(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headline tile of the active-users dashboard."""
    as_of = as_date(as_of)
    first = min(as_date(DEFAULT_START), as_of)
    days = [d for d in (as_of - timedelta(days=7), as_of - timedelta(days=1), as_of)
            if d >= first]
    kpi_rows = _corrected_kpi(spark, source_dir, days)
    report = views.active_users_report(kpi_rows, as_of, CORRECTED)
    return reports.kpi_headline(report, kpi_rows, as_of)


def active_rate_vs_target(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          days: int = 90, target: float = 0.6) -> DataFrame:
    """Trailing daily active rate against a target."""
    listed = reports.trailing_days(as_of, days)
    return reports.active_rate_vs_target(_daily_rates(spark, source_dir, listed), target)


def weekly_active_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          weeks: int = 5) -> DataFrame:
    """Sunday KPI snapshots with the relative change from the Sunday before."""
    sundays = reports.week_ending_days(as_of, weeks + 1)
    return reports.weekly_active_summary(_corrected_kpi(spark, source_dir, sundays), as_of, weeks)


def active_inactive_split(spark: SparkSession, source_dir: str,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active and inactive users with an open account."""
    return reports.active_inactive_split(_corrected_kpi(spark, source_dir, [as_of]), as_of)


def active_rate_drivers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """How much each user group added to the change of the active rate."""
    after = as_date(as_of)
    before = after - timedelta(days=days)
    return kpi.active_rate_drivers(_corrected_on(spark, source_dir, [before, after]), before, after)


def weekday_pattern(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                    days: int = 90) -> DataFrame:
    """Mean active rate per weekday over a trailing period."""
    listed = reports.trailing_days(as_of, days)
    return reports.weekday_pattern(_daily_rates(spark, source_dir, listed))


def volume_headline(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily, 7-day and per-account transaction volume with their changes."""
    return reports.volume_headline(read_sources(spark, source_dir).transactions, as_of)


def monthly_volume_by_type(spark: SparkSession, source_dir: str, start="2020-03-01",
                           end="2020-08-31") -> DataFrame:
    """Monthly transaction volume per account type label."""
    clean = load_clean(spark, source_dir)
    return reports.monthly_volume_by_type(clean.transactions, clean.accounts, start, end)


def lifecycle_phase_breakdown(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                              end=DEFAULT_END) -> DataFrame:
    """Fact rows, share and mean 7-day volume per lifecycle phase."""
    return reports.lifecycle_phase_breakdown(fact_frame(spark, source_dir, start, end, CORRECTED))


def top_segments(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                 k: int = 3) -> DataFrame:
    """Top segments by 7-day volume from each account's latest fact row of the week."""
    as_of = as_date(as_of)
    week = fact_frame(spark, source_dir, as_of - timedelta(days=6), as_of, CORRECTED)
    return reports.top_segments(week, k)


def cohort_retention(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                     offsets=(0, 1, 2, 3, 6, 12)) -> DataFrame:
    """Monthly opening cohorts and their transacting share by month offset."""
    clean = load_clean(spark, source_dir)
    return reports.cohort_retention(clean.transactions, clean.accounts, as_of, offsets)


def dashboard_refresh(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                      store_dir: str | None = None) -> DataFrame:
    """Build and store all dashboard panels of a date, and return every figure in one table."""
    raw = read_sources(spark, source_dir)
    return dashboard.refresh(spark, clean_sources(raw), raw.transactions, as_of,
                             _store_root(spark, store_dir, "dashboard", source_dir))


# --- ingest, quality and lifecycle -------------------------------------------------------

def _store_root(spark: SparkSession, store_dir: str | None, name: str,
                source_dir: str) -> str:
    """``store_dir``, or a folder below the shared checkpoint folder for this job and source.

    The source folder is part of the default location, so stored tables and
    stream checkpoints of different inputs never mix.
    """
    if store_dir:
        return store_dir
    source_key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return storage_root(spark, "daybook", name, source_key)


def ingest_sources(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write clean typed copies of the four feeds and a quarantine; report the row counts."""
    raw = read_sources(spark, source_dir)
    root = _store_root(spark, store_dir, "ingest", source_dir)
    for name, df in ingest.clean_copies(raw).items():
        df.write.mode("overwrite").parquet(table_path(store.subfolder(root, "clean"), name))
    ingest.quarantine(raw).write.mode("overwrite").parquet(store.subfolder(root, "quarantine"))
    return ingest.ingest_report(raw)


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each data-quality rule per source table."""
    return quality.source_quality_report(read_sources(spark, source_dir))


def account_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of constant open or closed status per account."""
    return lifecycle.account_status_history(load_clean(spark, source_dir))


def account_status_transitions(spark: SparkSession, source_dir: str, start="2020-03-01",
                               end="2020-08-31") -> DataFrame:
    """Accounts that close, reopen or open on each day, to watch closure waves."""
    return behaviour.status_transitions(account_status_history(spark, source_dir), start, end)


def user_multi_account_mix(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Users by number and mix of open accounts on the report date."""
    return behaviour.multi_account_mix(_corrected_on(spark, source_dir, [as_of]))


def transaction_anomaly_days(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                             end=DEFAULT_END, multiple: float = 5) -> DataFrame:
    """Account-days far above the account's own trailing mean, for fraud and quality review."""
    return behaviour.anomaly_days(read_sources(spark, source_dir).transactions, start, end, multiple)


def dormancy_reactivation(spark: SparkSession, source_dir: str, start="2020-03-02", end="2020-08-30",
                          min_idle_days: int = 30, store_dir: str | None = None) -> DataFrame:
    """Accounts that transact again after a long pause.

    The rows are stored as ``accounts``, and their number in each week as ``weeks``.
    """
    clean = load_clean(spark, source_dir)
    root = _store_root(spark, store_dir, "reactivation", source_dir)
    path = store.subfolder(root, "accounts")
    behaviour.reactivations(lifecycle.account_status_history(clean), clean.accounts, clean.transactions,
                            start, end, min_idle_days).write.mode("overwrite").parquet(path)
    found = spark.read.parquet(path)
    behaviour.reactivations_per_week(found).write.mode("overwrite").parquet(store.subfolder(root, "weeks"))
    return found


def usage_shift_detection(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          min_score: float = 12) -> DataFrame:
    """Open accounts that are lastingly used more or less often than before, and since when."""
    return usage_shift.usage_shifts(_corrected_on(spark, source_dir, [as_of]),
                                    read_sources(spark, source_dir).transactions, as_of, min_score)


def closure_survival(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of accounts not yet closed at each age, per account type."""
    return survival.closure_survival(load_clean(spark, source_dir), as_of)


def closed_account_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed periods during which an account kept transacting, for compliance review."""
    clean = load_clean(spark, source_dir)
    return survival.closed_account_activity(lifecycle.account_status_history(clean), clean.transactions)


def monthly_user_growth(spark: SparkSession, source_dir: str, as_of="2020-08-31") -> DataFrame:
    """New, retained, returned and lost active users of each month."""
    return survival.monthly_user_growth(load_clean(spark, source_dir), as_of)


def user_segments(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    """Users with open accounts in a few segments by accounts held and recent activity."""
    users = kpi.user_daily_activity(_corrected_on(spark, source_dir, [as_of])).where("open_accounts > 0")
    storage_root(spark)  # the clustering checkpoints its input
    return segments.user_segments(users.select("user_id_hashed", *segments.MEASURES), k)


def churn_prediction(spark: SparkSession, source_dir: str, score_date="2020-08-01",
                     store_dir: str | None = None) -> DataFrame:
    """Chance of each active account to stop transacting in the next 30 days, and whether it did.

    The model is stored as ``model/<score date>`` and the figures on its quality
    as ``quality/<score date>``; :func:`churn_scores` applies it to later dates.
    """
    clean, day = load_clean(spark, source_dir), as_date(score_date)
    root = _store_root(spark, store_dir, "churn", source_dir)
    model = churn.train(churn.observations(clean, churn.training_dates(day)).checkpoint(),
                        store.subfolder(root, "model", day.isoformat()))
    path = store.subfolder(root, "scores", day.isoformat())
    churn.score(churn.observations(clean, [day]), model).write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    churn.quality(scored).write.mode("overwrite").parquet(store.subfolder(root, "quality", day.isoformat()))
    return scored


def churn_scores(spark: SparkSession, source_dir: str, model_date, score_date, store_dir: str | None = None) -> DataFrame:
    """Score a later date with the model that :func:`churn_prediction` stored for ``model_date``."""
    root = _store_root(spark, store_dir, "churn", source_dir)
    model = churn.PipelineModel.load(store.subfolder(root, "model", as_date(model_date).isoformat()))
    return churn.score(churn.observations(load_clean(spark, source_dir), [score_date]), model)


def user_daily_activity(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                        end=DEFAULT_END) -> DataFrame:
    """Daily per-user accounts, open accounts and 7- and 30-day open activity."""
    snap = snapshot_frame(spark, source_dir, start, end, CORRECTED)
    return kpi.user_daily_activity(snap).select(
        "metric_date", "user_id_hashed", "accounts", "open_accounts", "active_open_accounts",
        "open_transactions_7d", "open_transactions_30d", "is_active_7d")


def status_semantics_diff(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                          end=DEFAULT_END) -> DataFrame:
    """Account-days whose status or lifecycle counts differ between the two semantics."""
    pair = snapshot.semantics_pair(load_clean(spark, source_dir), start, end)
    differs = ((F.col("status_as_written") != F.col("status_corrected"))
               | (F.col("closures_as_written") != F.col("closures_corrected"))
               | (F.col("reopenings_as_written") != F.col("reopenings_corrected")))
    return pair.where(differs)


def approx_active_users_7d(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                           end=DEFAULT_END) -> DataFrame:
    """Approximate distinct users active in the trailing 7 days, per day."""
    clean = load_clean(spark, source_dir)
    return approx.approx_active_users_7d(spark, clean.transactions, clean.accounts, start, end)


def approx_activity_quantiles(spark: SparkSession, source_dir: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate quantiles of open accounts' 30-day counts per account type."""
    return approx.approx_activity_quantiles(_corrected_on(spark, source_dir, [as_of]), as_of)


# --- warehouse loads -----------------------------------------------------------------------

def _warehouse(spark, store_dir, mode, source_dir) -> warehouse.Warehouse:
    return warehouse.Warehouse(_store_root(spark, store_dir, "warehouse", source_dir),
                               check_semantics(mode))


def warehouse_backfill(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                       end=DEFAULT_END, mode: str = AS_WRITTEN,
                       store_dir: str | None = None) -> DataFrame:
    """Load the four warehouse tables for a range and report the stored partitions."""
    return warehouse.backfill(spark, load_clean(spark, source_dir),
                              _warehouse(spark, store_dir, mode, source_dir), start, end)


def daily_refresh(spark: SparkSession, source_dir: str, day=DEFAULT_AS_OF,
                  mode: str = AS_WRITTEN, store_dir: str | None = None) -> DataFrame:
    """Refresh the four warehouse tables for one run date."""
    return warehouse.refresh_day(spark, load_clean(spark, source_dir),
                                 _warehouse(spark, store_dir, mode, source_dir), day)


def warehouse_validation(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                         end=DEFAULT_END, store_dir: str | None = None) -> DataFrame:
    """Backfill the range, read the tables back and check them; fail on any violation."""
    house = _warehouse(spark, store_dir, AS_WRITTEN, source_dir)
    warehouse.load_dates(spark, load_clean(spark, source_dir), house, report_days(start, end))
    report = warehouse.validate(spark, house, start, end)
    rows = warehouse.assert_valid(report).collect()
    return spark.createDataFrame(rows, "table_name string, check string, violations long")


def warehouse_publish(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                      store_dir: str | None = None, database: str = publish.DATABASE) -> DataFrame:
    """Load the range into an empty store and publish its tables and views in the catalog."""
    root = _store_root(spark, store_dir, f"published-{uuid.uuid4().hex}", source_dir)
    house = warehouse.Warehouse(root, AS_WRITTEN)
    warehouse.load_dates(spark, load_clean(spark, source_dir), house, report_days(start, end))
    return publish.publish(spark, house, end, database)


def warehouse_compaction(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                         mode: str = AS_WRITTEN, target_mb: float = 128, store_dir: str | None = None) -> DataFrame:
    """Rewrite the stored dates into few files ordered by account; dates not stored yet are loaded first."""
    house = _warehouse(spark, store_dir, mode, source_dir)
    warehouse.resume_backfill(spark, load_clean(spark, source_dir), house, start, end)
    return compaction.compact(spark, house, as_date(start), as_date(end), target_mb)


def fact_source_reconciliation(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                               end=DEFAULT_END, store_dir: str | None = None) -> DataFrame:
    """Positive source rows against the stored transaction fact per day, drops by reason.

    Dates that are not stored yet are loaded first; stored ones are read as they are.
    """
    raw = read_sources(spark, source_dir)
    clean = clean_sources(raw)
    house = _warehouse(spark, store_dir, AS_WRITTEN, source_dir)
    warehouse.resume_backfill(spark, clean, house, start, end)
    fact_rows = house.read(spark, "fact_account_trans_daily", start, end)
    return warehouse.reconcile_fact(spark, clean, raw.transactions, fact_rows, start, end)


def account_current_state_upsert(spark: SparkSession, source_dir: str, day=DEFAULT_AS_OF,
                                 start=DEFAULT_START, store_dir: str | None = None) -> DataFrame:
    """Merge each day's corrected snapshot into a one-row-per-account state table.

    The table only moves forward: a day before its newest one gets a table of its own.
    """
    root = _store_root(spark, store_dir, "current_state", source_dir)
    days = report_days(start, day)
    snap = snapshot_frame(spark, source_dir, days[0], days[-1], CORRECTED).checkpoint(eager=True)
    path = warehouse.current_state_path(spark, root, days[-1])
    warehouse.merge_current_state(spark, snap, path, days)
    return warehouse.read_current_state(spark, path)


# --- streaming -------------------------------------------------------------------------

def streaming_daily_partials(spark: SparkSession, source_dir: str,
                             store_dir: str | None = None) -> DataFrame:
    """Per account-day partial aggregates, folded from the transaction feed as a stream."""
    return feeds.daily_partials(spark, source_dir, _store_root(spark, store_dir, "stream_partials", source_dir))


def streaming_daily_volume(spark: SparkSession, source_dir: str,
                           store_dir: str | None = None) -> DataFrame:
    """Running daily volume and transacting accounts from the transaction stream."""
    return feeds.daily_volume(spark, source_dir, _store_root(spark, store_dir, "stream_volume", source_dir))


def streaming_account_status(spark: SparkSession, source_dir: str,
                             store_dir: str | None = None) -> DataFrame:
    """Current account status from the closure and reopening streams."""
    return feeds.account_status(spark, source_dir, _store_root(spark, store_dir, "stream_status", source_dir))


def streaming_active_users_7d(spark: SparkSession, source_dir: str, start=DEFAULT_START,
                              end=DEFAULT_END, store_dir: str | None = None) -> DataFrame:
    """Corrected daily 7-day active users KPI kept current from the three event streams."""
    clean = load_clean(spark, source_dir)
    return feeds.active_users_7d(spark, source_dir, clean,
                                 _store_root(spark, store_dir, "stream_kpi", source_dir), start, end)
