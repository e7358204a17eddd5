"""Dashboard datasets: the figures behind each panel of the account dashboards.

Every report is an aggregation over a warehouse table (snapshot, KPI or
transaction fact) or over the raw feeds.  Windows and lookups that compare
periods run over already aggregated rows (one per day, month, quarter or
label), never over accounts, and compare by calendar, not by row position.
Shares are percentages of the panel's total, unrounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import dates, labels
from daybook.functions.dates import as_date, utc_date
from daybook.functions.numeric import percent_of
from daybook.operators.fact import positive_transactions
from daybook.sources.ingest import ACCOUNT


def _on(snapshot: DataFrame, as_of) -> DataFrame:
    return snapshot.where(F.col("metric_date") == F.lit(as_date(as_of)))


def _with_share(counts: DataFrame, count_column: str, share_name: str = "share") -> DataFrame:
    """Add ``count * 100 / total``; the window spans the few aggregated rows only."""
    total = F.sum(count_column).over(Window.partitionBy())
    return counts.withColumn(share_name, percent_of(F.col(count_column), total))


# --- account health -------------------------------------------------------------------

def account_totals(snapshot: DataFrame, as_of) -> DataFrame:
    """Total, open and closed accounts on ``as_of`` with their change from the day before."""
    as_of = as_date(as_of)
    before = as_of - dt.timedelta(days=1)
    rows = snapshot.where(F.col("metric_date").isin(as_of, before))
    is_today = F.col("metric_date") == F.lit(as_of)
    is_open = F.col("current_status") == "OPEN"
    is_closed = F.col("current_status") == "CLOSED"
    agg = rows.agg(
        F.count_if(is_today).alias("total_accounts"),
        F.count_if(is_today & is_open).alias("open_accounts"),
        F.count_if(is_today & is_closed).alias("closed_accounts"),
        F.count_if(~is_today).alias("_total_before"),
        F.count_if(~is_today & is_open).alias("_open_before"),
        F.count_if(~is_today & is_closed).alias("_closed_before"),
    )
    return agg.select(
        F.lit(as_of).alias("metric_date"),
        F.col("total_accounts").cast("long"), F.col("open_accounts").cast("long"),
        F.col("closed_accounts").cast("long"),
        (F.col("total_accounts") - F.col("_total_before")).cast("long").alias("total_change"),
        (F.col("open_accounts") - F.col("_open_before")).cast("long").alias("open_change"),
        (F.col("closed_accounts") - F.col("_closed_before")).cast("long").alias("closed_change"),
    )


def lifecycle_distribution(snapshot: DataFrame, as_of) -> DataFrame:
    """Accounts and share per lifecycle category on ``as_of``."""
    category = labels.lifecycle_category(F.col("total_closures"), F.col("total_reopenings"),
                                         F.col("current_status"))
    counts = (_on(snapshot, as_of).groupBy(category.alias("lifecycle_category"))
              .agg(F.count(F.lit(1)).alias("account_count")))
    return _with_share(counts, "account_count")


def status_by_type(snapshot: DataFrame, as_of) -> DataFrame:
    """Open count, closed count and open rate per account type label on ``as_of``."""
    counts = (_on(snapshot, as_of).groupBy("account_type")
              .pivot("current_status", ["OPEN", "CLOSED"]).agg(F.count(F.lit(1))))
    open_count = F.coalesce(F.col("OPEN"), F.lit(0)).cast("long")
    closed_count = F.coalesce(F.col("CLOSED"), F.lit(0)).cast("long")
    return counts.select(
        "account_type", open_count.alias("open_count"), closed_count.alias("closed_count"),
        F.try_divide(open_count.cast("double"), (open_count + closed_count).cast("double"))
        .alias("open_rate"))


def average_account_age(snapshot: DataFrame, as_of) -> DataFrame:
    """Mean ``days_active`` overall, per status and per account type (one grouping-sets pass)."""
    grouped = _on(snapshot, as_of).groupingSets(
        [[], ["current_status"], ["account_type"]], "current_status", "account_type").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("accounts"),
        F.avg(F.col("days_active").cast("double")).alias("avg_days_active"))
    # grouping_id bits: current_status is the high bit, account_type the low bit.
    grouping = (F.when(F.col("_gid") == 3, "ALL").when(F.col("_gid") == 1, "STATUS")
                .otherwise("TYPE"))
    value = (F.when(F.col("_gid") == 1, F.col("current_status"))
             .when(F.col("_gid") == 2, F.col("account_type")))
    return grouped.select(grouping.alias("grouping"), value.alias("group_value"),
                          F.col("accounts").cast("long"), "avg_days_active")


def churn_risk(snapshot: DataFrame, as_of, k: int = 10, critical: int = 50, high: int = 36,
               medium: int = 30) -> DataFrame:
    """Open accounts idle the longest on ``as_of``, with engagement score and risk band."""
    idle = F.coalesce(F.col("days_since_last_transaction"), F.col("days_active"))
    candidates = (_on(snapshot, as_of).where(F.col("current_status") == "OPEN")
                  .withColumn("idle_days", idle.cast("long"))
                  .where(F.col("idle_days") >= medium))
    top = candidates.orderBy(F.desc("idle_days"), F.asc(ACCOUNT)).limit(k)
    n7 = F.col("transactions_last_7d")
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("idle_days"), F.asc(ACCOUNT))).alias("rank"),
        ACCOUNT, "user_id_hashed", "account_type", "idle_days",
        labels.engagement_score(n7 > 0, F.col("transactions_last_30d") > 0, n7)
        .alias("engagement_score"),
        labels.churn_risk_level(F.col("idle_days"), critical, high, medium).alias("risk_level"),
    )


def _reopened(snapshot: DataFrame, as_of) -> DataFrame:
    return _on(snapshot, as_of).where((F.col("total_closures") > 0)
                                      & (F.col("total_reopenings") > 0))


def reopening_success(snapshot: DataFrame, as_of) -> DataFrame:
    """Reopened accounts still open and closed again on ``as_of``."""
    agg = _reopened(snapshot, as_of).agg(
        F.count(F.lit(1)).alias("reopened_accounts"),
        F.count_if(F.col("current_status") == "OPEN").alias("still_open"),
        F.count_if(F.col("current_status") == "CLOSED").alias("closed_again"))
    return agg.select(
        F.col("reopened_accounts").cast("long"), F.col("still_open").cast("long"),
        F.col("closed_again").cast("long"),
        percent_of(F.col("still_open"), F.col("reopened_accounts")).alias("still_open_share"),
        percent_of(F.col("closed_again"), F.col("reopened_accounts")).alias("closed_again_share"))


def reopening_success_by_quarter(snapshot: DataFrame, as_of) -> DataFrame:
    """Reopening success per quarter of the last reopening, with change from the quarter before."""
    quarter = F.trunc(utc_date(F.col("last_reopened_ts")), "quarter")
    per_quarter = _reopened(snapshot, as_of).groupBy(quarter.alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("reopened_accounts"),
        F.count_if(F.col("current_status") == "OPEN").alias("still_open"),
        F.count_if(F.col("current_status") == "CLOSED").alias("closed_again"),
    ).withColumn("still_open_share", percent_of(F.col("still_open"), F.col("reopened_accounts")))
    previous = per_quarter.select(
        F.add_months(F.col("quarter_start"), 3).alias("quarter_start"),
        F.col("still_open_share").alias("_previous_share"))
    return per_quarter.join(previous, "quarter_start", "left").select(
        "quarter_start", F.col("reopened_accounts").cast("long"),
        F.col("still_open").cast("long"), F.col("closed_again").cast("long"),
        "still_open_share",
        (F.col("still_open_share") - F.col("_previous_share")).alias("share_change"))


def velocity_distribution(snapshot: DataFrame, as_of) -> DataFrame:
    """Accounts and share per 7-day velocity band on ``as_of``, idle accounts included."""
    band = labels.transaction_velocity_7d(F.col("transactions_last_7d"))
    counts = (_on(snapshot, as_of).groupBy(band.alias("velocity_band"))
              .agg(F.count(F.lit(1)).alias("accounts")))
    return _with_share(counts, "accounts")


def maturity_analysis(snapshot: DataFrame, as_of) -> DataFrame:
    """Accounts, 7-day active accounts and mean 7-day volume per maturity band."""
    band = labels.account_maturity(F.col("days_active"))
    return _on(snapshot, as_of).groupBy(band.alias("maturity")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("transactions_last_7d") > 0).alias("active_7d_accounts"),
        F.avg(F.col("transactions_last_7d").cast("double")).alias("avg_transactions_7d"))


# --- engagement -----------------------------------------------------------------------

def engagement_distribution(engagement: DataFrame, as_of) -> DataFrame:
    """Accounts and share per engagement score on ``as_of``."""
    counts = (_on(engagement, as_of).groupBy("engagement_score")
              .agg(F.count(F.lit(1)).alias("accounts")))
    return _with_share(counts, "accounts")


def month_report_days(first_month, as_of) -> list[dt.date]:
    """Last day of each month from ``first_month`` to ``as_of``'s month; ``as_of`` in its own."""
    first, as_of = as_date(first_month).replace(day=1), as_date(as_of)
    days, month = [], first
    while month <= as_of:
        following = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        days.append(min(following - dt.timedelta(days=1), as_of))
        month = following
    return days


def _score(snapshot: DataFrame):
    n7 = F.col("transactions_last_7d")
    return labels.engagement_score(n7 > 0, F.col("transactions_last_30d") > 0, n7)


def engagement_trend(snapshot: DataFrame, first_month, as_of) -> DataFrame:
    """Mean engagement score on each month's report day with the change from the month before.

    ``snapshot`` must hold the report days of :func:`month_report_days`.
    """
    days = month_report_days(first_month, as_of)
    per_month = (snapshot.where(F.col("metric_date").isin(days))
                 .groupBy(F.col("metric_date").alias("report_date")).agg(
                     F.count(F.lit(1)).alias("accounts"),
                     F.avg(_score(snapshot).cast("double")).alias("avg_engagement_score"))
                 .withColumn("month_start", F.trunc(F.col("report_date"), "month")))
    previous = per_month.select(F.add_months(F.col("month_start"), 1).alias("month_start"),
                                F.col("avg_engagement_score").alias("_previous"))
    return per_month.join(previous, "month_start", "left").select(
        "month_start", "report_date", F.col("accounts").cast("long"), "avg_engagement_score",
        (F.col("avg_engagement_score") - F.col("_previous")).alias("score_change"))


def activity_segment_evolution(snapshot: DataFrame, first_month, as_of) -> DataFrame:
    """Share of accounts per activity segment on each month's report day."""
    days = month_report_days(first_month, as_of)
    segment = labels.activity_segment(F.col("transactions_last_7d") > 0,
                                      F.col("transactions_last_30d") > 0)
    counts = (snapshot.where(F.col("metric_date").isin(days))
              .groupBy(F.trunc(F.col("metric_date"), "month").alias("month_start"),
                       segment.alias("segment"))
              .agg(F.count(F.lit(1)).alias("accounts")))
    total = F.sum("accounts").over(Window.partitionBy("month_start"))
    return counts.select("month_start", "segment", F.col("accounts").cast("long"),
                         percent_of(F.col("accounts"), total).alias("share"))


# --- active users ---------------------------------------------------------------------

def kpi_headline(report: DataFrame, kpi: DataFrame, as_of) -> DataFrame:
    """Headline tile: rate, active and total users, band, day and week change."""
    rate = kpi.where(F.col("metric_date") == F.lit(as_date(as_of))).select(
        "metric_date", "active_rate_7d")
    return report.join(rate, "metric_date").select(
        "metric_date", "active_rate_7d", "active_users_7d", "total_users_with_open_accounts",
        "performance_category", "active_rate_7d_day_change", "active_rate_7d_week_change")


def trailing_days(as_of, days: int) -> list[dt.date]:
    as_of = as_date(as_of)
    return [as_of - dt.timedelta(days=i) for i in range(days - 1, -1, -1)]


def active_rate_vs_target(kpi: DataFrame, target: float = 0.6) -> DataFrame:
    """Daily rate against a target, with the gap and whether it was met."""
    return kpi.select(
        "metric_date", "active_rate_7d", F.lit(float(target)).alias("target"),
        (F.col("active_rate_7d") - F.lit(float(target))).alias("gap_to_target"),
        (F.col("active_rate_7d") >= F.lit(float(target))).alias("target_met"))


def week_ending_days(as_of, weeks: int) -> list[dt.date]:
    """The last ``weeks`` Sundays on or before ``as_of``, oldest first."""
    as_of = as_date(as_of)
    last_sunday = as_of - dt.timedelta(days=(as_of.weekday() + 1) % 7)
    return [last_sunday - dt.timedelta(weeks=i) for i in range(weeks - 1, -1, -1)]


def weekly_active_summary(kpi: DataFrame, as_of, weeks: int = 5) -> DataFrame:
    """KPI of each of the last ``weeks`` Sundays with the relative change from the Sunday before.

    ``kpi`` must hold those Sundays and the Sunday before the first one.
    """
    sundays = week_ending_days(as_of, weeks)
    rows = kpi.where(F.col("metric_date").isin(sundays))
    previous = kpi.select(F.date_add(F.col("metric_date"), 7).alias("metric_date"),
                          F.col("active_rate_7d").alias("_previous"))
    p = F.col("_previous")
    return rows.join(previous, "metric_date", "left").select(
        F.col("metric_date").alias("week_ending"), "active_users_7d",
        "total_users_with_open_accounts", "active_rate_7d",
        F.when(p != 0, (F.col("active_rate_7d") - p) / p).alias("rate_change"))


def active_inactive_split(kpi: DataFrame, as_of) -> DataFrame:
    """Active and inactive users with an open account on ``as_of``, counts and shares."""
    row = kpi.where(F.col("metric_date") == F.lit(as_date(as_of)))
    total = F.col("total_users_with_open_accounts")
    parts = F.array(
        F.struct(F.lit("ACTIVE").alias("segment"),
                 F.col("active_users_7d").cast("long").alias("users")),
        F.struct(F.lit("INACTIVE").alias("segment"),
                 (total - F.col("active_users_7d")).cast("long").alias("users")))
    split = row.select(total.alias("_total"), F.explode(parts).alias("p"))
    return split.select(F.col("p.segment").alias("segment"), F.col("p.users").alias("users"),
                        percent_of(F.col("p.users"), F.col("_total")).alias("share"))


def weekday_pattern(kpi: DataFrame) -> DataFrame:
    """Mean daily rate per weekday over the KPI rows given."""
    d = F.col("metric_date")
    return kpi.groupBy(dates.weekday_number(d).alias("day_of_week"),
                       dates.weekday_name(d).alias("day_name")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("active_rate_7d").alias("avg_active_rate"))


# --- transactions ---------------------------------------------------------------------

def volume_headline(transactions: DataFrame, as_of) -> DataFrame:
    """Daily, 7-day and per-account volume on ``as_of`` with their relative changes.

    Only the 14 days the tile compares are scanned; accounts per day are
    counted with a two-level aggregation (account-day first), so a busy
    account adds one row per task and day, not one per transaction.
    """
    as_of = as_date(as_of)
    first = as_of - dt.timedelta(days=13)
    rows = positive_transactions(transactions).where(
        F.col("date").between(F.lit(first), F.lit(as_of)))
    per_account_day = rows.groupBy("date", ACCOUNT).agg(
        F.sum("transactions_num").alias("volume"))
    per_day = per_account_day.groupBy("date").agg(F.sum("volume").alias("v"),
                                                  F.count(F.lit(1)).alias("a"))
    d = F.col("date")

    def on(offset_lo: int, offset_hi: int, column: str):
        lo, hi = as_of - dt.timedelta(days=offset_hi), as_of - dt.timedelta(days=offset_lo)
        return F.sum(F.when(d.between(F.lit(lo), F.lit(hi)), F.col(column)))

    agg = per_day.agg(on(0, 0, "v").alias("v0"), on(0, 0, "a").alias("a0"),
                      on(1, 1, "v").alias("v1"), on(1, 1, "a").alias("a1"),
                      on(0, 6, "v").alias("s0"), on(7, 13, "v").alias("s7"))

    def change(now, before):
        return F.when(before != 0, (now - before) / before)

    per_account_now = F.try_divide(F.col("v0").cast("double"), F.col("a0").cast("double"))
    per_account_before = F.try_divide(F.col("v1").cast("double"), F.col("a1").cast("double"))
    return agg.select(
        F.lit(as_of).alias("metric_date"),
        F.coalesce(F.col("v0"), F.lit(0)).cast("long").alias("daily_volume"),
        F.coalesce(F.col("s0"), F.lit(0)).cast("long").alias("volume_7d"),
        per_account_now.alias("volume_per_account"),
        change(F.coalesce(F.col("v0"), F.lit(0)).cast("double"),
               F.col("v1").cast("double")).alias("daily_change"),
        change(F.coalesce(F.col("s0"), F.lit(0)).cast("double"),
               F.col("s7").cast("double")).alias("volume_7d_change"),
        change(per_account_now, per_account_before).alias("per_account_change"),
    )


def monthly_volume_by_type(transactions: DataFrame, accounts: DataFrame, start,
                           end) -> DataFrame:
    """Monthly volume and transacting accounts per account type label.

    Counts the rows the corrected transaction fact holds for ``[start, end]``:
    positive rows of accepted accounts on or after their creation day.  Accounts
    are looked up in memory, so rows are neither sorted nor summed before they are
    added up per month.
    """
    start, end = as_date(start), as_date(end)
    rows = positive_transactions(transactions).where(F.col("date").between(F.lit(start), F.lit(end)))
    known = accounts.select(ACCOUNT, "created_date",
                            labels.account_type_label(F.col("account_type")).alias("account_type"))
    joined = rows.join(known.hint("shuffle_hash"), ACCOUNT).where(F.col("date") >= F.col("created_date"))
    per_account_month = joined.groupBy(F.trunc(F.col("date"), "month").alias("month_start"),
                                       "account_type", ACCOUNT).agg(
        F.sum("transactions_num").alias("volume"))
    return per_account_month.groupBy("month_start", "account_type").agg(
        F.sum("volume").cast("long").alias("transactions"),
        F.count(F.lit(1)).cast("long").alias("accounts"))


def lifecycle_phase_breakdown(fact: DataFrame) -> DataFrame:
    """Fact rows, share and mean 7-day volume per lifecycle phase."""
    phase = labels.lifecycle_phase(F.col("is_first_transaction"),
                                   F.col("days_since_account_created"))
    counts = fact.groupBy(phase.alias("lifecycle_phase")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.avg(F.col("transactions_num_7d_rolling").cast("double")).alias("avg_transactions_7d"))
    return _with_share(counts, "fact_rows").select("lifecycle_phase", "fact_rows", "share",
                                                   "avg_transactions_7d")


def top_segments(fact: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` segments by 7-day volume, from each account's latest fact row.

    ``fact`` holds the fact rows of the trailing week.
    """
    fields = F.struct("transactions_num_7d_rolling", "is_first_transaction",
                      "days_since_account_created", "account_type")
    latest = fact.groupBy(ACCOUNT).agg(F.max_by(fields, F.col("trans_date")).alias("r"))
    n7 = F.col("r.transactions_num_7d_rolling")
    phase = labels.lifecycle_phase(F.col("r.is_first_transaction"),
                                   F.col("r.days_since_account_created"))
    segments = F.array(
        F.struct(F.lit("VELOCITY").alias("kind"),
                 labels.transaction_velocity_7d(n7).alias("value")),
        F.struct(F.lit("PHASE").alias("kind"), phase.alias("value")),
        F.struct(F.lit("PHASE_TYPE").alias("kind"),
                 F.concat_ws(" / ", phase, F.col("r.account_type")).alias("value")),
    )
    exploded = latest.select(n7.alias("n7"), F.explode(segments).alias("s"))
    per_segment = exploded.groupBy(F.col("s.kind").alias("segment_kind"),
                                   F.col("s.value").alias("segment_value")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("n7").alias("volume_7d"))
    order = [F.desc("volume_7d"), F.asc("segment_kind"), F.asc("segment_value")]
    top = per_segment.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "segment_kind",
        "segment_value", F.col("accounts").cast("long"), F.col("volume_7d").cast("long"),
        (F.col("volume_7d") / F.col("accounts")).alias("avg_7d"))


def cohort_retention(transactions: DataFrame, accounts: DataFrame, as_of,
                     offsets=(0, 1, 2, 3, 6, 12)) -> DataFrame:
    """Share of each monthly opening cohort transacting in calendar month cohort + k.

    Positive rows are reduced to distinct account-months map-side before the
    join with the accounts, so the join never sees more than one row per
    account and month.
    """
    as_of = as_date(as_of)
    offsets = [int(k) for k in offsets]
    cohorts = (accounts.where(F.col("created_date") <= F.lit(as_of))
               .select(ACCOUNT, "created_date",
                       F.trunc(F.col("created_date"), "month").alias("cohort_month")))
    active_months = (positive_transactions(transactions)
                     .groupBy(ACCOUNT, F.trunc(F.col("date"), "month").alias("month"))
                     .agg(F.min("date").alias("_first"), F.max("date").alias("_last")))
    offset = dates.months_crossed(F.col("month"), F.col("cohort_month"))
    retained = (active_months.join(cohorts, ACCOUNT)
                .where(F.col("_last") >= F.col("created_date"))
                .withColumn("offset", offset.cast("int"))
                .where(F.col("offset").isin(offsets))
                .groupBy("cohort_month").pivot("offset", offsets)
                .agg(F.count(F.lit(1))))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = sizes.join(retained, "cohort_month", "left")
    out = [F.col("cohort_month"), F.col("cohort_size").cast("long")]
    for k in offsets:
        begun = F.add_months(F.col("cohort_month"), k) <= F.lit(as_of)
        if k == 0:
            share = F.lit(100.0)
        else:
            share = percent_of(F.coalesce(F.col(str(k)), F.lit(0)), F.col("cohort_size"))
        out.append(F.when(begun, share).alias(f"m{k}"))
    return joined.select(*out)
