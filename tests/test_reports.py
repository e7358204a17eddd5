"""Reports and views against reference SQL and brute-force pandas versions over the snapshot."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import frames
from daybook import jobs
from daybook.operators import reference_sql

AS_OF = dt.date(2020, 8, 12)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def as_written(spark, folder):
    return jobs.account_snapshot_backfill(spark, folder).toPandas()


@pytest.fixture(scope="module")
def corrected(spark, folder):
    return jobs.account_snapshot_backfill_corrected(spark, folder).toPandas()


def _on(frame, day):
    return frame[frame.metric_date == day]


def test_status_distribution(spark, folder, as_written):
    got = jobs.status_distribution(spark, folder).toPandas().set_index("current_status")
    want = _on(as_written, AS_OF).current_status.value_counts()
    assert got.account_count.to_dict() == want.to_dict()
    assert got.percentage.sum() == pytest.approx(100.0)


def test_account_totals(spark, folder, corrected):
    got = jobs.account_totals(spark, folder).toPandas().iloc[0]
    today = _on(corrected, AS_OF).current_status.value_counts()
    before = _on(corrected, AS_OF - dt.timedelta(days=1)).current_status.value_counts()
    assert got.total_accounts == today.sum()
    assert got.open_accounts == today.get("OPEN", 0)
    assert got.closed_accounts == today.get("CLOSED", 0)
    assert got.total_change == today.sum() - before.sum()
    assert got.open_change == today.get("OPEN", 0) - before.get("OPEN", 0)


def test_top_active_accounts(spark, folder, as_written):
    got = jobs.top_active_accounts(spark, folder).toPandas()
    day = _on(as_written, AS_OF)
    want = (day[day.current_status == "OPEN"]
            .sort_values(["transactions_last_7d", "account_id_hashed"], ascending=[False, True])
            .head(10))
    assert list(got["rank"]) == list(range(1, len(want) + 1))
    assert list(got.account_id_hashed) == list(want.account_id_hashed)
    assert list(got.transactions_last_7d) == list(want.transactions_last_7d)


def test_status_by_type(spark, folder, corrected):
    got = jobs.status_by_type(spark, folder).toPandas().set_index("account_type")
    day = _on(corrected, AS_OF)
    counts = day.groupby(["account_type", "current_status"]).size().unstack(fill_value=0)
    for label, row in got.iterrows():
        assert row.open_count == counts.loc[label].get("OPEN", 0)
        assert row.closed_count == counts.loc[label].get("CLOSED", 0)
        assert row.open_rate == pytest.approx(row.open_count / (row.open_count + row.closed_count))


def test_lifecycle_distribution_is_complete(spark, folder, corrected):
    got = jobs.lifecycle_distribution(spark, folder).toPandas()
    assert got.account_count.sum() == len(_on(corrected, AS_OF))
    assert got.share.sum() == pytest.approx(100.0)


def test_active_inactive_split_is_complete(spark, folder):
    got = jobs.active_inactive_split(spark, folder).toPandas()
    assert set(got.segment) <= {"ACTIVE", "INACTIVE"}
    assert got.share.sum() == pytest.approx(100.0)


def test_average_account_age_overall(spark, folder, corrected):
    got = jobs.average_account_age(spark, folder).toPandas()
    overall = got[got.grouping == "ALL"].iloc[0]
    day = _on(corrected, AS_OF)
    assert overall.accounts == len(day)
    assert overall.avg_days_active == pytest.approx(day.days_active.mean())


REPORT_SQL = {
    "status_distribution": reference_sql.STATUS_DISTRIBUTION_SQL,
    "top_active_accounts": reference_sql.TOP_ACTIVE_ACCOUNTS_SQL,
    "account_totals": reference_sql.ACCOUNT_TOTALS_SQL,
    "status_by_type": reference_sql.STATUS_BY_TYPE_SQL,
    "lifecycle_distribution": reference_sql.LIFECYCLE_DISTRIBUTION_SQL,
    "reopening_success": reference_sql.REOPENING_SUCCESS_SQL,
    "active_user_trend": reference_sql.ACTIVE_USER_TREND_SQL,
    "average_account_age": reference_sql.AVERAGE_ACCOUNT_AGE_SQL,
    "velocity_distribution": reference_sql.VELOCITY_DISTRIBUTION_SQL,
    "engagement_distribution": reference_sql.ENGAGEMENT_DISTRIBUTION_SQL,
    "maturity_analysis": reference_sql.MATURITY_ANALYSIS_SQL,
    "monthly_volume_by_type": reference_sql.MONTHLY_VOLUME_BY_TYPE_SQL,
    "cohort_retention": reference_sql.COHORT_RETENTION_SQL,
    "account_profile": reference_sql.ACCOUNT_PROFILE_SQL,
    "account_engagement": reference_sql.ACCOUNT_ENGAGEMENT_SQL,
    "transaction_report": reference_sql.TRANSACTION_REPORT_SQL,
    "transaction_report_corrected": reference_sql.TRANSACTION_REPORT_CORRECTED_SQL,
    "active_rate_vs_target": reference_sql.ACTIVE_RATE_VS_TARGET_SQL,
    "weekday_pattern": reference_sql.WEEKDAY_PATTERN_SQL,
    "kpi_headline": reference_sql.KPI_HEADLINE_SQL,
    "churn_risk": reference_sql.CHURN_RISK_SQL,
    "reopening_success_by_quarter": reference_sql.REOPENING_SUCCESS_BY_QUARTER_SQL,
    "volume_headline": reference_sql.VOLUME_HEADLINE_SQL,
    "weekly_active_summary": reference_sql.WEEKLY_ACTIVE_SUMMARY_SQL,
    "active_inactive_split": reference_sql.ACTIVE_INACTIVE_SPLIT_SQL,
    "engagement_trend": reference_sql.ENGAGEMENT_TREND_SQL,
    "activity_segment_evolution": reference_sql.ACTIVITY_SEGMENT_EVOLUTION_SQL,
    "active_users_report": reference_sql.ACTIVE_USERS_REPORT_SQL,
    "active_users_report_corrected": reference_sql.ACTIVE_USERS_REPORT_CORRECTED_SQL,
    "lifecycle_phase_breakdown": reference_sql.LIFECYCLE_PHASE_BREAKDOWN_SQL,
    "status_semantics_diff": reference_sql.STATUS_SEMANTICS_DIFF_SQL,
    "user_daily_activity": reference_sql.USER_DAILY_ACTIVITY_SQL,
    "top_segments": reference_sql.TOP_SEGMENTS_SQL,
    "account_status_history": reference_sql.lifecycle.ACCOUNT_STATUS_HISTORY_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_reference_sql(spark, data_root, scale, name):
    source = os.path.join(data_root, scale)
    got = getattr(jobs, name)(spark, source).toPandas()
    frames.assert_same_rows(got, frames.duckdb_result(REPORT_SQL[name], source))
