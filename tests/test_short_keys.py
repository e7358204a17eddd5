"""Reports must not shuffle transaction rows, or a user's days, with the whole hashed id in each.

Ids are most of such a row and don't compress, so short keys stand for them.
"""

from __future__ import annotations

import re

import pytest

from built_rows import write_tables
from daybook import jobs

REPORTS = [
    jobs.active_user_trend,
    jobs.top_segments,
    jobs.weekday_pattern,
    jobs.active_users_report_corrected,
    jobs.activity_segment_evolution,
    jobs.churn_risk,
    jobs.engagement_trend,
    jobs.weekly_active_summary,
    jobs.kpi_headline,
    jobs.active_rate_drivers,
    jobs.active_users_report,
    jobs.active_inactive_split,
    jobs.engagement_distribution,
    jobs.velocity_distribution,
    jobs.approx_activity_quantiles,
    jobs.maturity_analysis,
    jobs.status_semantics_diff,
    jobs.account_profile,
    jobs.account_totals,
    jobs.lifecycle_distribution,
    jobs.average_account_age,
    jobs.status_by_type,
    jobs.status_distribution,
    jobs.user_multi_account_mix,
    jobs.reopening_success,
    jobs.reopening_success_by_quarter,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("built")))


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_rows_meet_by_short_keys(spark, folder, report):
    plan = report(spark, folder)._jdf.queryExecution().executedPlan().toString()
    short = set(re.findall(r"xxhash64\(\w+#\d+, 42\), low, hash\(\w+#\d+, 42\)\) AS (\w+#\d+)", plan))
    rows = re.findall(r"hashpartitioning\((account_id_hashed#\d+), (?:start|date|_groupingexpression)#", plan)
    users = re.findall(r"hashpartitioning\(metric_date#\d+, (\w+#\d+)", plan)
    assert rows and short.issuperset(rows + users)
