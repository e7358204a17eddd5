"""Reports on all transactions must not send every account-day to a place of its own.

Most account-days have a single row, so that moves the whole feed with an id in each
row.  Rows that travel with the other rows of their account take a fraction of it.
"""

from __future__ import annotations

import re

import pytest

from built_rows import write_tables
from daybook import jobs

REPORTS = [
    jobs.closed_account_activity,
    jobs.source_quality_report,
    jobs.monthly_volume_by_type,
    jobs.active_rate_vs_target,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_rows_travel_by_account(spark, tmp_path, report):
    result = report(spark, write_tables(spark, str(tmp_path)))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(account_id_hashed#" in plan
    assert not re.search(r"hashpartitioning\(account_id_hashed#\d+, date#", plan)


def test_report_days_are_listed_after_the_shuffle(spark, tmp_path):
    plan = jobs.account_engagement(spark, write_tables(spark, str(tmp_path)))._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate explode(") < plan.index("Exchange hashpartitioning(account_id_hashed#")
