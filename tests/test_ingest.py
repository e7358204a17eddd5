"""Ingest rules, the data-quality report and the status history on built and given rows."""

from __future__ import annotations

import os

import pytest

import frames
from built_rows import write_tables
from daybook import jobs
from daybook.operators import lifecycle
from daybook.sources import ingest
from daybook.sources.raw import read_sources


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    return read_sources(spark, write_tables(spark, str(tmp_path_factory.mktemp("raw"))))


def test_accepted_accounts(raw):
    accepted = {r.account_id_hashed: r for r in ingest.accepted_accounts(raw.created).collect()}
    assert set(accepted) == {"acc-1", "acc-2", "acc-5", "acc-6", "acc-7"}
    assert accepted["acc-2"].copies == 2
    assert accepted["acc-6"].account_type is None
    assert str(accepted["acc-7"].created_date) == "2020-08-12"


def test_ingest_report(raw):
    report = {r.source_table: r for r in ingest.ingest_report(raw).collect()}
    created = report["account_created"]
    assert (created.rows_read, created.rows_rejected, created.rows_collapsed) == (11, 5, 1)
    assert created.rows_kept == 5
    assert report["account_closed"].rows_rejected == 2
    assert report["account_transactions"].rows_rejected == 3
    for row in report.values():
        assert row.rows_read == row.rows_kept + row.rows_rejected + row.rows_collapsed


def test_quarantine_holds_every_rejected_row(raw):
    rejected = ingest.quarantine(raw).groupBy("source_table").count().collect()
    counts = {r.source_table: r["count"] for r in rejected}
    assert counts == {"account_created": 5, "account_closed": 2, "account_transactions": 3}


def test_status_history_on_built_rows(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("history")))
    got = jobs.account_status_history(spark, folder).toPandas()
    frames.assert_same_rows(got, frames.duckdb_result(lifecycle.ACCOUNT_STATUS_HISTORY_SQL, folder))
    acc1 = got[got.account_id_hashed == "acc-1"].sort_values("period_number")
    assert list(acc1.status) == ["OPEN", "CLOSED", "OPEN", "CLOSED"]
