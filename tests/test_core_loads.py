"""The core loads equal the brute-force reference SQL run by DuckDB.

The reference SQL joins every report day with every earlier event; the loads
use day partials, a history fold and one window per account.  Agreement on
the test tables, on the irregular copy and on hand-built rows checks the
window plan, the fold and both semantics.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

import frames
from built_rows import write_tables
from daybook import jobs
from daybook.operators import fact, reference_sql, snapshot
from daybook.sources.schemas import SOURCE_SCHEMAS

LOADS = {
    "account_snapshot_backfill": (jobs.account_snapshot_backfill,
                                  lambda s, e: reference_sql.snapshot_sql("as_written", s, e)),
    "account_snapshot_backfill_corrected": (
        jobs.account_snapshot_backfill_corrected,
        lambda s, e: reference_sql.snapshot_sql("corrected", s, e)),
    "account_metrics_daily_load": (jobs.account_metrics_daily_load,
                                   lambda s, e: reference_sql.metrics_sql("as_written")
                                   if (s, e) == (jobs.DEFAULT_START, jobs.DEFAULT_END) else None),
    "account_metrics_daily_load_corrected": (
        jobs.account_metrics_daily_load_corrected,
        lambda s, e: reference_sql.metrics_sql("corrected")
        if (s, e) == (jobs.DEFAULT_START, jobs.DEFAULT_END) else None),
    "active_users_7d_load": (jobs.active_users_7d_load,
                             lambda s, e: reference_sql.kpi_sql("as_written", s, e)),
    "active_users_7d_load_corrected": (jobs.active_users_7d_load_corrected,
                                       lambda s, e: reference_sql.kpi_sql("corrected", s, e)),
    "transaction_fact_load": (jobs.transaction_fact_load,
                              lambda s, e: reference_sql.fact_sql("as_written", s, e)),
    "transaction_fact_load_corrected": (jobs.transaction_fact_load_corrected,
                                        lambda s, e: reference_sql.fact_sql("corrected", s, e)),
}


def _check(spark, folder, name, start=jobs.DEFAULT_START, end=jobs.DEFAULT_END):
    job, sql_for = LOADS[name]
    sql = sql_for(start, end)
    if sql is None:
        pytest.skip("reference SQL covers the standard range only")
    got = job(spark, folder, start=start, end=end).toPandas()
    want = frames.duckdb_result(sql, folder)
    frames.assert_same_rows(got, want)
    return got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(LOADS))
def test_load_matches_reference_sql(spark, data_root, scale, name):
    got = _check(spark, os.path.join(data_root, scale), name)
    assert len(got) > 0


@pytest.fixture(scope="module")
def built_folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("built")))


@pytest.mark.parametrize("start,end", [("2020-08-01", "2020-08-12"),
                                       ("2020-08-10", "2020-08-12"),
                                       ("2020-07-01", "2020-09-06")])
@pytest.mark.parametrize("name", ["account_snapshot_backfill",
                                  "account_snapshot_backfill_corrected",
                                  "active_users_7d_load", "active_users_7d_load_corrected",
                                  "transaction_fact_load", "transaction_fact_load_corrected"])
def test_built_rows_match_reference_sql(spark, built_folder, name, start, end):
    _check(spark, built_folder, name, start, end)


def test_built_snapshot_statuses(spark, built_folder):
    """Spot values the semantics promise on the hand-built rows."""
    snap = jobs.account_snapshot_backfill_corrected(spark, built_folder).toPandas()
    by_key = {(r.account_id_hashed, str(r.metric_date)): r for r in snap.itertuples()}
    assert {a for a, _ in by_key} == {"acc-1", "acc-2", "acc-5", "acc-6", "acc-7"}
    assert by_key[("acc-1", "2020-08-05")].current_status == "CLOSED"
    assert by_key[("acc-1", "2020-08-07")].current_status == "OPEN"
    assert by_key[("acc-1", "2020-08-09")].current_status == "CLOSED"
    assert by_key[("acc-1", "2020-08-12")].total_closures == 3
    # a reopening at the closure's exact instant does not reopen
    assert by_key[("acc-5", "2020-08-08")].current_status == "CLOSED"
    # the repeated row counts twice; the two rows of 2020-08-10 sum
    assert by_key[("acc-1", "2020-08-12")].total_transactions == 3 + 5 + 5 + 0 - 2 + 7 + 4
    assert by_key[("acc-1", "2020-08-12")].total_transaction_days == 5
    assert by_key[("acc-1", "2020-08-12")].transactions_last_7d == 11
    assert by_key[("acc-6", "2020-08-12")].transactions_last_30d == 32
    assert by_key[("acc-2", "2020-08-04")].days_active == 1


# Made-up rows of two accounts: one transacts daily for four years, with repeated rows, one now and then.
LONG_START = dt.date(2016, 9, 1)
LONG_HISTORY = [("acc-1", LONG_START + dt.timedelta(days=i), i % 5) for i in range(1460) for _ in range(1 + i % 3 // 2)]
LONG_HISTORY += [("acc-6", LONG_START + dt.timedelta(days=i * i), 1) for i in range(38)]


def test_long_history_folds_into_few_rows(spark):
    rows = snapshot.transaction_rows(spark.createDataFrame(LONG_HISTORY, SOURCE_SCHEMAS["account_transactions"]))
    # Whole history: three rows of 512 days at most. The two windows of one report day add two.
    one_day = snapshot.folded_transactions(rows, [dt.date(2020, 8, 12)]).groupBy("account_id_hashed").agg(
        F.count("*"), F.sum("tx_days"), F.sum("tx_rows")).collect()
    want = {a: [(d, n) for b, d, n in LONG_HISTORY if b == a and d <= dt.date(2020, 8, 12)] for a in ("acc-1", "acc-6")}
    assert {r[0] for r in one_day} == set(want)
    for account, stretches, days, count in one_day:
        assert stretches <= 5
        assert (days, count) == (len({d for d, _ in want[account]}), len(want[account]))


@pytest.mark.parametrize("days", [["2020-08-12"], ["2018-01-31", "2018-02-28", "2020-08-12"],
                                  ["2020-08-05", "2020-08-11", "2020-08-12"]])
def test_long_history_keeps_every_snapshot_value(spark, tmp_path, days):
    folder = write_tables(spark, str(tmp_path))
    spark.createDataFrame(LONG_HISTORY, SOURCE_SCHEMAS["account_transactions"]).write.mode("overwrite").parquet(
        os.path.join(folder, "account_transactions.parquet"))
    clean = jobs.load_clean(spark, folder)
    got = snapshot.account_snapshots(clean, semantics="corrected", days=days).toPandas()
    for day in days:
        want = frames.duckdb_result(reference_sql.snapshot_sql("corrected", day, day), folder)
        frames.assert_same_rows(got[got.metric_date.astype(str) == day], want)


def test_fact_shuffles_only_days_with_transactions(spark, built_folder, tmp_path):
    clean = jobs.load_clean(spark, built_folder)
    snapshot.account_snapshots(clean).write.parquet(str(tmp_path / "snapshot"))
    stored = spark.read.parquet(str(tmp_path / "snapshot"))
    rows = fact.transaction_fact(clean.transactions, stored, "2020-08-01", "2020-08-12")
    assert re.search(r"days_since_last_transaction#\d+L = 0", rows._jdf.queryExecution().executedPlan().toString())
    assert sorted((r.account_id_hashed, str(r.trans_date), r.transactions_num) for r in rows.collect()) == [
        ("acc-1", "2020-08-10", 4), ("acc-1", "2020-08-10", 7), ("acc-2", "2020-08-04", 1),
        ("acc-5", "2020-08-08", 12), ("acc-6", "2020-08-12", 30)]
