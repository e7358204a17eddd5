"""Active rates without a daily grid, their drivers, and accounts that return after a pause."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from built_rows import write_tables
from daybook import jobs
from daybook.operators import kpi


@pytest.fixture(scope="module", params=["built", "odd", "sf0.001"])
def source(request, spark, data_root, tmp_path_factory):
    if request.param == "built":
        return write_tables(spark, str(tmp_path_factory.mktemp("built")))
    return os.path.join(data_root, request.param)


def test_rates_equal_the_kpi_of_every_day(spark, source):
    snap = jobs.snapshot_frame(spark, source, "2020-07-10", "2020-08-12", "corrected")
    columns = ["metric_date", "total_users_with_open_accounts", "active_users_7d", "active_rate_7d"]
    want = kpi.active_users_7d(spark, snap, "2020-07-10", "2020-08-12", "corrected").select(*columns)
    days = [dt.date(2020, 7, 10) + dt.timedelta(days=i) for i in range(34)]
    got = jobs._daily_rates(spark, source, days).select(*columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_reactivations_equal_gaps_in_the_fact(spark, source, tmp_path):
    period = "2020-06-01", "2020-08-30"
    fact = jobs.fact_frame(spark, source, *period, "corrected").toPandas()
    back = fact[fact.days_since_last_transaction >= 30]
    want = {(r.account_id_hashed, r.user_id_hashed, r.account_type, r.account_status, r.trans_date,
             r.days_since_last_transaction) for r in back.itertuples()}
    found = jobs.dormancy_reactivation(spark, source, *period, store_dir=str(tmp_path)).collect()
    assert len(found) == len(want) and {tuple(r)[1:] for r in found} == want
    assert all(r.week_ending.weekday() == 6 and 0 <= (r.week_ending - r.reactivation_date).days < 7 for r in found)
    weeks = spark.read.parquet(str(tmp_path / "weeks")).collect()
    assert {r.week_ending: r.accounts for r in weeks} == {
        w: len({r.account_id_hashed for r in found if r.week_ending == w}) for w in {r.week_ending for r in found}}


def test_drivers_add_up_to_the_change(spark, source):
    rows = jobs.active_rate_drivers(spark, source).toPandas()
    users = jobs.user_daily_activity(spark, source, "2020-08-05", "2020-08-12").where("open_accounts > 0").toPandas()
    rate = users.groupby("metric_date").is_active_7d.mean()
    change = 100 * (rate[dt.date(2020, 8, 12)] - rate[dt.date(2020, 8, 5)])
    for _, group in rows.groupby("dimension"):
        assert group.mix_effect.sum() + group.rate_effect.sum() == pytest.approx(change)
    assert set(rows.dimension) == {"open_accounts", "type_mix", "maturity"}


def test_drivers_by_hand(spark):
    before, after = dt.date(2020, 8, 1), dt.date(2020, 8, 2)
    # Made up: u1 and u2 hold one account on the first day; on the second u2 holds two and u3 is new.
    rows = [(before, "u1", "OPEN", "A", 10, 1), (before, "u2", "OPEN", "A", 10, 0),
            (after, "u1", "OPEN", "A", 11, 1), (after, "u2", "OPEN", "A", 11, 0), (after, "u2", "OPEN", "B", 400, 3),
            (after, "u3", "OPEN", "A", 0, 0), (after, "u4", "CLOSED", "A", 0, 5)]
    snap = spark.createDataFrame(rows, "metric_date date, user_id_hashed string, current_status string, "
                                       "account_type string, days_active long, transactions_last_7d long")
    got = {(r.dimension, r.segment): tuple(r)[2:] for r in kpi.active_rate_drivers(snap, before, after).collect()}
    assert got["open_accounts", "1"] == pytest.approx((2, 1, 2, 1, 0, 0))
    assert got["open_accounts", "2"] == pytest.approx((0, 0, 1, 1, 0, 100 / 3 * 0.5))
    assert set(got) == {("open_accounts", "1"), ("open_accounts", "2"), ("type_mix", "A"), ("type_mix", "A + B"),
                        ("maturity", "NEW"), ("maturity", "MATURE")}
    alone = kpi.active_rate_drivers(snap.where("metric_date = '2020-08-02'"), before, after).collect()
    assert alone and all(r.mix_effect is None and r.rate_effect is None for r in alone)


def test_state_of_an_older_day_leaves_the_current_one(spark, source, tmp_path):
    def state(day):
        return sorted(map(str, jobs.account_current_state_upsert(
            spark, source, day, start="2020-08-02", store_dir=str(tmp_path)).collect()))

    older, newest = state("2020-08-03"), state("2020-08-04")
    assert state("2020-08-03") == older != newest
    assert state("2020-08-04") == newest
