"""Behaviour queries against the snapshot and against hand-worked rows, made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from daybook import jobs
from daybook.operators import behaviour


@pytest.fixture(scope="module")
def snap(spark, data_root):
    return jobs.snapshot_frame(spark, os.path.join(data_root, "sf0.01"), "2020-07-31", "2020-08-12",
                               "corrected").toPandas()


def test_status_transitions_equal_snapshot(spark, data_root, snap):
    got = jobs.account_status_transitions(spark, os.path.join(data_root, "sf0.01"), "2020-08-01",
                                          "2020-08-12").toPandas().set_index("metric_date")
    status = {day: dict(zip(g.account_id_hashed, g.current_status)) for day, g in snap.groupby("metric_date")}
    assert len(got) == 12
    for day, row in got.iterrows():
        now, before = status[day], status[day - dt.timedelta(days=1)]
        moves = [(before.get(a), s) for a, s in now.items()]
        assert tuple(row) == (moves.count(("OPEN", "CLOSED")), moves.count(("CLOSED", "OPEN")),
                              moves.count((None, "OPEN")), list(now.values()).count("OPEN"))


def test_multi_account_mix_equals_snapshot(spark, data_root, snap):
    got = jobs.user_multi_account_mix(spark, os.path.join(data_root, "sf0.01")).toPandas()
    want = {}
    for _, g in snap[snap.metric_date == dt.date(2020, 8, 12)].groupby("user_id_hashed"):
        held = g[g.current_status == "OPEN"].account_type
        key = len(held), " + ".join(sorted(set(held)))
        want[key] = want.get(key, 0) + 1
    assert dict(zip(zip(got.accounts, got.type_mix), got.users)) == want
    assert got.share.sum() == pytest.approx(100)


def test_anomaly_days(spark):
    day = dt.date(2020, 8, 1)
    rows = [("a", day - dt.timedelta(days=31), 1000), ("a", day - dt.timedelta(days=30), 1),
            ("a", day - dt.timedelta(days=1), 3), ("a", day - dt.timedelta(days=2), 0),
            ("a", day, 6), ("a", day, 5), ("b", day - dt.timedelta(days=1), 2), ("b", day, 10),
            ("c", day, 99), (None, day, 7), ("a", None, 7), ("a", day, None)]
    frame = spark.createDataFrame(rows, "account_id_hashed string, date date, transactions_num long")
    got = [tuple(r) for r in behaviour.anomaly_days(frame, day, day).collect()]
    assert got == [(day, "a", 11, 2, 2.0, 5.5)]


def test_returns_after_a_pause_over_a_long_history(spark):
    """Made-up days with pauses of 1 to 40 days, and one long before the range."""
    start, end = dt.date(2020, 3, 2), dt.date(2020, 8, 30)
    days = [dt.date(2018, 1, 1)] + [dt.date(2019, 12, 1) + dt.timedelta(days=n * (n + 1) // 2) for n in range(41)]
    rows = [(account, d, n) for account, n in (("a", 1), ("b", 2)) for d in days[::n]]
    rows += [("a", d + dt.timedelta(days=1), 0) for d in days]
    frame = spark.createDataFrame(rows, "account_id_hashed string, date date, transactions_num long")
    history = spark.sql("SELECT id AS account_id_hashed, 'u' AS user_id_hashed, 'OPEN' AS status, 1 AS period_number, "
                        "TIMESTAMP'2018-01-01' AS valid_from FROM VALUES 'a', 'b' AS t(id)")
    accounts = spark.sql("SELECT id AS account_id_hashed, 'uk_retail' AS account_type FROM VALUES 'a', 'b' AS t(id)")
    found = behaviour.reactivations(history, accounts, frame, start, end, 20)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "bit_or(" in plan, "days must travel as bits, not in a row each"
    want = {(account, day, (day - before).days) for account, n in (("a", 1), ("b", 2))
            for before, day in zip(days[::n], days[::n][1:]) if start <= day <= end and (day - before).days >= 20}
    got = [(r.account_id_hashed, r.reactivation_date, r.idle_days) for r in found.collect()]
    assert set(got) == want and len(got) == len(want) == 7
