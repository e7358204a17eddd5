"""Churn, segments, survival and growth: against reference SQL, and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import built_rows
import frames
import numpy as np
import pytest
from daybook import jobs
from daybook.operators import reference_sql, segments, survival
from daybook.sources.ingest import CleanSources

QUERIES = ["closure_survival", "closed_account_activity", "monthly_user_growth"]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    return built_rows.write_tables(spark, str(tmp_path_factory.mktemp("built")))


@pytest.mark.parametrize("scale", ["built", "sf0.01"])
@pytest.mark.parametrize("name", QUERIES)
def test_equals_reference_sql(spark, data_root, built, name, scale):
    folder = built if scale == "built" else os.path.join(data_root, scale)
    got = getattr(jobs, name)(spark, folder).toPandas()
    assert len(got)
    frames.assert_same_rows(got, frames.duckdb_result(reference_sql.reference_queries()[name], folder))


def day(n: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def at(n: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1, 12) + dt.timedelta(days=n)


def sources(spark, accounts, closures=(), transactions=()) -> CleanSources:
    return CleanSources(
        spark.createDataFrame([(a, u, "uk_retail", at(n), day(n), 1) for a, u, n in accounts],
                              "account_id_hashed string, user_id_hashed string, account_type string, "
                              "created_ts timestamp, created_date date, copies long"),
        spark.createDataFrame(list(closures), "account_id_hashed string, ts timestamp"),
        spark.createDataFrame([], "account_id_hashed string, ts timestamp"),
        spark.createDataFrame(list(transactions), "account_id_hashed string, date date, transactions_num long"))


def test_survival_counts_open_accounts_while_they_are_seen(spark):
    # b closes at age 10, a at 20 (twice), d is still open at 15, and c closed before it opened.
    clean = sources(spark, [("a", "u", 0), ("b", "u", 0), ("c", "u", 0), ("d", "u", 15)],
                    [("a", at(20)), ("a", at(25)), ("b", at(10)), ("c", at(-1))])
    got = [tuple(r)[1:] for r in survival.closure_survival(clean, day(30)).orderBy("age_days").collect()]
    assert got == [(10, 4, 1, 0.75), (20, 2, 1, 0.375)]


def test_segments_find_plain_groups(spark):
    groups = [(5, 400, 2000), (1, 400, 2000), (1, 0, 1), (1, 0, 90)]
    users = [(f"{g}-{i}", n, a + i % 3, b + i % 5) for g, (n, a, b) in enumerate(groups) for i in range(20)]
    columns = "user_id_hashed string, open_accounts long, open_transactions_7d long, open_transactions_30d long"
    got = segments.user_segments(spark.createDataFrame(users, columns)).toPandas()
    parts = got.groupby(got.user_id_hashed.str[0]).segment.agg(["min", "max"])
    assert (parts["min"] == parts["max"]).all() and sorted(parts["min"]) == [1, 2, 3, 4]
    assert parts["min"]["3"] == 3 and parts["min"]["2"] == 4
    few = segments.user_segments(spark.createDataFrame([("a", 1, 2, 3), ("b", 1, 2, 3), ("c", 1, 2, 9)], columns))
    assert {r[0]: r[1] for r in few.collect()} == {"a": 2, "b": 2, "c": 1}
    assert segments.user_segments(spark.createDataFrame([], columns)).count() == 0


def test_segments_are_near_the_best_known_clustering(spark, data_root):
    got = jobs.user_segments(spark, os.path.join(data_root, "sf0.01")).toPandas()
    x = np.stack([got.open_accounts, np.log1p(got.open_transactions_7d), np.log1p(got.open_transactions_30d)], 1)
    x = (x - x.mean(0)) / x.std(0)

    def spread(labels):
        return sum(((x[labels == c] - x[labels == c].mean(0)) ** 2).sum() for c in np.unique(labels))

    rng, best = np.random.default_rng(1), math.inf
    for _ in range(60):  # plain restarts of Lloyd's steps
        centres = x[rng.choice(len(x), 4, replace=False)]
        for _ in range(60):
            near = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.stack([x[near == c].mean(0) if (near == c).any() else centres[c] for c in range(4)])
        best = min(best, spread(near))
    labels = got.segment.to_numpy()
    assert spread(labels) <= 1.02 * best
    means = np.stack([x[labels == c].mean(0) for c in range(1, 5)])
    assert (((x[:, None] - means) ** 2).sum(2).argmin(1) + 1 != labels).mean() <= 0.01
    assert got.groupby("segment").open_transactions_30d.mean().is_monotonic_decreasing
