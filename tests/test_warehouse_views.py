"""Stored warehouse tables and their analyst views, queried by name with SQL."""

from __future__ import annotations

import os

import frames
from daybook import jobs
from daybook.plans import warehouse


def test_registered_views_answer_sql(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    house = warehouse.Warehouse(str(tmp_path / "house"))
    warehouse.backfill(spark, jobs.load_clean(spark, folder), house,
                       jobs.DEFAULT_START, jobs.DEFAULT_END)
    names = warehouse.register_views(spark, house, jobs.DEFAULT_AS_OF)
    assert "dim_accounts_view" in names and "fact_7d_active_users" in names

    stored_kpi = spark.sql("SELECT * FROM fact_7d_active_users").drop("load_timestamp")
    expected_kpi = jobs.active_users_7d_load(spark, folder)
    frames.assert_same_rows(stored_kpi.select(*expected_kpi.columns).toPandas(),
                            expected_kpi.toPandas())

    profile = spark.sql("SELECT * FROM dim_accounts_view").toPandas()
    expected_profile = jobs.account_profile(spark, folder).toPandas()
    frames.assert_same_rows(profile[list(expected_profile.columns)], expected_profile)

    report = spark.sql("SELECT * FROM fact_7d_active_users_view").toPandas()
    frames.assert_same_rows(report, jobs.active_users_report(spark, folder).toPandas())

    per_day = spark.sql("""
        SELECT trans_date, count(*) AS n FROM fact_account_trans_daily_view
        WHERE is_weekend GROUP BY trans_date""").toPandas()
    fact_rows = jobs.transaction_report(spark, folder).toPandas()
    weekend = fact_rows[fact_rows.is_weekend].groupby("trans_date").size()
    assert dict(zip(per_day.trans_date, per_day.n)) == weekend.to_dict()
