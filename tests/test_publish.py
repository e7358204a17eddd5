"""Published tables and views outlive the session that made them."""

from __future__ import annotations

import os

import frames
import pytest
from daybook import jobs
from daybook.plans import publish

SAME_AS = {
    "dim_accounts_view": jobs.account_profile,
    "dim_account_metrics_daily_view": jobs.account_engagement,
    "fact_7d_active_users_view": jobs.active_users_report,
    "fact_account_trans_daily_view": jobs.transaction_report,
}


def test_later_session_finds_all_objects(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    first = jobs.warehouse_publish(spark, source, database="published_test").toPandas()
    assert len(first) == 8 and (first.row_count > 0).all() and first.description.str.len().gt(20).all()
    kinds = first.set_index("object_name")[["object_type", "partition_column"]]
    assert tuple(kinds.loc["fact_account_trans_daily"]) == ("TABLE", "trans_date")
    assert kinds.loc["dim_accounts_view", "object_type"] == "VIEW"

    later = spark.newSession()
    for view, job in SAME_AS.items():
        got = later.table(f"published_test.{view}")
        assert got.columns[-1] == "load_timestamp"
        frames.assert_same_rows(got.drop("load_timestamp").toPandas(), job(spark, source).toPandas())
    again = jobs.warehouse_publish(spark, source, database="published_test").toPandas()
    frames.assert_same_rows(again, first)


def test_tables_that_own_their_files_stay(spark, tmp_path):
    from daybook.plans.warehouse import Warehouse

    spark.sql(f"CREATE DATABASE IF NOT EXISTS owned_test LOCATION '{tmp_path}/owned'")
    spark.sql("CREATE TABLE IF NOT EXISTS owned_test.dim_accounts (a INT) USING parquet")
    with pytest.raises(ValueError, match="owns its files"):
        publish.publish(spark, Warehouse(str(tmp_path / "store")), "2020-08-12", "owned_test")
    assert spark.table("owned_test.dim_accounts").columns == ["a"]
