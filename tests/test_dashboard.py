"""The dashboard run stores what each panel's own job returns."""

from __future__ import annotations

import os

import frames
from daybook import jobs
from daybook.plans.dashboard import PANEL_KEYS


def test_panels_equal_their_jobs(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    first = jobs.dashboard_refresh(spark, source, store_dir=str(tmp_path)).toPandas()
    assert not first.duplicated(["panel", "item", "measure"]).any()
    assert set(first.panel) == set(PANEL_KEYS)
    for name in PANEL_KEYS:
        stored = spark.read.parquet(str(tmp_path / "panels" / name)).toPandas()
        frames.assert_same_rows(stored, getattr(jobs, name)(spark, source).toPandas())
    frames.assert_same_rows(jobs.dashboard_refresh(spark, source, store_dir=str(tmp_path)).toPandas(), first)
    value = first.set_index(["panel", "item", "measure"]).value
    totals = jobs.account_totals(spark, source).first()
    assert value["account_totals", "2020-08-12", "open_accounts"] == totals["open_accounts"]
    assert value["reopening_success", "", "still_open"] == jobs.reopening_success(spark, source).first()["still_open"]
