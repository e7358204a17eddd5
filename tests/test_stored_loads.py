"""Loads store what they return; stopped and late loads end as a clean one does."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from built_rows import write_tables
from daybook import jobs
from daybook.operators import snapshot
from daybook.operators.snapshot import AS_WRITTEN, CORRECTED, report_days
from daybook.plans import store, warehouse
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

DAYS = ("2020-08-03", "2020-08-05")


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return jobs.load_clean(spark, f"{data_root}/sf0.001")


def contents(spark, house) -> dict:
    return {t: sorted(map(str, house.read(spark, t).drop("load_timestamp").collect())) for t in warehouse.TABLES}


def test_metrics_load_is_a_full_refresh(spark, data_root, tmp_path):
    source, root = f"{data_root}/sf0.001", str(tmp_path)
    jobs.account_metrics_daily_load(spark, source, "2020-08-01", "2020-08-02", store_dir=root)
    rows = jobs.account_metrics_daily_load(spark, source, *DAYS, store_dir=root).count()
    house = warehouse.Warehouse(root, AS_WRITTEN)
    assert rows > 0 and house.read(spark, "dim_account_metrics_daily").count() == rows
    assert house.read(spark, "dim_accounts").select("metric_date").distinct().count() == 5


def test_resume_and_late_rows_end_as_a_clean_load(spark, clean, tmp_path):
    days = report_days(*DAYS)
    late = clean.transactions.where(F.col("date") == F.lit(days[1]))
    early = type(clean)(clean.accounts, clean.closures, clean.reopenings,
                        clean.transactions.where(F.col("date") != F.lit(days[1])))
    whole, stopped, reloaded = (warehouse.Warehouse(str(tmp_path / n), AS_WRITTEN) for n in "abc")
    warehouse.load_dates(spark, clean, whole, days)
    warehouse.load_dates(spark, early, stopped, days)
    warehouse.load_snapshot(spark, clean, stopped, days)  # a second run that stops here
    warehouse.resume_backfill(spark, clean, stopped, *DAYS)
    warehouse.load_dates(spark, early, reloaded, days)
    warehouse.reload_after_late_transactions(spark, clean, reloaded, late)
    due = contents(spark, whole)
    assert contents(spark, stopped) == due
    assert contents(spark, reloaded) == due


def stored_files(spark, path: str, day: str) -> list[str]:
    return [r[0] for r in spark.read.parquet(path).where(F.col("metric_date") == day)
            .select(F.input_file_name()).distinct().collect()]


def test_refused_load_leaves_the_table(spark, tmp_path):
    path, columns = str(tmp_path / "t"), "metric_date date, account_id_hashed string, n long"

    def load(rows, dates):
        frame = spark.createDataFrame([(report_days(d, d)[0], a, n) for d, a, n in rows], columns)
        return store.write_dates(spark, frame, path, "metric_date", dates, ["account_id_hashed"], "t",
                                 add_load_timestamp=False, full_refresh=True)

    def rows():
        return sorted((str(r.metric_date), r.account_id_hashed, r.n) for r in spark.read.parquet(path).collect())

    load([("2020-08-01", "a", 1), ("2020-08-02", "b", 2)], ["2020-08-01", "2020-08-02"])
    before = rows()
    with pytest.raises(Exception, match="NOT NULL column t.account_id_hashed"):
        load([("2020-08-02", "c", 3), ("2020-08-03", None, 4)], ["2020-08-02", "2020-08-03"])
    assert rows() == before and len(before) == 2
    load([("2020-08-03", "d", 5)], ["2020-08-03"])
    assert rows() == [("2020-08-03", "d", 5)]


def test_a_date_has_one_file_ordered_by_account(spark, tmp_path):
    path = str(tmp_path / "t")
    frame = spark.range(0, 4000, 1, 40).selectExpr(
        "date_add(DATE'2020-08-01', CAST(id % 3 AS INT)) AS metric_date", "sha1(CAST(id AS STRING)) AS account_id_hashed")
    store.write_dates(spark, frame, path, "metric_date", report_days("2020-08-01", "2020-08-03"), [], "t")
    for day in ("2020-08-01", "2020-08-02", "2020-08-03"):
        file, = stored_files(spark, path, day)
        accounts = [r[0] for r in spark.read.parquet(file).select("account_id_hashed").collect()]
        assert accounts == sorted(accounts) and len(accounts) > 1300


def test_metrics_keep_the_files_of_the_snapshot(spark, clean, tmp_path, monkeypatch):
    """Their rows lie by date already, so only the snapshot is gathered; ids are stored in few bytes."""
    gathered, hint = [], DataFrame.hint
    monkeypatch.setattr(DataFrame, "hint", lambda df, name, *by: gathered.append(name) or hint(df, name, *by))
    house = warehouse.Warehouse(str(tmp_path), AS_WRITTEN)
    warehouse.load_table(spark, clean, house, "dim_account_metrics_daily", *DAYS)
    assert gathered == ["rebalance"]
    for day in DAYS:
        file, = stored_files(spark, house.path("dim_account_metrics_daily"), day)
        assert pq.ParquetFile(file.removeprefix("file://")).metadata.row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("semantics", [AS_WRITTEN, CORRECTED])
def test_days_of_an_account_are_gathered_together(spark, tmp_path, monkeypatch, semantics):
    """Its ids are most of a snapshot row, so they must not travel once for every day."""
    moved, hint = [], DataFrame.hint
    monkeypatch.setattr(DataFrame, "hint", lambda df, name, *by: moved.append(df) or hint(df, name, *by))
    clean, house = jobs.load_clean(spark, write_tables(spark, str(tmp_path / "feeds"))), warehouse.Warehouse(
        str(tmp_path / "house"), semantics)
    for days in (report_days("2020-08-01", "2020-08-10"), report_days(days=["2020-03-31", "2020-04-02", "2020-06-30"])):
        warehouse.load_snapshot(spark, clean, house, days)
        due = snapshot.account_snapshots(clean, semantics=semantics, days=days)
        stored = house.read(spark, "dim_accounts").where(F.col("metric_date").isin(days)).select(*due.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, due.collect())) != []
        assert moved.pop().count() < due.count() and not moved
