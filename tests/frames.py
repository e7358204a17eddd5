"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os
import datetime as dt

import duckdb
import pandas as pd

SOURCE_TABLES = ["account_created", "account_closed", "account_reopened", "account_transactions"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _normalise(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for record in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_normalise(v) for v in record))
    return out


def _key_part(v):
    if v is None:
        return (0, 0)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        return (3, v)
    if isinstance(v, dt.date):
        return (3, dt.datetime(v.year, v.month, v.day))
    return (4, str(v))


def _key(row: tuple):
    return tuple(_key_part(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) and type(a) is type(b)
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return _key_part(a) == _key_part(b)


def assert_same_rows(spark_frame: pd.DataFrame, duck_frame: pd.DataFrame,
                     columns: list[str] | None = None, limit: int = 5) -> None:
    """Both frames hold the same multiset of rows over ``columns``."""
    columns = columns or list(spark_frame.columns)
    assert list(spark_frame.columns) == list(duck_frame.columns), (
        list(spark_frame.columns), list(duck_frame.columns))
    left = sorted(rows_of(spark_frame, columns), key=_key)
    right = sorted(rows_of(duck_frame, columns), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    bad = [(a, b) for a, b in zip(left, right)
           if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit]}"
