"""Small hand-built source tables with the irregular rows the feeds are known to carry.

All ids and rows are made up for the tests.  :func:`write_tables` writes them
as ``<name>.parquet`` files, so the jobs and the reference SQL read them exactly
as they read the real feeds.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from daybook.sources.schemas import SOURCE_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


CREATED = [
    ("acc-1", "user-1", "uk_retail", ts("2020-07-01 10:00:00")),
    # identical row sent twice: one account with two copies
    ("acc-2", "user-2", "uk_retail_pot", ts("2020-08-03 23:30:00")),
    ("acc-2", "user-2", "uk_retail_pot", ts("2020-08-03 23:30:00")),
    # re-sent with another opening time: conflicting, set aside
    ("acc-3", "user-3", "uk_retail", ts("2020-07-10 08:00:00")),
    ("acc-3", "user-3", "uk_retail_joint", ts("2020-07-10 12:00:00")),
    # no user: rejected
    ("acc-4", None, "uk_retail", ts("2020-07-11 08:00:00")),
    # unmapped spelling and a NULL type: accepted, unclassified
    ("acc-5", "user-1", " UK_RETAIL ", ts("2020-08-05 00:00:00")),
    ("acc-6", "user-6", None, ts("2019-01-01 00:00:00")),
    ("acc-7", "user-6", "uk_retail_joint", ts("2020-08-12 23:59:59")),
    (None, "user-9", "uk_retail", ts("2020-07-01 00:00:00")),
    ("acc-8", "user-8", "uk_retail", None),
]

CLOSED = [
    ("acc-1", ts("2020-08-04 12:00:00")),
    ("acc-1", ts("2020-08-04 12:00:00")),          # exact repeat
    ("acc-1", ts("2020-08-09 08:00:00")),          # closed again after reopening
    ("acc-5", ts("2020-08-01 06:00:00")),          # before the account's opening
    ("acc-5", ts("2020-08-07 10:00:00")),
    ("acc-unknown", ts("2020-08-03 00:00:00")),    # no opening row
    ("acc-6", None),
    (None, ts("2020-08-02 00:00:00")),
    ("acc-7", ts("2020-09-02 00:00:00")),          # after the report range
]

REOPENED = [
    ("acc-1", ts("2020-08-06 09:00:00")),
    ("acc-5", ts("2020-08-07 10:00:00")),          # same instant as the closure
    ("acc-6", ts("2020-08-02 00:00:00")),          # never closed
    ("acc-6", ts("2020-08-02 00:00:00")),
    ("acc-7", ts("2020-09-03 00:00:00")),
]

TRANSACTIONS = [
    ("acc-1", day("2020-06-25"), 3),                # before the opening day
    ("acc-1", day("2020-07-15"), 5),
    ("acc-1", day("2020-07-15"), 5),                # exact repeat
    ("acc-1", day("2020-08-02"), 0),
    ("acc-1", day("2020-08-03"), -2),               # reversal
    ("acc-1", day("2020-08-10"), 7),
    ("acc-1", day("2020-08-10"), 4),                # second row, another count
    ("acc-1", day("2020-09-05"), 9),                # after the regular feed
    ("acc-2", day("2020-08-04"), 1),
    ("acc-2", day("2020-08-05"), None),
    ("acc-2", None, 4),
    ("acc-5", day("2020-08-08"), 12),               # while closed
    ("acc-6", day("2019-05-01"), 100),
    ("acc-6", day("2020-07-20"), 2),
    ("acc-6", day("2020-08-12"), 30),
    ("acc-unknown", day("2020-08-05"), 3),
    (None, day("2020-08-05"), 3),
    ("acc-3", day("2020-08-06"), 8),                # account set aside
]

TABLES = {
    "account_created": CREATED,
    "account_closed": CLOSED,
    "account_reopened": REOPENED,
    "account_transactions": TRANSACTIONS,
}


def write_tables(spark: SparkSession, folder: str) -> str:
    """Write the built tables below ``folder`` and return it."""
    for name, rows in TABLES.items():
        (spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet")))
    return folder
