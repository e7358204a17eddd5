"""Lasting changes of use: against every possible split, and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import os

import frames
import pytest
from daybook import jobs
from daybook.operators import reference_sql

AS_OF = dt.date(2020, 8, 12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_trying_every_split(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.exists(folder):
        pytest.skip(f"no {scale} tables")
    got = jobs.usage_shift_detection(spark, folder).toPandas()
    assert len(got)
    frames.assert_same_rows(got, frames.duckdb_result(reference_sql.USAGE_SHIFTS_SQL, folder))
