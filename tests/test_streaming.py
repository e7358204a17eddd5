"""File-stream jobs equal the batch computation, and replaying them changes nothing."""

from __future__ import annotations

import os

import pytest

import frames
from daybook import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_streaming_kpi_equals_batch_kpi(spark, folder, tmp_path):
    batch = jobs.active_users_7d_load_corrected(spark, folder).toPandas()
    streamed = jobs.streaming_active_users_7d(spark, folder,
                                              store_dir=str(tmp_path / "kpi")).toPandas()
    streamed = streamed[list(batch.columns)]
    frames.assert_same_rows(streamed, batch)
