"""Copies of texts from earlier deliveries, with digests that tell texts apart and ones that don't."""

from __future__ import annotations

import pytest
from daybook.llm.exact_duplicates import exact_duplicates, sha256
from pyspark.sql import functions as F


@pytest.mark.parametrize("digest", [sha256, lambda text: F.unhex(F.lit("00"))])
def test_what_arrived_first_stays(spark, tmp_path, digest):
    def deliver(name: str, rows) -> dict:
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = exact_duplicates(docs, digest=digest, state_dir=str(tmp_path), delivery=name)
        return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()}

    assert deliver("1", [(10, "a b"), (11, "a\nb"), (12, "c")]) == {
        10: (10, 2, True), 11: (10, 2, False), 12: (12, 1, True)}
    second = [(3, "a  b"), (4, None), (5, "d"), (6, "d")]
    due = {3: (10, 3, False), 4: (4, 1, True), 5: (5, 2, True), 6: (5, 2, False)}
    assert deliver("2", second) == due
    assert deliver("2", second) == due  # repeated, as after a stop
    assert deliver("3", [(1, ""), (2, "c"), (7, "e")]) == {1: (4, 2, False), 2: (12, 2, False), 7: (7, 1, True)}
