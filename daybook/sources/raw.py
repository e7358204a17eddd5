"""Readers for the four raw feeds, always with the declared schemas."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class RawSources:
    """The four raw feeds as they arrive: no keys, every column nullable."""

    created: DataFrame
    closed: DataFrame
    reopened: DataFrame
    transactions: DataFrame

    def replace(self, **changes: DataFrame) -> "RawSources":
        values = {"created": self.created, "closed": self.closed,
                  "reopened": self.reopened, "transactions": self.transactions}
        values.update(changes)
        return RawSources(**values)


def table_path(folder: str, name: str) -> str:
    """Location of one table inside a folder of ``<name>.parquet`` tables."""
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema (no inference, no full scan)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_sources(spark: SparkSession, folder: str) -> RawSources:
    """Read all four raw feeds from a folder of ``<name>.parquet`` tables."""
    return RawSources(
        created=read_table(spark, folder, "account_created"),
        closed=read_table(spark, folder, "account_closed"),
        reopened=read_table(spark, folder, "account_reopened"),
        transactions=read_table(spark, folder, "account_transactions"),
    )
