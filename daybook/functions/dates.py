"""Date helpers: UTC days of instants, date spines and calendar parts.

All helpers are built-in Column expressions, so they stay inside whole-stage
code generation.  ``utc_date`` does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(value) -> dt.date:
    """Accept a ``datetime.date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


# SQL form of :func:`utc_date`; ``{}`` is the timestamp expression.
UTC_DATE_SQL = "date_from_unix_date(CAST(floor(unix_micros({}) / 86400000000) AS INT))"


def utc_date(ts: Column) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_number(day: Column) -> Column:
    """Days since 1970-01-01; the ordering key of range frames over days."""
    return F.unix_date(day)


def date_spine(spark: SparkSession, start, end, name: str = "metric_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    start, end = as_date(start), as_date(end)
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def days_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in days, as a long."""
    return F.datediff(later, earlier).cast("long")


def months_crossed(later: Column, earlier: Column) -> Column:
    """Month boundaries crossed from ``earlier`` to ``later`` (31 Jan to 1 Feb is 1)."""
    return ((F.year(later) - F.year(earlier)) * 12
            + F.month(later) - F.month(earlier)).cast("long")


def years_crossed(later: Column, earlier: Column) -> Column:
    """Year boundaries crossed from ``earlier`` to ``later``."""
    return (F.year(later) - F.year(earlier)).cast("long")


def weekday_number(day: Column) -> Column:
    """Day of week, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(day)


def weekday_name(day: Column) -> Column:
    """English weekday name, e.g. ``Sunday``."""
    return F.date_format(day, "EEEE")


def year_month(day: Column) -> Column:
    """``YYYY-MM`` label, e.g. ``2020-08``."""
    return F.date_format(day, "yyyy-MM")


def year_quarter(day: Column) -> Column:
    """``YYYY-Qn`` label, e.g. ``2020-Q3``."""
    return F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string"))


def month_name(day: Column) -> Column:
    """Month and year, e.g. ``August 2020``."""
    return F.date_format(day, "MMMM yyyy")


def is_weekend(day: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.coalesce(F.dayofweek(day).isin(1, 7), F.lit(False))
