"""Exact rounding and guarded ratios.

Ratios of whole numbers are rounded with integer arithmetic, half away from
zero, so a value such as 41/40 = 1.025 always becomes 1.03 and never depends
on how the quotient happens to be stored as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_div(a: Column, b: Column) -> Column:
    """SQL integer division ``a div b`` (truncates toward zero)."""
    return F.call_function("div", a, b)


def round_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both inputs are whole numbers.  The result is NULL when the denominator is
    NULL or not positive; callers choose what a zero divisor means.
    """
    s = 10 ** scale
    a = numerator.cast("long")
    b = denominator.cast("long")
    magnitude = integer_div(F.abs(a) * F.lit(2 * s) + b, b * F.lit(2))
    signed = F.when(a < 0, -magnitude).otherwise(magnitude)
    return F.when(b > 0, signed.cast("double") / F.lit(float(s)))


def round_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """SQL form of :func:`round_ratio` over two SQL expressions."""
    s = 10 ** scale
    a = f"CAST({numerator} AS BIGINT)"
    b = f"CAST({denominator} AS BIGINT)"
    magnitude = f"((abs({a}) * {2 * s} + {b}) div ({b} * 2))"
    return (f"CASE WHEN {b} > 0 THEN CAST(CASE WHEN {a} < 0 THEN -{magnitude} "
            f"ELSE {magnitude} END AS DOUBLE) / CAST({s} AS DOUBLE) END")


def guarded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Rounded ratio that is 0.0 when the divisor is 0 (KPI table convention)."""
    return F.coalesce(round_ratio(numerator, denominator, scale), F.lit(0.0))


def percent_of(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` unrounded, NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def share_of_total(count: Column, total: Column) -> Column:
    """Alias of :func:`percent_of` for share-of-panel columns."""
    return percent_of(count, total)


def decimal_percent(rate: Column, scale: int = 2) -> Column:
    """A 6-place rate as a percentage, rounded half-up on its exact decimal value."""
    return F.round(rate.cast("decimal(12,6)") * F.lit(100), scale).cast("double")


def decimal_complement_percent(rate: Column, scale: int = 2) -> Column:
    """``(1 - rate) * 100`` rounded half-up on the exact decimal value of the rate."""
    return F.round((F.lit(1).cast("decimal(12,6)") - rate.cast("decimal(12,6)")) * F.lit(100),
                   scale).cast("double")
