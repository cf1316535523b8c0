"""Exact arithmetic."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, split, when


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive integer, rounding toward negative infinity, without using doubles."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide like :func:`floor_div`, but round toward positive infinity."""
    return -floor_div(-dividend, divisor)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half away from zero to four decimal places, e.g. 1 / 32 is 0.0313."""
    return (total.cast("decimal(19,0)") / count.cast("decimal(19,0)")).cast(
        "decimal(14,4)"
    )


def is_finite(number: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def round_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive integer, rounding to the nearest integer with ties away from zero."""
    divisor = lit(divisor)
    return call_function(
        "div",
        2 * dividend + when(dividend < 0, -divisor).otherwise(divisor),
        2 * divisor,
    )


def to_wide_decimal(column: Column | str) -> Column:
    """Cast a count to decimal so that products of counts are exact and can't overflow."""
    return (col(column) if isinstance(column, str) else column).cast("decimal(18,0)")


def numeric_array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build a constant array from one or more numbers. Unlike ``lit`` on a list, it is one plan node at any length."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{element_type}>")
