"""Arithmetic helpers that are exact on integers and do not fail on nulls, NaN or division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    try_divide,
    when,
)

Operand = Column | str | int | float


def to_column(value: Operand) -> Column:
    """Convert a column, column name or numeric literal to a Column."""
    return col(value) if isinstance(value, str) else lit(value)


def is_finite(value: Operand) -> Column:
    """Return whether ``value`` is finite, or null for null input. NaN is false because Spark sorts it above infinity."""
    return F.abs(to_column(value)) < float("inf")


def finite_or_null(value: Operand) -> Column:
    return when(is_finite(value), to_column(value))


def clip(value: Operand, low: Operand, high: Operand) -> Column:
    """Clip ``value`` to ``low..high``, preserving nulls."""
    value = to_column(value)
    low = to_column(low)
    high = to_column(high)
    return when(value < low, low).when(value > high, high).otherwise(value)


def truncating_div(dividend: Operand, divisor: Operand) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", to_column(dividend), to_column(divisor))


def floor_to(value: Operand, unit: Operand) -> Column:
    """Round ``value`` down to a multiple of ``unit``, which must be positive."""
    return to_column(value) - pmod(to_column(value), to_column(unit))


def floor_div(dividend: Operand, divisor: Operand) -> Column:
    """Return the integer quotient, rounded toward negative infinity. The divisor must be positive."""
    return truncating_div(floor_to(dividend, divisor), divisor)


def safe_divide(dividend: Operand, divisor: Operand) -> Column:
    """Return ``dividend / divisor`` as a double, or null if ``divisor`` is 0."""
    return try_divide(to_column(dividend), to_column(divisor))


def coalesce_zero(value: Operand) -> Column:
    return coalesce(to_column(value), lit(0))


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))
