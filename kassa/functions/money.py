"""Decimal money arithmetic.

Amounts are ``decimal(15,2)`` and rates ``decimal(10,6)``; they never pass
through floating point.  Spark's ``round`` on decimals rounds half away from
zero, which is what the bank's typed variables do on assignment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def round_to(col: Column, scale: int, precision: int = 38) -> Column:
    """Round half away from zero to ``scale`` places and fix the type."""
    return F.round(col, scale).cast(DecimalType(precision, scale))


def money(col: Column) -> Column:
    """A value assigned to a ``decimal(15,2)`` column."""
    return round_to(col, 2, 15)


def exact_mean(total: Column, count: Column, scale: int, precision: int = 38) -> Column:
    """``total / count`` rounded half away from zero, null when count is 0."""
    den = count.cast(DecimalType(20, 0))
    return F.when(count > 0, F.round(total.cast(DecimalType(30, 8)) / den, scale)).cast(DecimalType(precision, scale))


def percent_of(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` for amounts in hundredths, rounded once, half away from zero, to 2 places.

    A decimal quotient is already rounded when it arrives, so the division is done in whole numbers.
    """
    cents = [F.abs(F.round(c * F.lit(100), 0)).cast(DecimalType(30, 0)) for c in (part, whole)]
    doubled = cents[0] * F.lit(20000).cast(DecimalType(6, 0)) + cents[1]
    hundredths = F.call_function("div", doubled, cents[1] * F.lit(2).cast(DecimalType(1, 0)))
    sign = F.when((part < 0) != (whole < 0), -1).otherwise(1)
    return (hundredths * sign).cast(DecimalType(30, 0)) / F.lit(100).cast(DecimalType(3, 0))


def percent_change(current: Column, previous: Column) -> Column:
    """Growth in percent over ``previous``; 0 when previous is missing or 0."""
    usable = F.when(previous != 0, previous)
    return F.coalesce(percent_of(current - usable, usable), F.lit(0)).cast(DecimalType(38, 2))
