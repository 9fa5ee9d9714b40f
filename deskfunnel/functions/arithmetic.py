"""Arithmetic helpers for KPI calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from deskfunnel.config import DEFAULT_FUNNEL, Funnel


def conditional_value(condition: Column, value: Column) -> Column:
    """Return `value` if the condition is true, or 0 if it is false or null."""
    return when(condition, value).otherwise(0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Perform true division, returning 0 for a zero denominator. Otherwise nulls propagate."""
    return when(denominator == 0, 0.0).otherwise(try_divide(numerator, denominator))


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `safe_ratio` rounded to two decimal places, with ties rounded away from zero.

    Scaling before the division turns a tie such as 1.005 into 100.5, which a double represents
    exactly. Rounding the unscaled quotient would be sensitive to floating-point error.
    """
    return F.round(safe_ratio(numerator * 100.0, denominator)) / 100


def percentage(part: Column, total: Column) -> Column:
    """Return the percentage to two decimal places, or 0 if `total` is 0. May exceed 100."""
    return round_ratio(part * 100.0, total)


def to_major_units(amount: Column, funnel: Funnel = DEFAULT_FUNNEL) -> Column:
    """Convert an amount from minor to major currency units."""
    return amount / funnel.money_divisor


def money_sum(amount: Column, funnel: Funnel = DEFAULT_FUNNEL) -> Column:
    """Sum minor-unit amounts and convert to major units, treating nulls as 0."""
    return to_major_units(coalesce(F.sum(amount), lit(0.0)), funnel)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def whole_minutes(seconds: Column, funnel: Funnel = DEFAULT_FUNNEL) -> Column:
    """Convert a duration to whole minutes, discarding the remainder."""
    return integer_divide(seconds, funnel.duration_divisor)
