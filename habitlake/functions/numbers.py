"""Exact decimal arithmetic for scores.

Values have two decimals, so a value ``v`` is the integer ``v * 100`` cents.
Means and ratios are rounded half away from zero on integers, which is exact
whatever the divisor (no intermediate decimal rounding).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(value: Column) -> Column:
    """A two-decimal value (or a sum of them) as an integer number of hundredths."""
    return (value * 100).cast("decimal(38,0)").cast("long")


def round_div(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) half away from zero, on integers; NULL when denominator is 0."""
    two_d = F.nullif((F.abs(denominator) * 2).cast("long"), F.lit(0).cast("long"))
    shifted = (F.abs(numerator) * 2 + F.abs(denominator)).cast("long")
    magnitude = ((shifted - F.pmod(shifted, two_d)) / two_d).cast("long")
    sign = F.signum(numerator) * F.signum(denominator)
    return F.when(denominator != 0, (magnitude * sign).cast("long"))


def hundredths(cents_col: Column, precision: int = 18) -> Column:
    """Integer hundredths back to a decimal(p,2)."""
    return (cents_col.cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def mean_2dp(total: Column, count: Column) -> Column:
    """Mean of two-decimal values rounded half away from zero to 2 places, as decimal(18,2)."""
    return hundredths(round_div(cents(total), count))


def ratio_2dp(total: Column, count: Column, target: Column) -> Column:
    """(total / count) / target * 100, rounded half away from zero to 2 places, as integer hundredths.

    ``count`` is 1 for summed habits. Exact: it equals round(cents * 100 / (count * target)) / 100.
    """
    return round_div(cents(total) * 100, count * target)


def truncate_to_long(number: Column) -> Column:
    """Truncate a double toward zero; NULL for NaN, infinities and values beyond bigint."""
    return number.try_cast("long")
