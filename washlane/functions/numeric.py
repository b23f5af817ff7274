"""Exact rounding of ratios and the money and percent labels of the reports.

Every rounded figure in the reports is a ratio of two whole numbers. Dividing
first and rounding afterwards rounds twice (once at the division's scale, once
to two places) and can land on the wrong side of a half. ``round_ratio``
instead computes the rounded quotient with integer arithmetic on
``decimal(38, 0)``, which is exact and independent of summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(numerator, denominator, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, exactly.

    Both inputs must hold whole numbers (integers or scale-0 decimals). The
    result is ``decimal(38, places)``; it is NULL when either input is NULL or
    the denominator is 0.
    """
    n = _col(numerator).cast(WHOLE)
    d = _col(denominator).cast(WHOLE)
    scale = 10 ** places
    a = (F.abs(n) * F.lit(2 * scale).cast(WHOLE) + F.abs(d)).cast(WHOLE)
    b = (F.abs(d) * F.lit(2).cast(WHOLE)).cast(WHOLE)
    # floor(a / b) for positive a, b without a rounding division
    q = ((a - (a % b)).cast(WHOLE) / b).cast(WHOLE)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -q).otherwise(q)
    value = (signed / F.lit(scale).cast(WHOLE)).cast(f"decimal(38,{places})")
    return F.when(d != 0, value)


def _strip_leading_zero(text: Column) -> Column:
    """'0.50' -> '.50' and '-0.50' -> '-.50', as a fill-mode-less number mask prints them."""
    return F.regexp_replace(text, r"^(-?)0\.", "$1.")


def grouped_2dp(value) -> Column:
    """A number with comma thousands groups and exactly 2 decimals.

    The value is first rounded half away from zero at 2 places (``format_number``
    alone would round half to even); a leading zero before the point is dropped.
    """
    v = _col(value)
    rounded = F.round(v.cast("decimal(38,4)"), 2)
    return _strip_leading_zero(F.format_number(rounded, 2))


def money_label(value) -> Column:
    """'Rp 1,250,000.00' style label of an amount; NULL stays NULL."""
    v = _col(value)
    return F.when(v.isNotNull(), F.concat(F.lit("Rp "), grouped_2dp(v)))


def percent_label(value) -> Column:
    """'13.00%', '-50.00%', '.00%' style label of a percentage; NULL stays NULL."""
    v = _col(value)
    return F.when(v.isNotNull(), F.concat(grouped_2dp(v), F.lit("%")))
