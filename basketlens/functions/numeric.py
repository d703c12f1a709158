"""Ratios and rounding with the semantics the household reports need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def discount_ratio(discount: Column, sales: Column) -> Column:
    """``discount / sales`` as a double: 0 when both are 0, +/-Infinity when
    only sales are 0 (a positive discount over zero sales is +Infinity)."""
    d = discount.cast("double")
    s = sales.cast("double")
    return (F.when(s == 0, F.when(d == 0, F.lit(0.0))
                   .otherwise(F.signum(d) * F.lit(float("inf"))))
            .otherwise(d / s))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_even(x: Column, places: int = 2) -> Column:
    """Scale by 10^places, round half to even, scale back (so 0.125 -> 0.12)."""
    factor = float(10 ** places)
    return F.rint(x.cast("double") * F.lit(factor)) / F.lit(factor)
