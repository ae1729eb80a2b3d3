"""Numeric column helpers.

Rounding follows pandas/NumPy: the value is scaled, rounded half to even on
the scaled double, and scaled back.  Spark's ``round`` rounds half up and
``bround`` rounds the decimal value, and both disagree with that rule on
ordinary inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int) -> Column:
    """Round like ``numpy.round``: rint(x * 10^d) / 10^d."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def r2(col: Column | str) -> Column:
    return round_half_even(col, 2)


def r4(col: Column | str) -> Column:
    return round_half_even(col, 4)


def fixed_point_mean(col: Column | str, places: int) -> Column:
    """Mean of values carrying at most ``places`` decimals (as scaled
    integers), rounded half to even to ``places``.

    The sum is taken over exact integers, so the result does not depend on
    the order in which partitions are added up, and a mean exactly halfway
    between two steps rounds to the even one.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    scaled_sum = F.sum(F.rint(c * F.lit(scale)).cast("long"))
    return F.rint(scaled_sum / F.count(c)) / F.lit(scale)


def zero_if_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division that yields NULL instead of failing on a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def clip(col: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (``least``/``greatest`` skip NULLs)."""
    return F.when(col.isNull(), F.lit(None)).otherwise(F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def bias_corrected_skew(g1: Column, n: Column) -> Column:
    """Sample skewness G1 from the moment skewness g1 (as pandas ``skew``)."""
    nd = n.cast("double")
    return g1 * F.sqrt(nd * (nd - 1)) / (nd - 2)


def bias_corrected_kurtosis(g2: Column, n: Column) -> Column:
    """Sample excess kurtosis from the moment excess kurtosis g2 (as pandas ``kurt``)."""
    nd = n.cast("double")
    return ((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3))
