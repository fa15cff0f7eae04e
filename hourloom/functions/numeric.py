"""Exact decimal means and null-safe comparisons.

Spark's decimal ``avg`` divides at 14 decimals and then rounds to the result
scale, so a mean can in rare cases be rounded twice.  ``exact_avg`` keeps the
cheap built-in aggregate and corrects the last digit with exact decimal
arithmetic on the sum and count, giving the true mean rounded half-up (ties
away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_mean(total: Column, n: Column, approx: Column, scale: int = 8) -> Column:
    """Correct ``approx`` (within one unit of the true value) to the exact
    half-up rounding of ``total / n`` at ``scale`` decimals.

    ``total`` is the exact decimal sum, ``n`` the count, ``approx`` a mean
    already at ``scale`` decimals.  NULL when ``n`` is 0.
    """
    unit = F.lit(10 ** -scale).cast(f"decimal(10,{scale})")
    a_total = F.abs(total).cast(f"decimal(33,{scale})")
    a_mean = F.abs(approx).cast(f"decimal(22,{scale})")
    n_dec = n.cast("decimal(15,0)")
    # d = |S| - |c| * n ; the rounded mean r satisfies -n*u/2 <= |S| - r*n < n*u/2
    d = a_total - (a_mean * n_dec).cast(f"decimal(33,{scale})")
    half_band = (n_dec * unit).cast(f"decimal(26,{scale})")
    twice = (d * F.lit(2)).cast(f"decimal(36,{scale})")
    fixed = (
        F.when(twice >= half_band, a_mean + unit)
        .when(twice < -half_band, a_mean - unit)
        .otherwise(a_mean)
    ).cast(f"decimal(22,{scale})")
    signed = F.when(total < 0, -fixed).otherwise(fixed)
    return F.when(n > 0, signed.cast(f"decimal(22,{scale})"))


def exact_avg(c: Column | str, scale: int = 8) -> Column:
    """Aggregate: exact mean of a decimal column, rounded half-up to ``scale``.

    Built from ``sum``/``count``/``avg`` so it stays a partial (map-side)
    aggregate and never collects a group.
    """
    col = F.col(c) if isinstance(c, str) else c
    approx = F.avg(col).cast(f"decimal(22,{scale})")
    return half_up_mean(F.sum(col), F.count(col), approx, scale)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal to NULL and unequal to a value."""
    return ~a.eqNullSafe(b)
