"""Exact decimal arithmetic as JVM-side column expressions.

Every mean and ratio the warehouse publishes is rounded once, half away from
zero, from the exact value.  Spark's ``avg`` goes through a double on integer
input and rounds twice on decimal input, and ``/`` gives a double, so the
helpers here stay in integers: an integer quotient and remainder, with the
rounding done on the remainder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

D38 = "decimal(38,0)"


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def int_div(a, b) -> Column:
    """Exact floor division of a non-negative integer by a positive one (long)."""
    a, b = _c(a), _c(b)
    return ((a - a % b).cast(D38) / b.cast(D38)).cast("long")


def round_div(num, den) -> Column:
    """``num / den`` rounded half away from zero to an integer; ``den > 0``.

    Works in ``decimal(38,0)`` so sums of any realistic size do not overflow.
    """
    num, den = _c(num).cast(D38), _c(den).cast(D38)
    mag = F.abs(num)
    q = int_div(mag * 2 + den, den * 2)
    return F.when(num < 0, -q).otherwise(q)


def rounded_ratio(num, den, scale: int, out_type: str, shift: int = 0) -> Column:
    """``num / den / 10**shift`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` are integral and ``scale >= shift``; the result, of type
    ``out_type``, is NULL when ``den`` is 0 or NULL.  The quotient and
    remainder are taken separately, so the rounding is exact however large
    ``num`` is.  ``shift`` lets ``num`` be a sum of scaled units (hundredths).
    """
    num, den = _c(num).cast(D38), _c(den).cast(D38)
    mag = F.abs(num)
    p = 10 ** (scale - shift)
    q = int_div(mag, den)
    r = mag - q.cast(D38) * den
    frac = int_div(r * (2 * p) + den, den * 2)
    units = q.cast(D38) * p + frac
    signed = F.when(num < 0, -units).otherwise(units)
    value = signed.cast(D38) * F.lit(Decimal(1).scaleb(-scale))
    return F.when(den > 0, value.cast(out_type))


def mean_of_ints(values: Column, scale: int, out_type: str) -> Column:
    """Aggregate: exact mean of an integer column rounded half away from zero."""
    return rounded_ratio(F.sum(values.cast("long")), F.count(values), scale, out_type)


def mean_of_decimals(values: Column, value_scale: int, scale: int, out_type: str) -> Column:
    """Aggregate: exact mean of a decimal column with ``value_scale`` places.

    The values are summed exactly as integer units of ``10**-value_scale``,
    and the mean is rounded once to ``scale`` places (``scale >= value_scale``).
    """
    return rounded_ratio(
        F.sum(decimal_units(values, value_scale)), F.count(values), scale, out_type, shift=value_scale
    )


def safe_percent(part, whole, scale: int = 2, out_type: str = "decimal(8,2)") -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return rounded_ratio(_c(part).cast(D38) * 100, whole, scale, out_type)


def decimal_units(values: Column, scale: int) -> Column:
    """A decimal as an exact integer count of ``10**-scale`` units (long)."""
    return (values * (10**scale)).cast("long")


def units_to_decimal(units: Column, scale: int, out_type: str) -> Column:
    """Inverse of :func:`decimal_units`; the cast raises on overflow under ANSI mode."""
    return (units.cast(D38) * F.lit(Decimal(1).scaleb(-scale))).cast(out_type)
