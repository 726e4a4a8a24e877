"""Exact rounded ratios on decimals and integers.

Spark's decimal ``avg`` and wide decimal division round to six places before
any final ``round``, so a mean such as 1.004999995 would end as 1.01. The
helpers here divide scaled integers instead and round once, half away from
zero: with numerator N and denominator D as integers,
``sign(N*D) * ((2*|N|*10^s + |D|) div (2*|D|)) / 10^s``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WIDE_INT = DecimalType(38, 0)


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _unscaled(value: Column, scale: int) -> Column:
    """An exact decimal with at most ``scale`` decimals as a wide integer."""
    if scale:
        value = value * F.lit(10 ** scale)
    return value.cast(WIDE_INT)


def round_div(num, den, scale: int, num_scale: int = 0, den_scale: int = 0,
              dtype: DecimalType | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals.

    ``num_scale`` and ``den_scale`` are the decimal places of the inputs
    (0 for integers, 2 for money). NULL when either side is NULL or the
    denominator is zero. The result is ``decimal(38, scale)`` or ``dtype``.
    """
    n = _unscaled(_as_column(num), num_scale)
    d = _unscaled(_as_column(den), den_scale)
    shift = den_scale - num_scale
    if shift > 0:
        n = n * F.lit(10 ** shift).cast(WIDE_INT)
    elif shift < 0:
        d = d * F.lit(10 ** -shift).cast(WIDE_INT)
    abs_d = F.abs(d)
    numer = F.abs(n) * F.lit(2 * 10 ** scale).cast(WIDE_INT) + abs_d
    q = F.call_function("div", numer, abs_d * F.lit(2).cast(WIDE_INT)).cast(WIDE_INT)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed * F.lit(Decimal(1).scaleb(-scale)) if scale else signed
    out = F.when(d != 0, value)
    return out.cast(dtype if dtype is not None else DecimalType(38, scale))


def pct(part, whole, scale: int, part_scale: int = 0, whole_scale: int = 0,
        dtype: DecimalType | None = None) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL for a zero whole."""
    return round_div(_as_column(part) * F.lit(100), whole, scale, part_scale, whole_scale, dtype)


def exact_mean(total, count, scale: int, total_scale: int = 0,
               dtype: DecimalType | None = None) -> Column:
    """Mean from a sum and a count, rounded once; NULL when the count is zero."""
    return round_div(total, count, scale, total_scale, 0, dtype)
