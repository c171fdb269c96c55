"""Exact decimal measures.

Amounts stay decimal from the source to the result.  Sums are rounded once, half
away from zero.  Ratios and means are rounded exactly: a decimal division keeps
only a limited number of places, so the quotient is corrected with an exact
integer check instead of being rounded twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT = T.DecimalType(38, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, scale: int = 2) -> Column:
    """Round a decimal once to `scale` places, halves away from zero."""
    return F.round(_col(c), scale).cast(T.DecimalType(38, scale))


def rounded_ratio(num, den, factor: int | str = 1, scale: int = 2) -> Column:
    """factor × num / den rounded half away from zero to `scale` places, exactly.

    NULL when den is 0 or NULL.  Exact for integer inputs and decimals of up to
    6 places (every amount and count here); more places could be rounded by the
    decimal multiplication.  With A = |factor × num| and B = |den| the result
    in units of 10^-scale is h = floor((2·A·10^scale + B) / (2·B)); the decimal
    quotient can only round up onto an integer, so one exact multiplication
    detects and undoes that case.
    """
    num, den = _col(num), _col(den)
    a = F.abs(num * F.lit(Decimal(factor)))
    b = F.abs(den)
    n = a * F.lit(Decimal(2 * 10 ** scale)) + b
    d = b * F.lit(Decimal(2))
    q = F.floor(n / d)
    h = F.when(q * d > n, q - F.lit(1)).otherwise(q)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -h).otherwise(h)
    value = (signed * F.lit(Decimal(1).scaleb(-scale))).cast(T.DecimalType(38, scale))
    return F.when(den.isNull() | (den == 0), F.lit(None).cast(T.DecimalType(38, scale))).otherwise(value)


def pct(num, den, scale: int = 2) -> Column:
    """100 × num / den, rounded exactly; NULL on a zero denominator."""
    return rounded_ratio(num, den, factor=100, scale=scale)


def mean(total, count, scale: int = 2) -> Column:
    """total / count, rounded exactly; NULL when count is 0."""
    return rounded_ratio(total, count, factor=1, scale=scale)
