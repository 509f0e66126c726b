"""Exact money and ratio arithmetic.

Money is summed as decimals, so sums are exact; rounding a decimal in Spark is
half away from zero. Ratios are divided as decimals whose precision is kept low
enough that Spark keeps 14 fractional digits, so rounding the quotient to a few
places is exact for any realistic denominator. Results are returned as doubles
only at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(20, 2)


def money(col: Column | str, digits: int = 2) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, digits).cast("double")


def exact_ratio(num: Column, den: Column, digits: int, factor: int = 1) -> Column:
    """round(num * factor / den, digits) as a double, exact; null when den is 0 or null."""
    n = num.cast(_WIDE) * F.lit(factor).cast(T.DecimalType(len(str(abs(factor))) + 1, 0))
    d = den.cast(_WIDE)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(F.round(n / d, digits).cast("double"))


def exact_mean(values: Column, digits: int = 2) -> Column:
    """Aggregate: mean of the non-null values, rounded exactly; null when there are none."""
    return exact_ratio(F.sum(values), F.count(values), digits)


def pct(num: Column, den: Column, digits: int = 2) -> Column:
    """Percentage num / den * 100, rounded exactly; null when den is 0."""
    return exact_ratio(num, den, digits, factor=100)


def clamp_at_zero(col: str, data_type: T.DataType) -> Column:
    """Raise negative values to zero; nulls stay null."""
    c = F.col(col)
    return F.when(c < 0, F.lit(0).cast(data_type)).otherwise(c).alias(col)
