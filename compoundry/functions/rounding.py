"""Exact rounding of means and ratios, and fixed-decimal labels.

Reports round means half away from zero. Rounding a floating-point mean can land
on the wrong side of a tie (a mean of 2.0125 may be stored as 2.01249999...),
so these helpers keep sums as exact decimals and round the ratio with integer
arithmetic on Spark decimals. A group that holds a number too large for that
(``LARGEST`` or more) gets its floating-point mean: such a number has no digits
where a tie could be.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 12
LARGEST = 1e12


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c: str | Column) -> Column:
    """A double as an exact decimal (from its shortest decimal text); null if it is too large."""
    return F.when(F.abs(_col(c)) < F.lit(LARGEST), _col(c).cast(f"decimal(25,{SCALE})"))


def decimal_sum(c: str | Column) -> Column:
    """Aggregate: exact sum of a double column; null if a value is too large for it."""
    return F.when(F.count(_col(c)) == F.count(as_decimal(c)), F.sum(as_decimal(c)))


def round_ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """round(num / den, digits), half away from zero, computed exactly; a double.

    ``num`` is an exact decimal (or an integer) and ``den`` a positive whole count.
    Null when either is null or ``den`` is 0.
    """
    x = num.cast(f"decimal(38,{SCALE})")
    d = den.cast("decimal(20,0)")
    shift = F.lit(10**digits).cast("decimal(5,0)")
    rest = F.abs(x) % d  # exact decimal remainder
    whole = ((F.abs(x) - rest) / d).cast("decimal(28,0)")  # an exact multiple
    last = (rest * shift) % d
    part = ((rest * shift - last) / d).cast("decimal(5,0)")
    up = F.when(last * F.lit(2) >= d, F.lit(1)).otherwise(F.lit(0))
    mag = (whole * shift + part + up).cast("double") / F.lit(float(10**digits))
    signed = F.when(x < 0, -mag).otherwise(mag)
    return F.when(d.isNull() | (d == 0) | x.isNull(), F.lit(None).cast("double")).otherwise(signed + F.lit(0.0))


def rounded_mean(c: str | Column, digits: int) -> Column:
    """Aggregate: mean of the non-null values, rounded half away from zero to ``digits``."""
    return F.coalesce(round_ratio_half_up(decimal_sum(c), F.count(_col(c)), digits), F.round(F.avg(_col(c)), digits))


def round_half_even(c: str | Column, digits: int) -> Column:
    """x * 10^digits rounded to the nearest whole number, ties to even, divided by 10^digits."""
    k = float(10**digits)
    return F.bround(_col(c) * F.lit(k), 0) / F.lit(k) + F.lit(0.0)


def fixed_two_decimals(c: str | Column) -> Column:
    """Text with exactly two decimals, nearest to the exact binary value, ties to even.

    ``format_number`` formats with java.text.DecimalFormat, which rounds the exact
    binary value half to even; its grouping separators are removed.
    """
    return F.regexp_replace(F.format_number(_col(c), 2), ",", "")
