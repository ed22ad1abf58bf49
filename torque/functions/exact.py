"""Exact money and ratio arithmetic.

Rounded averages computed on doubles are not reproducible across engines or
partitionings. Money is therefore summed as decimals, and every rounded ratio
is computed from integers with a half-away-from-zero rule, so the result is
the correctly rounded value of the exact quotient whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
WIDE = "decimal(38,10)"


def to_money(c: Column) -> Column:
    """A double that already holds a two-place value, as an exact decimal."""
    return c.try_cast(MONEY)


def to_exact(c: Column) -> Column:
    """A double as the decimal it was written as (shortest representation)."""
    return c.try_cast(WIDE)


def round_half_away(c: Column, places: int) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(c, places).cast("double")


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of a non-negative integral decimal by a positive one."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def _rounded_quotient(n: Column, d: Column, places: int) -> Column:
    """n / d for integral decimals, rounded half away from zero, as double;
    NULL when d is 0 or NULL."""
    ad = F.abs(d)
    q = _int_div(F.abs(n) * F.lit(2 * 10**places) + ad, ad * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**places)))


def round_ratio(num: Column, den: Column, places: int, num_places: int = 0) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, as double.

    ``num`` is an exact value with at most ``num_places`` decimals (a decimal
    or an integer); ``den`` is an integer count. NULL when ``den`` is 0 or
    NULL, or ``num`` is NULL. The quotient is never rounded twice, so the
    result is exact for any group size.
    """
    n = (num.cast("decimal(38,10)") * F.lit(10**num_places)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)") * F.lit(10**num_places)
    return _rounded_quotient(n, d, places)


def round_decimal_ratio(num: Column, den: Column, places: int, scale: int = 10) -> Column:
    """num / den for two exact decimals with at most ``scale`` places each,
    rounded half away from zero; NULL when ``den`` is 0."""
    n = (num.cast("decimal(38,10)") * F.lit(10**scale)).cast("decimal(38,0)")
    d = (den.cast("decimal(38,10)") * F.lit(10**scale)).cast("decimal(38,0)")
    return _rounded_quotient(n, d, places)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole, rounded half away from zero; NULL when whole is 0."""
    return round_ratio(part.cast("decimal(38,0)") * F.lit(100), whole, places)
