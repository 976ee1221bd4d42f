"""Exact money and rate arithmetic.

Averages and rates are rounded half up from their exact value.  Spark's own
``avg`` of a decimal rounds to six places first and a later cast rounds again,
which can move a value such as 0.0049996 up a cent; these helpers divide
integers instead, so the only rounding is made from the exact quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(14,4)"
# Prices that can be summed exactly; those below 10**9 may have more places than a large double can.
PRICE = "decimal(26,8)"
_SMALL_PRICE = "decimal(27,18)"
_WORK = "decimal(38,6)"


def revenue(quantity: Column, unit_price: Column) -> Column:
    """quantity times unit_price, half up to cents; NULL for NaN or NULL inputs."""
    return (quantity * unit_price).try_cast(MONEY)


def price_total(price: Column, quantity: Column | None = None) -> Column:
    """Aggregate: the sum of ``price`` (times the int ``quantity``), cut off after six places.

    Single prices are not rounded, and cutting the sum instead of rounding it leaves every
    half-up rounding to cents that follows, of the sum or of its mean, as from the exact
    value.  ``price`` holds no NaN; a price that does not fit ``PRICE`` is left out.  Amounts
    from 10**9 are summed with eight places.  NULL without any amount.
    """
    times, amount = F.lit(1).cast("decimal(1,0)"), price
    if quantity is not None:
        times, amount = quantity.cast("decimal(10,0)"), price * quantity
    small = F.abs(amount) < 1e9
    fine = F.sum(F.when(small, times * price.try_cast(_SMALL_PRICE)))
    large = F.sum(F.when(~small, times * price.try_cast(PRICE))).cast("decimal(36,8)")
    below, above = (
        F.coalesce(part.cast("decimal(30,8)") + large, part.cast("decimal(30,8)"), large)
        for part in (F.floor(fine, F.lit(8)), F.ceil(fine, F.lit(8)))
    )
    # The small amounts may have another sign than the whole sum, which is what is cut towards zero.
    return _cut(F.when(below < 0, above).otherwise(below), 6).cast(_WORK)


def _cut(value: Column, places: int) -> Column:
    """A decimal without its digits after ``places``."""
    size = F.floor(F.abs(value), F.lit(places))
    return F.when(value < 0, -size).otherwise(size)


def half_up_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator rounded half up to ``scale`` places.

    The numerator may be an integer or a decimal, the denominator a positive
    integer.  NULL when either is NULL or the denominator is 0.  Halves round
    away from zero.  Computed as floor((2|n| + d) / 2d) with an exact integer
    floor, so there is no intermediate rounding.
    """
    num = (numerator.cast(_WORK) * F.lit(10**scale)).cast(_WORK)
    den = denominator.cast("decimal(20,0)")
    a = (F.abs(num) * F.lit(2) + den).cast(_WORK)
    b = den * F.lit(2)
    magnitude = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den != 0, signed / F.lit(10**scale))


def half_up_mean(total: Column, count: Column, scale: int, out_type: str) -> Column:
    """Mean ``total / count`` rounded half up to ``scale`` places as ``out_type``; NULL if it does not fit."""
    return half_up_ratio(total, count, scale).try_cast(out_type)


def safe_rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator half up to four places; 0 when the divisor is not positive."""
    return (
        F.when(denominator > 0, half_up_ratio(numerator, denominator, 4))
        .otherwise(F.lit(0))
        .cast(RATE)
    )
