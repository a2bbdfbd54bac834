"""Exact money and ratio arithmetic.

Prices are doubles holding at most two decimals. Summing or averaging the
doubles directly makes results depend on the order rows arrive in, and rounding
a double mean "half-up" goes wrong on values such as 0.0625. Here every amount
becomes a whole number of cents (a 64-bit integer) first; sums, means and rates
are integer arithmetic, and the conversion back to double happens last, as one
correctly rounded division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: Column | str) -> Column:
    """The value with NaN turned into NULL (NaN sorts above every number in Spark)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_cents(c: Column | str) -> Column:
    """Whole cents of a money amount, half-up beyond two decimals; NULL for NULL or NaN."""
    return (clean_double(c).cast("decimal(20,2)") * 100).cast("long")


def cents_to_double(cents: Column | str) -> Column:
    """A cent amount as the double nearest to it in currency units."""
    return _col(cents).cast("double") / F.lit(100.0)


def int_div(a: Column | str, b: Column | str) -> Column:
    """Integer division of two long columns (SQL ``a div b``), truncating toward zero."""
    return F.call_function("div", _col(a).cast("long"), _col(b).cast("long"))


def half_up_ratio(num: Column | str, den: Column | str, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as a double.

    ``num`` and ``den`` are integers (counts or cents). The rounding is exact:
    ``sign(num) * (2 |num| 10^scale + den) div (2 den)`` counts units of
    ``10^-scale``; NULL when ``den`` is NULL or not positive.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    units = int_div(F.abs(num) * (2 * 10**scale) + den, den * 2)
    signed = F.when(num < 0, -units).otherwise(units)
    return F.when(den > 0, signed.cast("double") / F.lit(float(10**scale)))


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` of two integers as the nearest double, unrounded; NULL when ``den`` is 0."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def mean_money(cents_sum: Column | str, n: Column | str) -> Column:
    """Mean of ``n`` amounts summing to ``cents_sum`` cents, half-up to the cent, as a double."""
    cents = _col(cents_sum).cast("long")
    n = _col(n).cast("long")
    units = int_div(F.abs(cents) * 2 + n, n * 2)
    signed = F.when(cents < 0, -units).otherwise(units)
    return F.when(n > 0, cents_to_double(signed))


def exact_mean_money(cents_sum: Column | str, n: Column | str) -> Column:
    """Unrounded mean of ``n`` amounts summing to ``cents_sum`` cents, as the nearest double."""
    cents = _col(cents_sum).cast("long")
    n = _col(n).cast("long")
    return F.when(n > 0, cents.cast("double") / (n * 100).cast("double"))
