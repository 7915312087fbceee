"""Exact money arithmetic.

Money arrives as doubles with at most two decimals. Summing doubles depends on
the order of addition, so sums run over DECIMAL values and are given back as
doubles at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
SUM_MONEY = "decimal(38,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """A money double as an exact two-decimal value (the double's shortest decimal text)."""
    return _c(col).cast(MONEY)


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """quantity x price, exact."""
    return (_c(quantity).cast("decimal(20,0)") * money(price)).cast(SUM_MONEY)


def exact_sum(amount: Column) -> Column:
    """Sum of exact amounts; null if all are null."""
    return F.sum(amount).cast(SUM_MONEY)


def as_double(amount: Column) -> Column:
    return amount.cast("double")


def int_div(a: Column, b: Column) -> Column:
    """floor(a / b) for integers a >= 0 and b > 0, exact (no decimal rounding)."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def round_cents_div(total: Column, count: Column) -> Column:
    """total / count rounded to cents, halves away from zero, in integer cents.

    `total` is an exact two-decimal amount. Returns a double; null when count
    is 0 or total is null.
    """
    cents = (total * 100).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    magnitude = int_div(F.abs(cents) * 2 + n, n * 2)
    signed = F.when(n > 0, F.when(cents < 0, -magnitude).otherwise(magnitude))
    return signed.cast("double") / F.lit(100.0)
