"""Numeric expressions with the rounding and summing rules the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as an exact decimal so totals do not depend on the order of a shuffle.
MONEY = "decimal(38,12)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round the binary double to ``digits`` places, halves to even (0.575 gives 0.57)."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def money_sum(c: str | Column) -> Column:
    """Exact, order-independent sum of a double amount column, returned as double."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def money_sum_decimal(c: str | Column) -> Column:
    """Exact sum kept as decimal, for sums that are summed again later."""
    return F.sum(_col(c).cast(MONEY))


def trunc_long(c: str | Column) -> Column:
    """Truncate toward zero to a whole number."""
    return _col(c).cast("long")
