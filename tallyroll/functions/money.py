"""Exact decimal money.

Amounts are carried as decimal(30,18): wide enough for any line, with the 18 places that
bundle splits and share multiplication need.  Totals and balances are cents, decimal(18,2).
Spark rounds decimals half away from zero (Java's HALF_UP) both in ``round`` and in a
narrowing cast, which is the rounding every statement figure uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(30, 18)  # line amounts, nets and artist nets
CENTS = DecimalType(18, 2)  # fees, expenses, totals and balances
SHARE = DecimalType(5, 4)  # an artist's share of a release
PERCENT = DecimalType(7, 6)  # per-order fee percentage, as a fraction
WIDE_SUM = DecimalType(38, 18)  # unrounded sums of amounts


def round_half_up(col: Column, scale: int, to: DecimalType) -> Column:
    """Round a decimal half away from zero to ``scale`` places and give it type ``to``."""
    return F.round(col, scale).cast(to)


def as_cents(col: Column) -> Column:
    """Round half away from zero to cents."""
    return round_half_up(col, 2, CENTS)


def as_amount(col: Column) -> Column:
    """Fit a decimal to the 18-place amount type, rounding half away from zero."""
    return round_half_up(col, 18, AMOUNT)


def sum_or_zero(col: Column) -> Column:
    """Sum that is 0 rather than NULL when nothing was summed."""
    return F.coalesce(F.sum(col), F.lit(0))
