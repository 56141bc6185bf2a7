"""Column expressions shared by the operators."""

from tallyroll.functions.money import (
    AMOUNT,
    CENTS,
    PERCENT,
    SHARE,
    WIDE_SUM,
    as_amount,
    as_cents,
    round_half_up,
    sum_or_zero,
)
from tallyroll.functions.text import clean_artist_name, null_literal, sku_key, title_case
from tallyroll.functions.dates import parse_date

__all__ = [
    "AMOUNT",
    "CENTS",
    "PERCENT",
    "SHARE",
    "WIDE_SUM",
    "as_amount",
    "as_cents",
    "round_half_up",
    "sum_or_zero",
    "clean_artist_name",
    "null_literal",
    "sku_key",
    "title_case",
    "parse_date",
]
