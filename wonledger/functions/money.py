"""Formatting of whole-won amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def won_digits(amount: Column) -> Column:
    """Amount with comma thousands separators, e.g. 10000 -> '10,000'.

    ``format_number`` handles the sign and keeps 64-bit integers exact when
    the value is passed as a decimal.
    """
    return F.format_number(amount.cast("decimal(20,0)"), 0)
