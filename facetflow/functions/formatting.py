"""Report formats: comma thousands separators and half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(x: Column) -> Column:
    """Integer text with comma thousands separators: 1234567 -> '1,234,567'."""
    return F.format_number(x.cast("decimal(38,0)"), 0)


def two_decimals(x: Column) -> Column:
    """Rounded half-even to two decimals, with separators: 52.5 -> '52.50'.

    Rounding goes through an exact decimal of the double, so 0.125 gives '0.12'.
    """
    exact = x.cast("decimal(38,18)")
    return F.format_number(F.bround(exact, 2), 2)
