"""Exact decimal arithmetic for money.

Staff counts are ceilings of money divided by a spend per head. A ceiling of a
floating point or rounded quotient can land one person off (850 * 1.1 / 85 is
11 exactly but 11.000000000000002 in doubles), so quotients here are taken with
integer division and a remainder test on exact decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_lit(value) -> Column:
    """A decimal literal with exactly the digits of ``value``."""
    return F.lit(Decimal(str(value)))


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def ceil_div(num, den) -> Column:
    """Exact ceiling of ``num / den`` as bigint, for a decimal or integral
    ``num`` and a positive integral ``den``; null when either is null."""
    num, den = _col(num), _col(den)
    quotient = F.call_function("div", num, den)
    remainder = num % den
    return (quotient + F.when(remainder > 0, F.lit(1)).otherwise(F.lit(0))).cast("bigint")
