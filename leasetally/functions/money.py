"""Exact money and quantity arithmetic.

Prices arrive as doubles. They are turned into decimals through their shortest decimal text
(Spark's double-to-decimal cast), then rounded half-even, so ``1.015`` rounds to ``1.02``
as written rather than as its binary approximation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_PRICE = "decimal(18,4)"
CENTS = "decimal(18,2)"
_WIDE = "decimal(38,10)"


def unit_price(c: Column) -> Column:
    """Half-even rounding to 4 places, as ``decimal(18,4)``."""
    return F.bround(c.cast(_WIDE), 4).cast(UNIT_PRICE)


def cents(c: Column) -> Column:
    """Half-even rounding to 4, then to 2 places, as ``decimal(18,2)``.

    The first step mirrors the detail being stored at four places before it is reported.
    """
    return F.bround(F.bround(c.cast(_WIDE), 4), 2).cast(CENTS)


def round_cents(c: Column) -> Column:
    """Half-even rounding of an exact decimal to 2 places, as ``decimal(18,2)``."""
    return F.bround(c, 2).cast(CENTS)


def whole(c: Column) -> Column:
    """A count stored as a double, as ``bigint`` (half-even to a whole number)."""
    return F.bround(c.cast(_WIDE), 0).cast("bigint")


def money_product(quantity: Column, price: Column) -> Column:
    """``quantity × price`` as ``decimal(18,4)``; exact for four-place prices."""
    return (quantity.cast("decimal(20,0)") * price).cast(UNIT_PRICE)


def zero_if_null(c: Column, dtype: str) -> Column:
    return F.coalesce(c, F.lit(0).cast(dtype))
