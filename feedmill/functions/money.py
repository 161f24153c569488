"""Arithmetic on monetary amounts stored as doubles.

Amounts are scaled to cents first and then rounded half to even. Spark's `round` and `bround` use a double's
decimal representation instead, and would round 1.015 to 1.02 where the published tables contain 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import rint


def to_cents(value: Column) -> Column:
    """Convert the value to whole cents, returned as a double."""
    return rint(value * 100)


def total_price(price: Column, quantity: Column) -> Column:
    """Return price times quantity, rounded to cents."""
    return to_cents(price * quantity) / 100
