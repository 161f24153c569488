"""Accessors for time series stored as arrays of `{v: number}`, aligned by position with a list of dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_size, get, when


def value_at(series: Column | str, pos: Column) -> Column:
    """Return the value at zero-based index `pos`, or null if it is out of bounds or missing."""
    return get(series, pos)["v"]


def value_or_zero_at(series: Column | str, pos: Column, like: Column | str) -> Column:
    """Like `value_at`, but treat a null or empty series as zero-filled to the length of `like`."""
    zero = when(pos.between(0, array_size(like) - 1), 0)
    return when(array_size(series) > 0, value_at(series, pos)).otherwise(zero)
