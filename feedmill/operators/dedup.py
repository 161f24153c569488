"""Deduplication by key with an explicit ordering, since `dropDuplicates` keeps an arbitrary row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from feedmill.operators.ranking import top_k


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, with all its columns. Null keys form one group.

    Each task keeps only its first row per key before the shuffle, so hot keys add no extra cost.
    """
    return top_k(df, 1, order_by, per=keys, place="_place").drop("_place")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key, with all its columns. Null keys form one group."""
    return keep_first(df, keys, [desc(column) for column in order_by])
