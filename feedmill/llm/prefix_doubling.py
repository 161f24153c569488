"""DataFrame transformations for the two steps of suffix sorting by prefix doubling (Manber and Myers, 1993).

Each position `(doc_id, version, at)` has a `rank` that orders the suffixes by their first h symbols. Pairing that
rank with the one at most h symbols ahead and sorting the pairs gives the ranks for up to 2h symbols.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from feedmill.llm.frames import DOCUMENT_KEY

PAIR_COLUMNS = ["head", "tail"]
# Sentinel `tail` used when there is no position at the offset. It sorts before every rank.
END_RANK = -1


def pair_ranks(
    positions: DataFrame, offset: int, partition_by: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Rename `rank` to `head` and add `tail`, the rank `offset` positions ahead."""
    lookahead_window = (
        Window.partitionBy(*partition_by).orderBy("at").rangeBetween(offset, offset)
    )
    tail = coalesce(F.max("rank").over(lookahead_window), lit(END_RANK))
    return positions.withColumn("tail", tail).withColumnRenamed("rank", "head")


def rank_pairs(pairs: DataFrame, drop_unique: bool) -> DataFrame:
    """Return `(head, tail, rank)` for each distinct pair. Ranks follow the sort order but are not consecutive.

    Map-side aggregation combines equal pairs before the shuffle, so a very frequent pair does not cause skew.
    """
    pair_counts = pairs.groupBy(*PAIR_COLUMNS).count()
    distinct_pairs = (
        pair_counts.filter("count > 1") if drop_unique else pair_counts
    ).select(*PAIR_COLUMNS)
    return distinct_pairs.orderBy(*PAIR_COLUMNS).withColumn(
        "rank", monotonically_increasing_id()
    )


def rerank(pairs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Replace each position's pair with its `rank`, filtering out positions whose pair was dropped as unique.

    Both sides are shuffled only for this join, so adaptive query execution can split skewed partitions.
    """
    return pairs.join(ranks, PAIR_COLUMNS).drop(*PAIR_COLUMNS)
