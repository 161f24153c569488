"""Top-k selection, ranking and row numbering without sorting an entire table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from feedmill.operators.joins import lookup_join
from feedmill.storage import materialize


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    per: Sequence[str] = (),
    place: str = "place",
) -> DataFrame:
    """Return the first `k` rows by `order_by`, overall or per group, with a 1-based row number in column `place`.

    Each task emits only its local top `k` rows per group. For grouped queries, Spark applies this for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    if per:
        return df.withColumn(place, row_number).filter(f"{place} <= {k:d}")
    return df.orderBy(*order_by).limit(k).withColumn(place, row_number)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The `order_by` ordering must have no ties.

    Rows are range-partitioned, sorted and materialized with their position within each partition. Positions are
    then offset by the sizes of preceding partitions, using a one-row-per-partition table that is safe to broadcast.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _partition",
            "monotonically_increasing_id() AS _stamp",
        )
    )
    partition_offsets = (
        sorted_df.groupBy("_partition")
        .agg(expr("count(*) AS size"), expr("max(_stamp) AS last_stamp"))
        .selectExpr(
            "_partition", "sum(size) OVER (ORDER BY _partition) - last_stamp AS _shift"
        )
    )
    return sorted_df.join(broadcast(partition_offsets), "_partition").select(
        expr("_stamp + _shift").alias(output_col), *df.columns
    )


def rank_by_count(
    df: DataFrame, count_col: str, output_col: str = "place"
) -> DataFrame:
    """Rank rows by descending `count_col`. As with SQL `RANK`, ties share a rank and leave gaps.

    Only the distinct counts are sorted. Counts that sum to n have at most sqrt(2n) distinct
    values, which is about a million for a total of a trillion.
    """
    ranks = (
        df.groupBy(count_col)
        .agg(expr("count(*) AS _tied"))
        .selectExpr(
            count_col,
            f"sum(_tied) OVER (ORDER BY {count_col} DESC) - _tied + 1 AS {output_col}",
        )
    )
    return lookup_join(df, ranks, [count_col])
