"""Approximate aggregations that shuffle fixed-size sketches instead of raw values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

# Distinct-count sketches keep 2^14 entries, for a standard error below 1%.
SKETCH_BITS = 14

_TASKS_PER_MERGE = 1000
_QUANTILE_POINTS = 500
_QUANTILE_ACCURACY = 10_000


def to_sketch_input(column: str) -> Column:
    """Hash non-null values for a sketch. Sketches would otherwise skip empty strings, which must be counted."""
    return expr(f"if({column} IS NULL, NULL, xxhash64({column}))")


def group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group rows by batches of 1,000 input partitions, so that no single task merges every partition's sketch."""
    return df.selectExpr(
        "*", f"spark_partition_id() DIV {_TASKS_PER_MERGE} AS _group"
    ).groupBy("_group")


def estimate_overlap(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return one row of theta sketch distinct-count estimates: `left_keys`, `right_keys` and `shared_keys`."""
    sides = ("left_keys", "right_keys")
    keys = left.select(to_sketch_input(left_key).alias("left_keys")).unionByName(
        right.select(to_sketch_input(right_key).alias("right_keys")),
        allowMissingColumns=True,
    )
    return (
        group_for_partial_merge(keys)
        .agg(*(theta_sketch_agg(side, SKETCH_BITS).alias(side) for side in sides))
        .agg(*(theta_union_agg(side, SKETCH_BITS).alias(side) for side in sides))
        .select(
            *(theta_sketch_estimate(side).alias(side) for side in sides),
            theta_sketch_estimate(theta_intersection(*sides)).alias("shared_keys"),
        )
    )


def weighted_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's total weight and named approximate quantiles. Weights must be positive integers.

    Each quantile is an observed value with a rank error within 0.2% of the total weight. Spark's sketch does not
    support weights, so one sketch is built per bit of the weights. Each is sampled at evenly spaced percentiles,
    and the samples are then ranked together.
    """
    set_bits = f"filter(sequence(0, length(bin({weight_col})) - 1), digit -> getbit({weight_col}, digit) = 1)"
    percentiles = f"array({', '.join(f'{(n + 0.5) / _QUANTILE_POINTS}D' for n in range(_QUANTILE_POINTS))})"
    window = Window.partitionBy(*group_cols)
    return (
        df.selectExpr(*group_cols, value_col, f"explode({set_bits}) AS digit")
        .groupBy(*group_cols, "digit")
        .agg(
            expr("count(*) AS count"),
            expr(
                f"percentile_approx({value_col}, {percentiles}, {_QUANTILE_ACCURACY}) points"
            ),
        )
        .selectExpr(
            *group_cols, "shiftleft(count, digit) AS mass", "explode(points) AS point"
        )
        .withColumn(
            "reached",
            F.sum("mass").over(window.orderBy("point")) / F.sum("mass").over(window),
        )
        .groupBy(*group_cols)
        .agg(
            expr(f"sum(mass) DIV {_QUANTILE_POINTS}").alias(weight_col),
            *(
                F.min(when(col("reached") >= q, col("point"))).alias(name)
                for name, q in quantiles.items()
            ),
        )
    )
