"""Distinct buyer counts, estimated with HyperLogLog sketches to avoid shuffling emails."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg, hll_sketch_estimate

from feedmill.operators.sketches import SKETCH_BITS, to_sketch_input
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.sources.tables import read_table
from feedmill.storage import Folder, scratch_folder


def estimate_buyers_per_good(lines: DataFrame) -> DataFrame:
    """Return the exact number of `lines` and the estimated number of distinct `buyers` per title."""
    buyers = hll_sketch_estimate(hll_sketch_agg(to_sketch_input("email"), SKETCH_BITS))
    lines_with_title = lines.filter("good_title IS NOT NULL")
    return lines_with_title.groupBy("good_title").agg(
        expr("count(*) AS lines"), buyers.alias("buyers")
    )


def store_daily_buyer_sketches(lines: DataFrame, folder: Folder) -> DataFrame:
    """Upsert one sketch of about 16 kB for each day in `lines`, and return the sketches of all stored days.

    An existing day's sketch is overwritten, so pass all the lines of the days to refresh.
    """
    table = KeyedTable(folder, "order_day date, buyers binary", "order_day")
    table.put(
        lines.filter("email IS NOT NULL AND date IS NOT NULL")
        .groupBy(expr("date(date) AS order_day"))
        .agg(hll_sketch_agg(to_sketch_input("email"), SKETCH_BITS).alias("buyers"))
    )
    return table.read()


def estimate_rolling_buyers(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate `buyers_<n>d`, the distinct buyers over the n calendar days ending on each stored day."""
    estimates = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(buyers) FILTER (WHERE days_ago < {n:d})) AS buyers_{n}d"
        )
        for n in window_days
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_days) - 1:d})) AS days_ago"
        )
        .groupBy(expr("order_day + days_ago AS order_day"))
        .agg(expr("min(days_ago) = 0 AS has_orders"), *estimates)
        .filter("has_orders")
        .drop("has_orders")
    )


def approx_buyers_per_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers of each good."""
    return estimate_buyers_per_good(read_table(spark, data_dir, "order_feed"))


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day and over trailing 7-day and 30-day windows."""
    lines = read_table(spark, data_dir, "order_feed")
    return estimate_rolling_buyers(
        store_daily_buyer_sketches(lines, scratch_folder(spark, "daily-buyers"))
    )
