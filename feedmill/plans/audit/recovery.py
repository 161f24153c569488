"""Normalized and fuzzy matching for orders that the exact join to customers or goods leaves unmatched."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill.functions.text import normalize_text
from feedmill.operators.joins import lookup_join
from feedmill.operators.similarity import edit_distance_join
from feedmill.plans.orders.dataset import dedup_goods, dedup_orders
from feedmill.session import run_in_parallel
from feedmill.sources.tables import read_table
from feedmill.storage import materialize


def match_by_normalized_email(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders whose email matches a customer only when case and surrounding spaces are ignored."""
    normalized_email = normalize_text("email").alias("plain_email")
    candidates = (
        customers.groupBy(normalized_email)
        .agg(expr("min(id) AS customer_id"), expr("count(*) AS candidates"))
        .filter("plain_email != ''")
    )
    unmatched_df = lookup_join(
        orders.filter("email IS NOT NULL"),
        customers.select("email").distinct(),
        ["email"],
        "left_anti",
    )
    return lookup_join(
        unmatched_df.select("line_no", "email", normalized_email),
        candidates,
        ["plain_email"],
    ).drop("plain_email")


def suggest_goods(
    lines: DataFrame, goods: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each unmatched title with its `lines` count and the nearest goods name within `max_distance` edits.

    Case and surrounding spaces are ignored, and ties go to the name that sorts first. The search is exact, so
    no name within that distance is missed.
    """
    unmatched_df = (
        lines.filter("good_title IS NOT NULL")
        .groupBy("good_title")
        .agg(expr("count(*) AS lines"))
        .join(
            goods.selectExpr("name AS good_title").distinct(), "good_title", "left_anti"
        )
        .withColumn("text", normalize_text("good_title"))
    )
    names = (
        goods.filter("name IS NOT NULL")
        .groupBy(normalize_text("name").alias("name"))
        .agg(expr("min(name) AS good_name"))
    )
    unmatched_df, names = run_in_parallel(
        lines.sparkSession,
        partial(materialize, unmatched_df),
        partial(materialize, names),
    )

    texts = (
        unmatched_df.select("text").distinct().join(names, expr("text = name"), "left")
    )
    normalized_matches = texts.filter("name IS NOT NULL").selectExpr(
        "text", "good_name", "0 AS distance"
    )
    candidates = edit_distance_join(
        texts.filter("name IS NULL").select("text"), names.select("name"), max_distance
    )
    fuzzy_matches = (
        lookup_join(candidates, names, ["name"])
        .groupBy("text")
        .agg(expr("min(struct(distance, good_name)) AS nearest"))
        .select("text", "nearest.*")
    )
    suggestions = lookup_join(
        unmatched_df, normalized_matches.unionByName(fuzzy_matches), ["text"], "left"
    )
    return suggestions.select("good_title", "lines", "good_name", "distance")


def orders_recover_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers for orders that fail the email join only because of case or surrounding spaces."""
    orders = dedup_orders(read_table(spark, data_dir, "order_feed"))
    return match_by_normalized_email(
        orders, read_table(spark, data_dir, "shop_customers")
    )


def goods_title_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest matching good for each misspelt order title."""
    goods = dedup_goods(read_table(spark, data_dir, "shop_goods"))
    return suggest_goods(read_table(spark, data_dir, "order_feed"), goods)
