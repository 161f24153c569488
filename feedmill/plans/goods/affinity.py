"""Product affinity analysis: co-purchased goods and PageRank over purchase sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill.operators.cooccurrence import find_frequent_pairs
from feedmill.operators.pagerank import pagerank
from feedmill.operators.sequences import with_lag_columns
from feedmill.plans.orders.dataset import dedup_orders
from feedmill.sources.tables import read_table


def extract_purchases(order_lines: DataFrame) -> DataFrame:
    """Return the email, date and title from each order's first line, dropping rows with nulls."""
    return (
        dedup_orders(order_lines)
        .select("line_no", "email", "date", "good_title")
        .dropna()
    )


def find_co_purchases(order_lines: DataFrame) -> DataFrame:
    """Find title pairs that co-occur in at least two baskets. A basket is one buyer's titles for one day."""
    basket_items = extract_purchases(order_lines).selectExpr(
        "line_no AS row_id",
        "struct(email, date(date) AS day) AS basket",
        "good_title AS item",
    )
    return find_frequent_pairs(basket_items).toDF(
        "title_a", "title_b", "baskets", "lift"
    )


def compute_purchase_pagerank(order_lines: DataFrame) -> DataFrame:
    """Compute each title's PageRank on the graph of transitions between a buyer's consecutive orders."""
    transitions = with_lag_columns(
        extract_purchases(order_lines), "email", ["date", "line_no"], ["good_title"]
    )
    edges = transitions.groupBy(
        expr("nullif(good_title_back1, good_title) AS source"),
        expr("good_title AS target"),
    ).agg(expr("count(*) AS weight"))
    return pagerank(edges).toDF("good_title", "score")


def goods_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of goods ordered by the same buyer on the same day, with their support and lift."""
    return find_co_purchases(read_table(spark, data_dir, "order_feed"))


def goods_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each good's PageRank centrality in buyers' purchase sequences."""
    return compute_purchase_pagerank(read_table(spark, data_dir, "order_feed"))
