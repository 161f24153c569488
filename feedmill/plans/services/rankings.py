"""Service rankings by request count. Unless noted, names match exactly and null names count as one service."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, asc_nulls_last, broadcast, desc, expr, lit

from feedmill.functions.text import tokenize_words
from feedmill.operators.joins import lookup_join
from feedmill.operators.ranking import rank_by_count, top_k
from feedmill.operators.sketches import group_for_partial_merge
from feedmill.operators.spelling import find_misspellings
from feedmill.sources.tables import read_table
from feedmill.storage import materialize

# A frequent-items sketch of this size has a count error below 0.03% of all rows.
_MAX_TRACKED_NAMES = 10_000


def rank_services(counts: DataFrame, k: int = 10, per: Sequence[str] = ()) -> DataFrame:
    """Return the top `k` rows by `orders`, breaking ties by ascending `service_name` with nulls last."""
    ranked = top_k(counts, k, [desc("orders"), asc_nulls_last("service_name")], per)
    return ranked.select(*per, "place", "service_name", "orders")


def get_top_services(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` services by request count."""
    return rank_services(
        requests.groupBy("service_name").agg(expr("count(*) AS orders")), k
    )


def rank_services_by_month(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top `k` services with their previous month's rank, even if outside the top `k`.

    To avoid ranking whole months, the previous rank is computed by counting the services ranked at least as high.
    """
    monthly_counts = (
        requests.filter("ordered_at IS NOT NULL")
        .groupBy(
            expr("trunc(date(ordered_at), 'month') AS order_month"), "service_name"
        )
        .agg(expr("count(*) AS orders"))
    )
    top_ranked = rank_services(monthly_counts, k, per=["order_month"])

    def lag_counts(prefix: str) -> DataFrame:
        return monthly_counts.selectExpr(
            "add_months(order_month, 1) AS order_month",
            f"service_name {prefix}_name",
            f"orders {prefix}_orders",
        )

    # `top_ranked` has at most k rows per calendar month, so it is safe to broadcast.
    previous_counts = (
        lag_counts("own")
        .join(broadcast(top_ranked), "order_month")
        .filter("own_name <=> service_name")
    )
    previous_ranks = (
        lag_counts("rival")
        .join(broadcast(previous_counts), "order_month")
        .filter(
            """rival_orders > own_orders
               OR rival_orders = own_orders AND (own_name IS NULL OR rival_name <= own_name)"""
        )
        .groupBy("order_month", "place")
        .agg(expr("int(count(*)) AS previous_place"))
    )
    return top_ranked.join(previous_ranks, ["order_month", "place"], "left")


def find_frequent_services(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find non-null services with approximately `min_share` of requests or more, using fixed-size sketches.

    Counts may be slightly overestimated but never underestimated, so no service above the threshold is missed.
    """
    k = ceil(2 / min_share)
    max_tracked = max(k, _MAX_TRACKED_NAMES)
    # Merge the sketches as a single group, because an ungrouped merge fails on an empty partition.
    return (
        group_for_partial_merge(requests.filter("service_name IS NOT NULL"))
        .agg(
            expr(f"approx_top_k_accumulate(service_name, {max_tracked}) AS sketch"),
            expr("count(*) AS total"),
        )
        .groupBy(expr("total > 0"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            expr("sum(total) AS total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {k})) AS (service_name, orders)",
            "total",
        )
        .filter(expr("orders / total") >= min_share)
        .drop("total")
    )


def rank_resolved_services(requests: DataFrame) -> DataFrame:
    """Rank all named services after merging case, whitespace and spelling variants of their names.

    The most frequent spelling is the canonical name, and `stray_orders` counts requests under other variants.
    """
    spellings = materialize(
        requests.groupBy("service_name")
        .agg(expr("count(*) AS uses"))
        .withColumns(
            {
                "name": array_join(tokenize_words("service_name"), " "),
                "context": lit(""),
            }
        )
        .filter("name != ''")
    )
    services = materialize(
        lookup_join(
            spellings, find_misspellings(spellings), ["name", "context"], "left"
        )
        .groupBy(expr("coalesce(meant, name) AS name"))
        .agg(
            expr("min_by(service_name, struct(-uses, service_name)) AS service_name"),
            expr("sum(uses) AS orders"),
            expr("sum(uses) - max(uses) AS stray_orders"),
            expr("count(*) AS spellings"),
        )
    )
    return rank_by_count(services.drop("name"), "orders")


def top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-ordered city services."""
    return get_top_services(read_table(spark, data_dir, "service_orders"))


def top_services_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten most-ordered services with their previous month's rank."""
    return rank_services_by_month(read_table(spark, data_dir, "service_orders"))


def services_resolved_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's request count and rank, including requests under variant or misspelt names."""
    return rank_resolved_services(read_table(spark, data_dir, "service_orders"))


def approx_top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for the services with at least 0.5% of all requests."""
    return find_frequent_services(read_table(spark, data_dir, "service_orders"))
