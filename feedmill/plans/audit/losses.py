"""Reconciliation of the order lines silently dropped by the dataset's deduplication and inner joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill.operators.joins import lookup_join
from feedmill.plans.orders.batch import (
    aggregate_customers_by_email,
    aggregate_goods_by_title,
    with_match_counts,
)
from feedmill.plans.orders.dataset import (
    ORDER_FIELDS,
    OrderInputs,
    dedup_goods,
    read_feeds,
)
from feedmill.sources.tables import read_table
from feedmill.storage import scratch_folder

_COMPARED_FIELDS = [name for name in ORDER_FIELDS if name != "id"]


def trace_drop_reasons(
    lines: DataFrame, payments: DataFrame, customers: DataFrame, goods: DataFrame
) -> DataFrame:
    """Annotate each order line with its drop `reason`, or with null and its dataset row count in `matches`.

    The reason is the first that applies of `duplicate`, `no_payment`, `no_customer` and `no_good`.
    """
    id_counts = lines.groupBy("id").agg(
        expr("min(line_no) AS first_line_no"), expr("count(*) AS copies")
    )
    traced_df = lookup_join(
        lines, id_counts.filter("copies > 1"), ["id"], "left", nulls_match=True
    )
    traced_df = lookup_join(
        traced_df,
        payments.selectExpr("uuid", "true AS has_payment").distinct(),
        ["uuid"],
        "left",
    )
    return with_match_counts(
        traced_df, customers, dedup_goods(goods), "left"
    ).selectExpr(
        *lines.columns,
        """CASE WHEN line_no > first_line_no THEN 'duplicate'
                WHEN has_payment IS NULL THEN 'no_payment'
                WHEN customers IS NULL THEN 'no_customer'
                WHEN goods IS NULL THEN 'no_good' END AS reason""",
        "matches",
    )


def join_funnel(traced_df: DataFrame) -> DataFrame:
    """Count the traced lines remaining after each step, per arrival date."""
    return traced_df.groupBy(expr("date(seen_at) AS seen_day")).agg(
        expr("count(*) AS lines"),
        expr("count_if(reason IS NULL OR reason != 'duplicate') AS kept"),
        expr(
            "count_if(reason IS NULL OR reason IN ('no_customer', 'no_good')) AS with_payment"
        ),
        expr("count_if(reason IS NULL OR reason = 'no_good') AS with_customer"),
        expr("count_if(reason IS NULL) AS with_good"),
        expr("sum(if(reason IS NULL, matches, 0)) AS dataset_rows"),
    )


def find_duplicate_conflicts(lines: DataFrame) -> DataFrame:
    """Return the copy count, distinct version count and conflicting fields for each duplicated order id."""

    def conflict_label_sql(name: str) -> str:
        return f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"

    duplicate_ids = lines.groupBy("id").count().filter("count > 1")
    versions = (
        lookup_join(lines, duplicate_ids, ["id"], "left_semi")
        .groupBy(*ORDER_FIELDS)
        .agg(expr("count(*) AS copies"), expr("min(line_no) AS first_line_no"))
    )
    return versions.groupBy("id").agg(
        expr("sum(copies) AS copies"),
        expr("min(first_line_no) AS first_line_no"),
        expr("count(*) AS versions"),
        expr(
            f"concat_ws(',', {', '.join(map(conflict_label_sql, _COMPARED_FIELDS))}) AS differing"
        ),
    )


def find_non_unique_join_keys(inputs: OrderInputs) -> DataFrame:
    """Return non-unique emails and goods names, with their row count (`owners`) and how many `orders` fan out."""
    emails = aggregate_customers_by_email(inputs.customers).selectExpr(
        "'email' AS kind", "email AS join_key", "customers owners"
    )
    titles = aggregate_goods_by_title(inputs.goods).selectExpr(
        "'good' AS kind", "good_title AS join_key", "goods AS owners"
    )
    order_counts = (
        inputs.orders.selectExpr(
            "stack(2, 'email', email, 'good', good_title) AS (kind, join_key)"
        )
        .groupBy("kind", "join_key")
        .count()
    )
    return (
        emails.unionByName(titles)
        .filter("owners > 1")
        .join(order_counts, ["kind", "join_key"], "left")
        .selectExpr("kind", "join_key", "owners", "coalesce(count, 0) AS orders")
    )


def orders_dropped_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dropped order line and its drop reason to a rejects table, and return that table."""
    dropped_df = trace_drop_reasons(*read_feeds(spark, data_dir)).filter(
        "reason IS NOT NULL"
    )
    rejects_folder = scratch_folder(spark, "audit") / "rejects"
    return rejects_folder.publish_table(dropped_df.select("line_no", "id", "reason"))


def orders_join_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines remaining after each cleaning and join step, per arrival date."""
    return join_funnel(trace_drop_reasons(*read_feeds(spark, data_dir)))


def orders_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate orders and the fields in which keeping only the first line discards a conflicting value."""
    return find_duplicate_conflicts(read_table(spark, data_dir, "order_feed"))


def ambiguous_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emails and goods names that cause join fan-out, and how many orders each affects."""
    return find_non_unique_join_keys(OrderInputs.read(spark, data_dir))
