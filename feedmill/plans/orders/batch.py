"""Build order batches and validate them against the target table's primary key.

An order that matches c customers by email and g goods by title fans out to c x g dataset rows. Key validation
only needs that count, so customers and goods are pre-aggregated to one row per join key. This avoids the
fan-out, no matter how many accounts share an email.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lower

from feedmill.functions.dates import timestamp_ntz_lit
from feedmill.functions.text import is_uuid
from feedmill.operators.joins import lookup_join
from feedmill.operators.quality import key_problem
from feedmill.plans.orders.dataset import (
    OrderInputs,
    select_dataset_columns,
    order_total,
)


def aggregate_customers_by_email(customers: DataFrame) -> DataFrame:
    """Return `(email, customers, birth_date)`. The birth date is only meaningful if the email has one customer."""
    return (
        customers.filter("email IS NOT NULL")
        .groupBy("email")
        .agg(expr("count(*) AS customers"), expr("max(birth_date) AS birth_date"))
    )


def aggregate_goods_by_title(goods: DataFrame) -> DataFrame:
    """Return `(good_title, goods, price)`, using the highest price when several goods share a name."""
    return (
        goods.filter("name IS NOT NULL")
        .groupBy(expr("name AS good_title"))
        .agg(expr("count(*) AS goods"), expr("max(price) AS price"))
    )


def with_match_counts(
    orders: DataFrame, customers: DataFrame, goods: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join aggregated customers and goods to each order and add `matches`, its count of customer-good pairs."""
    joined = lookup_join(
        orders, aggregate_customers_by_email(customers), ["email"], how
    )
    joined = lookup_join(joined, aggregate_goods_by_title(goods), ["good_title"], how)
    return joined.selectExpr("*", "customers * goods AS matches")


def match_orders(inputs: OrderInputs, *extra_join_keys: str) -> DataFrame:
    """Return one row per order in the dataset, with its dataset row count in `matches`.

    Orders are joined to payments on `uuid` and any `extra_join_keys`.
    """
    return with_match_counts(
        lookup_join(inputs.orders, inputs.payments, ["uuid", *extra_join_keys]),
        inputs.customers,
        inputs.goods,
    )


def count_goods_by_price(goods: DataFrame) -> DataFrame:
    """Count goods by name and price, returning `(good_title, price, goods)`."""
    return goods.groupBy(expr("name AS good_title"), "price").agg(
        expr("count(*) AS goods")
    )


def with_goods_totals(
    orders: DataFrame, goods: DataFrame, condition: str = "true"
) -> DataFrame:
    """Return one row per order with a known title, with its matching `goods` count and their summed `total_price`.

    Totals are rounded per good, so they are computed once per title, amount and price. Goods whose total
    does not satisfy `condition` are excluded.
    """
    totals = (
        lookup_join(
            orders.select("good_title", "amount").distinct(),
            count_goods_by_price(goods),
            ["good_title"],
        )
        .withColumn("total_price", order_total())
        .filter(condition)
        .groupBy("good_title", "amount")
        .agg(
            expr("sum(goods) AS goods"), expr("sum(goods * total_price) AS total_price")
        )
    )
    return lookup_join(orders, totals, ["good_title", "amount"], nulls_match=True)


def to_target_rows(
    matched_orders: DataFrame, run_at: datetime | Column, *extra_cols: str
) -> DataFrame:
    """Project matched orders to the target schema as inserted at `run_at`, followed by `extra_cols` and `matches`."""
    timestamped = matched_orders.withColumns(
        {"uuid": lower("uuid"), "last_modified_at": timestamp_ntz_lit(run_at)}
    )
    return select_dataset_columns(
        timestamped, col("last_modified_at"), "last_modified_at", *extra_cols, "matches"
    )


def build_loadable_rows(
    matched_orders: DataFrame, run_at: datetime | Column, *extra_cols: str
) -> DataFrame:
    """Build target rows from the orders whose lowercased uuid is well-formed and unique."""
    target_rows = to_target_rows(matched_orders, run_at, *extra_cols)
    value_cols = [
        name for name in target_rows.columns if name not in ("uuid", "matches")
    ]
    return (
        target_rows.groupBy("uuid")
        .agg(
            expr("sum(matches) AS matches"),
            *(expr(f"first({name}) AS {name}") for name in value_cols),
        )
        .filter(key_problem(is_uuid("uuid"), col("matches")).isNull())
        .drop("matches")
    )


def build_loadable_batch(inputs: OrderInputs, run_at: datetime) -> DataFrame:
    """Build the batch to upsert at `run_at`, excluding rows with a malformed or duplicate uuid."""
    return build_loadable_rows(match_orders(inputs), run_at)


def orders_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uuids that violate the target's primary key. An empty result means the dataset can be loaded.

    A `row_count` greater than `orders` indicates join fan-out from a shared email or goods name.
    """
    return (
        match_orders(OrderInputs.read(spark, data_dir))
        .groupBy(expr("lower(uuid) AS uuid"))
        .agg(expr("sum(matches) AS row_count"), expr("count(*) AS orders"))
        .withColumn("problem", key_problem(is_uuid("uuid"), col("row_count")))
        .filter("problem IS NOT NULL")
        .select("uuid", "problem", "row_count", "orders")
    )
