"""Per-customer order summaries and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill.operators.joins import lookup_join
from feedmill.plans.orders.batch import with_goods_totals
from feedmill.plans.orders.dataset import OrderInputs, dedup_orders, latest_payments
from feedmill.sources.tables import read_table


def orders_by_email(inputs: OrderInputs, counted: str = "true") -> DataFrame:
    """Return one row per order, representing `goods` dataset rows for each customer with the order's email.

    Aggregating these by email before joining customers avoids fan-out from shared emails or titles. Only the
    dataset rows whose `total_price` satisfies the predicate `counted` are included.
    """
    priced_orders = with_goods_totals(
        inputs.orders.filter("email IS NOT NULL"), inputs.goods, counted
    )
    return lookup_join(priced_orders, inputs.payments, ["uuid"])


def summarise_customers(inputs: OrderInputs) -> DataFrame:
    """Return each customer's order counts, spend, first and last order, and most ordered title (earliest on ties)."""
    per_title = (
        orders_by_email(inputs)
        .groupBy("email", "good_title")
        .agg(
            expr("sum(goods) AS orders"),
            expr("sum(goods) FILTER (WHERE success) AS paid_orders"),
            expr("sum(total_price) FILTER (WHERE success) AS spent"),
            expr("min(date) AS first_order"),
            expr("max(date) AS last_order"),
            expr("min(line_no) AS first_line_no"),
        )
    )
    sum_cols = ("orders", "paid_orders", "spent")
    per_email = per_title.groupBy("email").agg(
        *(expr(f"sum({name}) AS {name}") for name in sum_cols),
        expr("min(first_order) AS first_order"),
        expr("max(last_order) AS last_order"),
        expr("min_by(good_title, struct(-orders, first_line_no)) AS favourite_good"),
    )
    return lookup_join(inputs.customers, per_email, ["email"], "left").selectExpr(
        "id AS customer_id",
        *(f"coalesce({name}, 0) AS {name}" for name in sum_cols),
        "first_order",
        "last_order",
        "favourite_good",
    )


def cohort_retention(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the paying buyer count and retention rate by first-purchase month and months since then.

    Each buyer is aggregated to a set of months before the shuffle. The set stays small because it is bounded by
    the number of calendar months.
    """
    purchases = lookup_join(
        orders.filter("email IS NOT NULL AND date IS NOT NULL"),
        payments.filter("success"),
        ["uuid"],
    )
    return (
        purchases.groupBy("email")
        .agg(
            expr("collect_set(year(date(date)) * 12 + month(date(date)) - 1) AS months")
        )
        .selectExpr("array_min(months) AS cohort", "explode(months) AS month")
        .groupBy("cohort", "month")
        .count()
        .selectExpr(
            "make_date(int(cohort DIV 12), cohort % 12 + 1, 1) AS cohort_month",
            "month - cohort AS months_since",
            "count AS buyers",
            "count / max(count) OVER (PARTITION BY cohort) AS retention",
        )
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order counts, spend and favourite good."""
    return summarise_customers(OrderInputs.read(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyers in each monthly cohort who pay again in later months."""
    orders = dedup_orders(read_table(spark, data_dir, "order_feed"))
    return cohort_retention(
        orders, latest_payments(read_table(spark, data_dir, "payment_feed"))
    )
