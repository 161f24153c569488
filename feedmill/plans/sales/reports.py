"""Monthly sales reports on the orders dataset, including duplicates from join fan-out.

An order whose email matches c customers and whose title matches g goods yields c x g rows in the dataset. The
reports only aggregate those rows, so they use the counts as weights instead of materializing the fan-out.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, desc, expr, when

from feedmill.functions.dates import age_in_years
from feedmill.operators.joins import lookup_join
from feedmill.operators.ranking import top_k
from feedmill.operators.sketches import weighted_quantiles
from feedmill.plans.orders.batch import (
    aggregate_customers_by_email,
    count_goods_by_price,
    with_goods_totals,
)
from feedmill.plans.orders.dataset import OrderInputs, order_total
from feedmill.sources.tables import DEFAULT_RUN_AT

_ORDER_MONTH = "trunc(date(date), 'month') AS order_month"


def build_revenue_cube(inputs: OrderInputs, run_at: datetime) -> DataFrame:
    """Aggregate paid orders, units and revenue by month and ten-year age band, with subtotals labelled `all`.

    The cube runs on pre-aggregated totals to avoid replicating every order for each grouping set.
    """
    age = age_in_years("birth_date", run_at)
    customer_counts = inputs.customers.groupBy(
        "email", when(age >= 0, age - age % 10).alias("decade")
    ).count()
    per_email = (
        with_goods_totals(
            lookup_join(inputs.orders, inputs.payments.filter("success"), ["uuid"]),
            inputs.goods,
        )
        .groupBy("email", expr(_ORDER_MONTH))
        .agg(
            expr("sum(goods) orders"),
            expr("sum(goods * amount) units"),
            expr("sum(total_price) revenue"),
        )
    )
    base_totals = (
        lookup_join(per_email, customer_counts, ["email"])
        .groupBy("order_month", "decade")
        .agg(
            *(
                expr(f"sum({name} * count) AS {name}")
                for name in ("orders", "units", "revenue")
            )
        )
        .selectExpr(
            "coalesce(substring_index(string(order_month), '-', 2), 'unknown') AS order_month",
            "coalesce(concat(decade, '-', decade + 9), 'unknown') AS age_band",
            "orders",
            "units",
            "revenue",
        )
    )
    return (
        base_totals.cube("order_month", "age_band")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("orders", "units", "revenue")
            )
        )
        .fillna("all", ["order_month", "age_band"])
    )


def rank_best_sellers(inputs: OrderInputs, k: int = 10) -> DataFrame:
    """Return each month's top `k` titles by paid units, with their revenue and share of the month's units."""
    monthly_sales = (
        with_goods_totals(
            _aggregate_monthly_demand(inputs).filter("payment_status AND amount > 0"),
            inputs.goods,
        )
        .groupBy("order_month", "good_title")
        .agg(
            expr("sum(weight * goods * amount) AS units"),
            expr("nvl(sum(weight * total_price), 0) AS revenue"),
        )
    )
    # The monthly total (null title) always ranks first, so the top k + 1 rows hold it and the top k titles.
    with_totals = monthly_sales.groupingSets(
        [["order_month", "good_title"], ["order_month"]], "order_month", "good_title"
    )
    ranked = top_k(
        with_totals.agg(expr("sum(units) AS units"), expr("sum(revenue) AS revenue")),
        k + 1,
        [desc("units"), asc_nulls_first("good_title")],
        per=["order_month"],
    )
    return ranked.selectExpr(
        "order_month",
        "place - 1 AS place",
        "good_title",
        "units",
        "revenue",
        "units / max(units) OVER (PARTITION BY order_month) AS unit_share",
    ).filter("place > 0")


def compute_order_value_quantiles(inputs: OrderInputs) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value by month and payment status using sketches."""
    group_cols = ["order_month", "payment_status"]
    order_values = lookup_join(
        _aggregate_monthly_demand(inputs),
        count_goods_by_price(inputs.goods),
        ["good_title"],
    ).select(*group_cols, order_total(), expr("weight * goods AS orders"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return weighted_quantiles(
        order_values.filter("total_price IS NOT NULL"),
        group_cols,
        "total_price",
        "orders",
        quantiles,
    )


def _aggregate_monthly_demand(inputs: OrderInputs) -> DataFrame:
    """Count order-customer pairs as `weight`, grouped by month, payment status, title and amount."""
    orders_with_payments = lookup_join(
        inputs.orders.filter("date IS NOT NULL"), inputs.payments, ["uuid"]
    )
    return (
        lookup_join(
            orders_with_payments,
            aggregate_customers_by_email(inputs.customers),
            ["email"],
        )
        .groupBy(
            expr(_ORDER_MONTH),
            expr("success AS payment_status"),
            "good_title",
            "amount",
        )
        .agg(expr("sum(customers) AS weight"))
    )


def revenue_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid orders and revenue by month and customer age band, with all subtotals."""
    return build_revenue_cube(OrderInputs.read(spark, data_dir), DEFAULT_RUN_AT)


def top_goods_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling goods for each month."""
    return rank_best_sellers(OrderInputs.read(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of order value by month and payment status."""
    return compute_order_value_quantiles(OrderInputs.read(spark, data_dir))
