"""Build the orders dataset from orders, payments, customers and goods.

Inputs are deduplicated before joining, so a resent line never replaces an original line that has no match.
Join keys must match exactly, and null keys never match.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedmill.functions.dates import age_in_years
from feedmill.functions.money import total_price
from feedmill.operators.dedup import keep_first
from feedmill.operators.joins import lookup_join
from feedmill.sources.tables import DEFAULT_RUN_AT, read_table

ORDER_FIELDS = ("id", "uuid", "good_title", "date", "amount", "username", "email")
DATASET_COLUMNS = (
    "uuid",
    "name",
    "age",
    "good_title",
    "date",
    "payment_status",
    "total_price",
    "amount",
)


def dedup_orders(order_lines: DataFrame) -> DataFrame:
    """Deduplicate orders on `id`, keeping the first line by `line_no`."""
    return keep_first(order_lines, ["id"], ["line_no"])


def latest_payments(payment_entries: DataFrame) -> DataFrame:
    """Return `(uuid, success)` from each uuid's latest entry by `entry_no`. Also supports streaming input."""
    return (
        payment_entries.filter("uuid IS NOT NULL")
        .groupBy("uuid")
        .agg(expr("max_by(success, entry_no) AS success"))
    )


def dedup_goods(goods: DataFrame) -> DataFrame:
    """Deduplicate goods on `id`, keeping the first row by `row_no`. The goods table has no primary key."""
    return keep_first(goods, ["id"], ["row_no"])


class OrderInputs(NamedTuple):
    """The four deduplicated inputs of the orders dataset."""

    orders: DataFrame
    payments: DataFrame
    customers: DataFrame
    goods: DataFrame

    @classmethod
    def from_feeds(
        cls,
        order_lines: DataFrame,
        payment_entries: DataFrame,
        customers: DataFrame,
        goods: DataFrame,
    ) -> OrderInputs:
        """Deduplicate the raw feeds. Customers have a primary key and pass through unchanged."""
        return cls(
            dedup_orders(order_lines),
            latest_payments(payment_entries),
            customers,
            dedup_goods(goods),
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> OrderInputs:
        return cls.from_feeds(*read_feeds(spark, data_dir))

    def joined(self) -> DataFrame:
        """Join the inputs into one wide row per matching order, payment, customer and good.

        Unmatched orders are dropped, and a shared email or goods name fans an order out to multiple rows.
        Conflicting column names get the suffix `_payment`, `_customer` or `_good`.
        """
        wide_df = lookup_join(self.orders, self.payments, ["uuid"], suffix="_payment")
        wide_df = lookup_join(wide_df, self.customers, ["email"], suffix="_customer")
        return lookup_join(wide_df, self.goods, {"good_title": "name"}, suffix="_good")


def read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw order lines, payment entries, customers and goods from `data_dir`."""
    table_names = ("order_feed", "payment_feed", "shop_customers", "shop_goods")
    return [read_table(spark, data_dir, name) for name in table_names]


def order_total() -> Column:
    """Return the `total_price` column, computed from the order's `amount` and the good's `price`."""
    return total_price(col("price"), col("amount")).alias("total_price")


def select_dataset_columns(
    wide_df: DataFrame, run_at: datetime | Column, *extra_cols: str
) -> DataFrame:
    """Project joined rows to the dataset columns followed by `extra_cols`, computing age as of `run_at`."""
    derived_cols = {
        "age": age_in_years("birth_date", run_at),
        "total_price": order_total(),
    }
    alias_exprs = {
        "name": "username AS name",
        "payment_status": "success AS payment_status",
    }
    return wide_df.withColumns(derived_cols).selectExpr(
        *(alias_exprs.get(name, name) for name in DATASET_COLUMNS), *extra_cols
    )


def build_dataset(
    order_lines: DataFrame,
    payment_entries: DataFrame,
    customers: DataFrame,
    goods: DataFrame,
    run_at: datetime,
) -> DataFrame:
    """Build the orders dataset from the four raw inputs. Orders with a failed payment are included."""
    return select_dataset_columns(
        OrderInputs.from_feeds(order_lines, payment_entries, customers, goods).joined(),
        run_at,
    )


def orders_dataset(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Return orders that match a payment entry, a customer and a good, with the buyer's age and total price."""
    return build_dataset(*read_feeds(spark, data_dir), run_at)


def orders_wide_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined rows with all source fields, for tracing a dataset row back to its inputs."""
    wide_df = OrderInputs.read(spark, data_dir).joined()
    return wide_df.selectExpr(
        *ORDER_FIELDS,
        "success",
        "id_customer",
        "name",
        "birth_date",
        "phone",
        "id_good",
        "price",
    )
