"""Data profiling for the feeds and the published table: column profiles, join key overlap and an audit sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill.operators.profiling import profile_columns
from feedmill.operators.reshape import union_by_name
from feedmill.operators.sampling import stratified_sample
from feedmill.operators.sketches import estimate_overlap
from feedmill.plans.orders.dataset import ORDER_FIELDS, read_feeds
from feedmill.sources.tables import read_table


def order_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, skew and maximum string length of each field in the raw order feed."""
    return profile_columns(read_table(spark, data_dir, "order_feed"), ORDER_FIELDS)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the join key overlap between orders and each joined table. Cheap enough to run before a load."""
    lines, payments, customers, goods = read_feeds(spark, data_dir)
    overlaps = {
        "payments": estimate_overlap(lines, "uuid", payments, "uuid"),
        "customers": estimate_overlap(lines, "email", customers, "email"),
        "goods": estimate_overlap(lines, "good_title", goods, "name"),
    }
    combined_df = union_by_name(
        *(
            overlap.selectExpr(f"'{table}' AS link", "*")
            for table, overlap in overlaps.items()
        )
    )
    return combined_df.toDF("link", "order_keys", "other_keys", "shared_keys")


def orders_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of published orders for manual audit, stratified by month and payment status."""
    published_df = read_table(spark, data_dir, "order_target").select(
        "uuid", "date", "payment_status", "total_price"
    )
    strata = [expr("trunc(date(date), 'month') AS month"), "payment_status"]
    return stratified_sample(published_df, strata, "uuid", one_in, seed)
