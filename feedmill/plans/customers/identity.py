"""Identity resolution: linking accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, nullif

from feedmill.functions.text import extract_digits, normalize_text
from feedmill.operators.components import shared_value_edges, with_component
from feedmill.operators.joins import lookup_join
from feedmill.sources.tables import read_table


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return each account's group id (the lowest account id in its connected component) and group size.

    Accounts are linked by email, ignoring case and surrounding spaces, or by the digits of a phone number.
    """
    match_keys = [
        nullif(key, lit(""))
        for key in (normalize_text("email"), extract_digits("phone"))
    ]
    accounts = with_component(
        customers.select("id"), "id", shared_value_edges(customers, "id", match_keys)
    )
    groups = accounts.groupBy("component").agg(
        expr("min(id) AS group_id"), expr("count(*) AS group_size")
    )
    return lookup_join(accounts, groups, ["component"]).selectExpr(
        "id AS customer_id", "group_id", "group_size"
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts that are transitively linked by shared emails and phone numbers."""
    return resolve_identities(read_table(spark, data_dir, "shop_customers"))
