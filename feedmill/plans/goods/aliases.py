"""Resolve renamed and relisted goods to their canonical (earliest) listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedmill.operators.components import shared_value_edges, with_component
from feedmill.operators.joins import lookup_join
from feedmill.sources.tables import read_table


def resolve_aliases(goods: DataFrame) -> DataFrame:
    """Link rows by id or name and map each to its connected component's first listing and id and name counts."""
    edges = shared_value_edges(goods, "row_no", [col("id"), col("name")])
    listings = with_component(goods, "row_no", edges)
    alias_groups = listings.groupBy("component").agg(
        expr("min(row_no) AS first_row_no"),
        expr("min_by(name, row_no) AS canonical_name"),
        expr("count(DISTINCT id) AS id_count"),
        expr("count(DISTINCT name) AS name_count"),
    )
    return lookup_join(
        listings.select("row_no", "component"), alias_groups, ["component"]
    ).drop("component")


def goods_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical listing for every goods row."""
    return resolve_aliases(read_table(spark, data_dir, "shop_goods"))
