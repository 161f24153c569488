"""Cluster nearby Wi-Fi sites into zones of continuous coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill.operators.joins import lookup_join
from feedmill.operators.proximity import with_cluster
from feedmill.plans.portal.records import explode_records, read_wifi_pages
from feedmill.storage import materialize


def assign_coverage_zones(
    pages: DataFrame, max_distance_metres: int = 100
) -> DataFrame:
    """Assign each site to a zone, identified by its first site, and add the zone's site and access point counts."""
    records = explode_records(
        pages.select("page_id", "body"), "x", "y", "access_points"
    )
    sites = materialize(
        records.filter("x IS NOT NULL AND y IS NOT NULL AND access_points > 0")
    )
    sites = with_cluster(sites, "x", "y", max_distance_metres)
    zones = sites.groupBy("component").agg(
        expr("min(struct(page_id AS zone_page_id, pos AS zone_pos)) AS first_site"),
        expr("count(*) AS zone_sites"),
        expr("sum(access_points) AS zone_points"),
    )
    return lookup_join(sites, zones, ["component"]).select(
        "page_id", "pos", "first_site.*", "zone_sites", "zone_points"
    )


def wifi_coverage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster Wi-Fi sites into zones by transitively linking sites at most 100 metres apart."""
    return assign_coverage_zones(read_wifi_pages(spark, data_dir))
