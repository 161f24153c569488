"""Rank streets by their number of public Wi-Fi access points."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, desc, expr

from feedmill.functions.text import comma_field, tokenize_words
from feedmill.operators.ranking import rank_by_count, top_k
from feedmill.operators.reshape import repeat_rows
from feedmill.plans.portal.records import (
    WIFI_CATEGORY,
    WIFI_KEYWORD,
    filter_datasets,
    filter_pages_by_catalog,
    explode_records,
    explode_records_outer,
    read_catalog,
    read_wifi_pages,
)
from feedmill.session import cached, run_in_parallel
from feedmill.sources.landing import read_landed
from feedmill.sources.tables import table_path
from feedmill.storage import Folder, scratch_folder

# Abbreviations of street, avenue and lane.
STREET_ABBREVIATIONS = {"ул.": "улица", "пр-т": "проспект", "пер.": "переулок"}


class StreetReport(NamedTuple):
    """The street ranking, and the pages and records rejected as invalid."""

    ranking: DataFrame
    problems: DataFrame


def extract_streets(records: DataFrame) -> DataFrame:
    """Return valid records with a `street` column: the untrimmed second field of "town, street, house".

    Records without a street (parks have no location) or without access points are dropped.
    """
    with_street = records.withColumn("street", comma_field("location", 1))
    return with_street.filter("street IS NOT NULL AND access_points > 0")


def extract_street_sites(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract the valid records from `pages`, with `street`, `access_points` and any `extra_cols`."""
    return extract_streets(
        explode_records(pages, "location", "access_points", *extra_cols)
    )


def rank_streets(sites: DataFrame, k: int = 5, per: Sequence[str] = ()) -> DataFrame:
    """Return the top `k` streets by access points, breaking ties by first appearance in the portal."""
    totals = sites.groupBy(*per, "street").agg(
        expr("sum(access_points) AS points"),
        expr("min(struct(list_pos, dataset_id, page_id, pos)) AS first_seen"),
    )
    return top_k(totals, k, [desc("points"), "first_seen"], per).select(
        *per, "place", "street", "points"
    )


def report_top_streets(
    catalog_path: str,
    pages_path: str,
    folder: Folder,
    category: int = WIFI_CATEGORY,
    keyword: str = WIFI_KEYWORD,
    k: int = 5,
) -> StreetReport:
    """Rank the streets in the matching datasets, and write `ranking` and `problems` to `folder`.

    The catalog and pages can be raw JSON files from the portal or equivalent Parquet tables.
    """
    spark = folder.spark
    catalog = read_catalog(spark, catalog_path)
    pages = read_landed(spark, pages_path, "portal_pages")
    pages = filter_pages_by_catalog(catalog, pages, category, keyword)
    with cached(explode_records_outer(pages, "location", "access_points")) as records:
        problems = records.filter(
            "NOT readable OR NOT contains(location, ',')"
        ).selectExpr(
            "dataset_id",
            "page_id",
            "pos",
            "location",
            "if(pos IS NULL, 'unreadable_page', 'no_comma') problem",
        )
        published_tables = run_in_parallel(
            spark,
            partial(
                (folder / "ranking").publish_table,
                rank_streets(extract_streets(records), k),
            ),
            partial((folder / "problems").publish_table, problems),
        )
    return StreetReport(*published_tables)


def check_datasets(
    spark: SparkSession,
    catalog_path: str,
    pages_path: str,
    category: int = WIFI_CATEGORY,
    keyword: str = WIFI_KEYWORD,
) -> DataFrame:
    """Count the records the street ranking includes and excludes for each matching dataset, even one without pages.

    Each record gets the first applicable status of `no_location`, `no_comma`, `no_points` and `counted`. The
    input paths are the same as for `report_top_streets`.
    """
    catalog = read_catalog(spark, catalog_path)
    pages = filter_pages_by_catalog(
        catalog, read_landed(spark, pages_path, "portal_pages"), category, keyword
    )
    status_expr = """CASE WHEN location IS NULL THEN 'no_location' WHEN NOT contains(location, ',') THEN 'no_comma'
                   WHEN access_points > 0 THEN 'counted' ELSE 'no_points' END"""
    metrics = {
        "pages": "count_if(nvl(pos, 0) = 0)",
        "unreadable_pages": "count_if(NOT readable)",
        "records": "count(pos)",
        **{
            name: f"count_if(fate = '{name}')"
            for name in ("no_location", "no_comma", "no_points", "counted")
        },
        "points": "sum(access_points) FILTER (WHERE fate = 'counted')",
    }
    per_dataset = (
        explode_records_outer(pages, "location", "access_points")
        .selectExpr("*", f"if(pos IS NULL, NULL, {status_expr}) AS fate")
        .groupBy("dataset_id")
        .agg(*(expr(agg_expr).alias(name) for name, agg_expr in metrics.items()))
    )
    return (
        filter_datasets(catalog, category, keyword)
        .join(per_dataset, "dataset_id", "left")
        .selectExpr(
            "dataset_id",
            "list_pos AS catalog_pos",
            "caption",
            *(f"nvl({name}, 0) {name}" for name in metrics),
        )
    )


def rank_normalized_streets(sites: DataFrame) -> DataFrame:
    """Rank all streets after merging spellings that differ in case, whitespace or abbreviation."""
    streets = (
        sites.groupBy(expr("street AS spelling"))
        .agg(expr("sum(access_points) AS points"))
        .groupBy(
            array_join(tokenize_words("spelling", STREET_ABBREVIATIONS), " ").alias(
                "street"
            )
        )
        .agg(expr("sum(points) AS points"), expr("count(*) AS spellings"))
    )
    return rank_by_count(streets.filter("street != ''"), "points")


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five streets with the most public Wi-Fi access points."""
    paths = (table_path(data_dir, name) for name in ("portal_catalog", "portal_pages"))
    return report_top_streets(*paths, scratch_folder(spark, "streets")).ranking


def top_streets_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five streets with the most access points in each district."""
    return rank_streets(
        extract_street_sites(read_wifi_pages(spark, data_dir), "district"),
        per=["district"],
    )


def streets_normalized_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access point total and rank for each normalized street name."""
    return rank_normalized_streets(
        extract_street_sites(read_wifi_pages(spark, data_dir))
    )


def wifi_access_point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per access point, with its street."""
    sites = extract_street_sites(read_wifi_pages(spark, data_dir))
    return repeat_rows(sites, "access_points", "point_no").select(
        "page_id", "pos", "point_no", "street"
    )
