"""Resolve street spellings to canonical names so that a ranking counts each street once.

Case, whitespace, abbreviations and word order are normalized by rule. Misspellings are inferred from the
data and are only ever mapped to a known street in the same town.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    expr,
    regexp_replace,
    sort_array,
    translate,
)

from feedmill.functions.text import comma_field, normalize_text, tokenize_words
from feedmill.operators.joins import lookup_join
from feedmill.operators.ranking import rank_by_count
from feedmill.operators.spelling import find_misspellings
from feedmill.plans.portal.records import read_wifi_pages
from feedmill.plans.portal.streets import STREET_ABBREVIATIONS, extract_street_sites
from feedmill.storage import materialize

# Additional common abbreviations of street, avenue, lane, boulevard, highway, square and embankment.
EXTENDED_ABBREVIATIONS = {
    **STREET_ABBREVIATIONS,
    "ул": "улица",
    "просп.": "проспект",
    "пер": "переулок",
    "б-р": "бульвар",
    "ш.": "шоссе",
    "пл.": "площадь",
    "наб.": "набережная",
}


def resolve_streets(sites: DataFrame) -> DataFrame:
    """Return one row per raw `spelling` and canonical `street`, with the street's access point total and rank.

    `match` is `standard` for the street's most frequent spelling, `variant` for one that normalizes to the same
    name, and `misspelling` for an inferred match. A spelling that is a typo in one town and a real street in
    another gets a row for each. Spellings that contain no words are dropped.
    """
    spelling_counts = materialize(_aggregate_by_spelling(sites))
    misspellings = find_misspellings(
        spelling_counts.selectExpr("name", "town AS context", "sites AS uses")
    )
    spellings = materialize(
        lookup_join(
            spelling_counts, misspellings, {"name": "name", "town": "context"}, "left"
        )
        .groupBy(
            "spelling",
            expr("meant IS NOT NULL AS is_misspelt"),
            expr("nvl(meant, name) AS name"),
        )
        .agg(expr("sum(sites) AS sites"), expr("sum(points) AS points"))
    )
    streets = spellings.groupBy("name").agg(
        expr("min(struct(is_misspelt, -sites, spelling)).spelling AS standard"),
        expr("sum(points) AS street_points"),
    )
    return lookup_join(
        spellings, rank_by_count(streets, "street_points"), ["name"]
    ).selectExpr(
        "spelling",
        "trim(standard) AS street",
        "CASE WHEN is_misspelt THEN 'misspelling' WHEN spelling = standard THEN 'standard' ELSE 'variant' END match",
        "sites",
        "points",
        "street_points",
        "place",
    )


def _aggregate_by_spelling(sites: DataFrame) -> DataFrame:
    """Count sites and access points per town and spelling, and add the normalized `name`."""
    cleaned_spelling = regexp_replace(
        translate("spelling", "ёЁ", "еЕ"), r"\.(?=\p{L})", ". "
    )
    return (
        sites.groupBy(
            normalize_text(comma_field("location", 0)).alias("town"),
            expr("street AS spelling"),
        )
        .agg(expr("count(*) AS sites"), expr("sum(access_points) AS points"))
        .withColumn(
            "name",
            array_join(
                sort_array(tokenize_words(cleaned_spelling, EXTENDED_ABBREVIATIONS)),
                " ",
            ),
        )
        .filter("name != ''")
    )


def street_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each street spelling in the Wi-Fi datasets to its canonical street, with that street's total and rank."""
    return resolve_streets(extract_street_sites(read_wifi_pages(spark, data_dir)))
