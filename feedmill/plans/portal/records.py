"""Read the portal catalog and parse page records. Each page is a JSON array of `{"Cells": {...}}`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, posexplode, raise_error

from feedmill.functions.text import contains_ignoring_case
from feedmill.operators.reshape import repartition_small_input
from feedmill.sources.json_documents import parse_json_body
from feedmill.sources.landing import is_parquet_table
from feedmill.sources.tables import SCHEMAS, read_table

# Category code and caption keyword that identify the public Wi-Fi datasets.
WIFI_CATEGORY = 121
WIFI_KEYWORD = "wi-fi"

# Source schema of the catalog, and a mapping from output column to source cell name and type.
CATALOG_SCHEMA = "array<struct<Id: bigint, CategoryId: bigint, Caption: string>>"
CELL_FIELDS = {
    "district": ("District", "string"),
    "location": ("Location", "string"),
    "park_name": ("ParkName", "string"),
    "library_name": ("LibraryName", "string"),
    "access_points": ("NumberOfAccessPoints", "int"),
    "capacity": ("Capacity", "int"),
    "x": ("X", "int"),
    "y": ("Y", "int"),
}

_MAX_IDS_IN_FILTER = 10_000


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the dataset catalog from a portal JSON file or a Parquet table. Malformed JSON raises an error."""
    if is_parquet_table(path):
        return spark.read.schema(SCHEMAS["portal_catalog"]).parquet(path)
    datasets = coalesce("document", raise_error(f"{path} is not a JSON array"))
    return (
        parse_json_body(
            spark.read.text(path, wholetext=True).toDF("body"), CATALOG_SCHEMA
        )
        .select(posexplode(datasets).alias("list_pos", "entry"))
        .selectExpr(
            "entry.Id dataset_id",
            "list_pos",
            "entry.CategoryId category_code",
            "entry.Caption caption",
        )
    )


def filter_datasets(catalog: DataFrame, category: int, keyword: str) -> DataFrame:
    """Return the datasets in `category` whose caption contains `keyword`, ignoring case."""
    return catalog.filter(
        (col("category_code") == category) & contains_ignoring_case("caption", keyword)
    )


def filter_pages_by_catalog(
    catalog: DataFrame,
    pages: DataFrame,
    category: int = WIFI_CATEGORY,
    keyword: str = WIFI_KEYWORD,
) -> DataFrame:
    """Return the pages of datasets matching `category` and `keyword`, adding each dataset's `list_pos`.

    Other pages are never parsed. The matching ids are also pushed down to the scan, which prunes the
    partitions or Parquet row groups of other datasets.
    """
    datasets = filter_datasets(catalog, category, keyword)
    ids = [
        row.dataset_id
        for row in datasets.select("dataset_id").take(_MAX_IDS_IN_FILTER + 1)
    ]
    if len(ids) <= _MAX_IDS_IN_FILTER:
        pages = pages.filter(f"dataset_id IN ({', '.join(map(str, ids)) or 'NULL'})")
    return pages.join(datasets.select("dataset_id", "list_pos"), "dataset_id")


def read_wifi_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_pages_by_catalog(
        read_table(spark, data_dir, "portal_catalog"),
        read_table(spark, data_dir, "portal_pages"),
    )


def explode_records(pages: DataFrame, *columns: str) -> DataFrame:
    """Return one row per record with its page position `pos` and `columns` from `CELL_FIELDS` (null if missing)."""
    return (
        explode_records_outer(pages, *columns)
        .filter("pos IS NOT NULL")
        .drop("readable")
    )


def explode_records_outer(pages: DataFrame, *columns: str) -> DataFrame:
    """Like `explode_records`, but emit one row with a null `pos` for a page that is empty or not `readable`."""
    passthrough_cols = [name for name in pages.columns if name != "body"]
    fields = ", ".join("{}: {}".format(*CELL_FIELDS[name]) for name in columns)
    return (
        parse_json_body(
            repartition_small_input(pages, "page_id"),
            f"array<struct<Cells: struct<{fields}>>>",
        )
        .selectExpr(
            *passthrough_cols,
            "document IS NOT NULL AS readable",
            "posexplode_outer(document) AS (pos, record)",
        )
        .selectExpr(
            *passthrough_cols,
            "readable",
            "pos",
            *(f"record.Cells.{CELL_FIELDS[name][0]} AS {name}" for name in columns),
        )
    )


def profile_fields(pages: DataFrame) -> DataFrame:
    """Count the records in which each `Cells` field is populated, null or missing, per dataset."""
    counts = (
        parse_json_body(
            repartition_small_input(pages, "page_id"),
            "array<struct<Cells: map<string, string>>>",
        )
        .selectExpr("dataset_id", "explode(document) AS record")
        .selectExpr(
            "dataset_id", "posexplode_outer(record.Cells) AS (pos, field, value)"
        )
        .groupBy(
            "dataset_id",
            "field",
            expr("value IS NULL AS is_null"),
            expr("nvl(pos, 0) = 0 AS is_first"),
        )
        .count()
    )
    # Every record, even one without cells, has exactly one `is_first` row, so one parse yields both counts.
    record_counts = counts.groupBy("dataset_id").agg(
        expr("sum(if(is_first, count, 0)) AS records")
    )
    field_counts = counts.groupBy("dataset_id", "field").agg(
        expr("sum(if(is_null, 0, count)) AS with_value"),
        expr("sum(if(is_null AND field IS NOT NULL, count, 0)) AS with_null"),
    )
    return (
        field_counts.filter("with_value + with_null > 0")
        .join(record_counts, "dataset_id")
        .selectExpr(
            "dataset_id",
            "field",
            "with_value",
            "with_null",
            "records - with_value - with_null AS absent",
        )
    )


def portal_records_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the records of all datasets, whose schemas differ, into one table with each dataset's caption."""
    columns = (
        "district",
        "location",
        "park_name",
        "library_name",
        "access_points",
        "capacity",
    )
    captions = read_table(spark, data_dir, "portal_catalog").select(
        "dataset_id", "caption"
    )
    pages = read_table(spark, data_dir, "portal_pages").join(
        captions, "dataset_id", "left"
    )
    return explode_records(pages, *columns).select(
        "page_id", "pos", "dataset_id", "caption", *columns
    )


def portal_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's fields and how often they are null or missing."""
    return profile_fields(read_table(spark, data_dir, "portal_pages"))
