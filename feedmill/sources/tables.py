"""Schemas and readers for the tables in a data folder, each stored as `<name>.parquet`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# Default run timestamp for queries over a data folder.
DEFAULT_RUN_AT = datetime(2020, 6, 7, 9)

SERIES_SCHEMA = "array<struct<v: bigint>>"
REGION_INFO_SCHEMA = "struct<name: string, population: bigint>"

SCHEMAS = {
    "order_feed": (
        "line_no bigint, seen_at timestamp_ntz, id bigint, uuid string, good_title string, "
        "date timestamp_ntz, amount int, username string, email string"
    ),
    "payment_feed": "entry_no bigint, seen_at timestamp_ntz, uuid string, success boolean",
    "shop_customers": "id bigint, name string, birth_date date, email string, phone string",
    "shop_goods": "row_no bigint, id bigint, name string, price double",
    "order_target": (
        "uuid string, name string, age int, good_title string, date timestamp_ntz, "
        "payment_status boolean, total_price double, amount int, last_modified_at timestamp_ntz"
    ),
    "order_files": "file_id bigint, run_at timestamp_ntz, body string",
    "payment_docs": "doc_id bigint, run_at timestamp_ntz, body string",
    "region_docs": "doc_id bigint, feed_id bigint, fetched_at timestamp_ntz, body string",
    "region_reports": (
        f"report_id bigint, fetch_id bigint, fetched_at timestamp_ntz, region_id bigint, info {REGION_INFO_SCHEMA}, "
        f"dates array<string>, cases {SERIES_SCHEMA}, cured {SERIES_SCHEMA}, deaths {SERIES_SCHEMA}"
    ),
    "portal_catalog": "dataset_id bigint, list_pos int, category_code bigint, caption string",
    "portal_pages": "page_id bigint, dataset_id bigint, body string",
    "service_orders": (
        "order_id bigint, service_name string, ordered_at timestamp_ntz, received_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of `table_name` in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data folder. It may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
