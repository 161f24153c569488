"""Streaming versions of the first stages of the orders job: file ingestion and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill.plans.orders.dataset import ORDER_FIELDS
from feedmill.plans.orders.ingest import ORDER_LAYOUT
from feedmill.session import cached
from feedmill.sources.csv_files import (
    get_valid_records,
    parse_csv_files,
    get_rejected_records,
)
from feedmill.storage import Folder
from feedmill.streaming.replay import replay_tables
from feedmill.streaming.runner import StreamJob, append_once


def ingest_files(files_df: DataFrame, work: Folder) -> StreamJob:
    """Ingest order files exactly once, appending valid records to `records` and the rest to `rejects`."""

    def select_valid_orders(records_df: DataFrame) -> DataFrame:
        return get_valid_records(records_df).select(
            "file_id", "record_no", "run_at", *ORDER_FIELDS
        )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            append_once(
                work,
                batch_label,
                records=select_valid_orders(batch_df),
                rejects=get_rejected_records(batch_df, ORDER_LAYOUT),
            )

    def read_ingested_records() -> DataFrame:
        return (
            (work / "records")
            .read_table(select_valid_orders(parsed_df).schema)
            .drop("batch")
        )

    parsed_df = parse_csv_files(files_df, ORDER_LAYOUT)
    return StreamJob(parsed_df, write_batch, read_ingested_records, work)


def deduplicate_order_lines(lines: DataFrame, work: Folder) -> StreamJob:
    """Keep each order's first line by `line_no`, even if it arrives after a duplicate, and count its `copies`."""
    fields_sql = ", ".join(name for name in ORDER_FIELDS if name != "id")
    first_lines_df = lines.groupBy("id").agg(
        expr(f"min_by(struct({fields_sql}, line_no), line_no) AS line"),
        expr("count(*) AS copies"),
    )
    return StreamJob.mirror(first_lines_df.select("id", "line.*", "copies"), "id", work)


def stream_order_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order files as a stream and return all valid records."""
    return replay_tables(spark, data_dir, ["order_files"], ingest_files)


def stream_orders_first_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order feed and deduplicate it, returning the first line of each order."""
    return replay_tables(spark, data_dir, ["order_feed"], deduplicate_order_lines)
