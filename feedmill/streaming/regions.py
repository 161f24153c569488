"""Streaming export that updates each feed's flattened series as statistics documents arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedmill.operators.joins import lookup_join
from feedmill.plans.regions.documents import (
    RECENCY_COLUMNS,
    decode_latest,
    flatten_documents,
    get_invalid_documents,
    get_valid_documents,
)
from feedmill.plans.regions.export import EXPORT_SCHEMA
from feedmill.plans.regions.series import SERIES_COLUMNS
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.storage import Folder, materialize
from feedmill.streaming.replay import replay_tables
from feedmill.streaming.runner import StreamJob, append_once

_CURRENT_DOCUMENTS_SCHEMA = (
    "feed_id bigint, fetched_at timestamp_ntz, doc_id bigint, batch string"
)


def export_series(docs: DataFrame, work: Folder) -> StreamJob:
    """Maintain the rows of each feed's latest valid document, regardless of arrival order.

    A newer document's rows are appended to the `rows` table, and then the `current` table is updated to point to
    them. That single write replaces all of the feed's rows, even if the new document has none. Invalid documents
    are reported in the `invalid` table.
    """
    current_docs = KeyedTable(work / "current", _CURRENT_DOCUMENTS_SCHEMA, "feed_id")
    recency = f"struct({', '.join(RECENCY_COLUMNS)})"

    def write_batch(batch_df: DataFrame, label: str) -> None:
        latest = materialize(decode_latest(batch_df, "feed_id"))
        updates = (
            get_valid_documents(latest)
            .join(
                current_docs.read(keys=latest).selectExpr(
                    "feed_id", f"{recency} AS stored"
                ),
                "feed_id",
                "left",
            )
            .filter(f"stored IS NULL OR {recency} > stored")
        )
        append_once(
            work,
            label,
            rows=flatten_documents(updates, "feed_id", "doc_id"),
            invalid=get_invalid_documents(latest),
        )
        current_docs.put(updates.withColumn("batch", lit(label)), label)

    def read_current_series() -> DataFrame:
        series_df = (work / "rows").read_table(
            f"{EXPORT_SCHEMA}, doc_id bigint, batch string"
        )
        series_df = lookup_join(
            series_df, current_docs.read(), ["batch", "doc_id"], "left_semi"
        )
        return series_df.select("feed_id", "doc_id", *SERIES_COLUMNS)

    return StreamJob(docs, write_batch, read_current_series, work)


def stream_regional_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay documents as a stream and return each feed's latest series, with one row per region and date."""
    return replay_tables(spark, data_dir, ["region_docs"], export_series)
