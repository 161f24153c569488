"""Streaming monitors for the order and payment feeds: feed gaps, unpaid orders and payment status changes."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from feedmill.functions.dates import timestamp_ntz_lit
from feedmill.operators.reshape import union_by_name
from feedmill.operators.sequences import BLOCK_ROWS, with_blocks
from feedmill.session import cached
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.sources.tables import DEFAULT_RUN_AT
from feedmill.storage import Folder
from feedmill.streaming.replay import replay_tables
from feedmill.streaming.runner import StreamJob

# Runs are scheduled every four hours, starting at 01:00.
RUN_INTERVAL = "4 hours"
FIRST_RUN_OFFSET = "1 hour"

_FLIP_STATE_SCHEMA = (
    "uuid string, first_entry_no bigint, first_success boolean, "
    "entries bigint, flips bigint, reversals bigint, success boolean"
)


def monitor_feed_gaps(lines: DataFrame, entries: DataFrame, work: Folder) -> StreamJob:
    """Count each feed's rows per run and set `alert` if either has none. Late rows clear the alert."""
    # A row seen exactly at a run's timestamp belongs to that run, but Spark's windows are end-exclusive.
    event_time_expr = "seen_at - INTERVAL 1 MICROSECOND AS moment"
    events_df = union_by_name(
        lines.selectExpr(event_time_expr, "true is_order"),
        entries.selectExpr(event_time_expr, "false is_order"),
    )
    run_counts_df = (
        events_df.groupBy(F.window("moment", RUN_INTERVAL, startTime=FIRST_RUN_OFFSET))
        .agg(
            expr("count_if(is_order) AS order_lines"),
            expr("count_if(NOT is_order) AS payment_entries"),
        )
        .selectExpr(
            "window.end AS run_at",
            "order_lines",
            "payment_entries",
            "CASE WHEN order_lines = 0 THEN 'no_orders' WHEN payment_entries = 0 THEN 'no_payments' END alert",
        )
    )
    return StreamJob.mirror(run_counts_df, "run_at", work)


def monitor_unpaid_orders(
    lines: DataFrame, entries: DataFrame, now: datetime, work: Folder, hours: int = 72
) -> StreamJob:
    """Maintain an `alerts` table of orders with no successful payment within `hours` of being first seen.

    Both feeds are aggregated into two timestamps per uuid, so no rows are buffered for a join and arrival order
    does not matter. An alert invalidated by a later batch is upserted with `is_open` false. The result contains
    the open alerts whose deadline has passed as of `now`.
    """
    events_df = union_by_name(
        lines.selectExpr("uuid", "seen_at AS ordered_at"),
        entries.filter("success").selectExpr("uuid", "seen_at AS paid_at"),
    )
    orders_df = (
        events_df.filter("uuid IS NOT NULL")
        .groupBy("uuid")
        .agg(expr("min(ordered_at) AS first_seen"), expr("min(paid_at) AS paid_at"))
        .filter("first_seen IS NOT NULL")
        .selectExpr(
            "uuid",
            "first_seen",
            f"first_seen + INTERVAL {hours:d} HOURS AS deadline",
            "paid_at",
        )
        .selectExpr("*", "paid_at IS NULL OR paid_at > deadline AS is_open")
    )
    alerts_table = KeyedTable(work / "alerts", orders_df.schema, "uuid")

    def write_batch(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df):
            existing_alerts_df = alerts_table.read(keys=batch_df).selectExpr(
                "uuid", "true AS is_listed"
            )
            alerts_table.put(
                batch_df.join(existing_alerts_df, "uuid", "left").filter(
                    "is_open OR is_listed"
                )
            )

    def read_overdue_alerts() -> DataFrame:
        overdue_df = alerts_table.read().filter(
            col("is_open") & (col("deadline") <= timestamp_ntz_lit(now))
        )
        return overdue_df.selectExpr(
            "uuid", "first_seen", "deadline", "paid_at AS paid_late_at"
        )

    return StreamJob(orders_df, write_batch, read_overdue_alerts, work)


def monitor_payment_flips(
    entries: DataFrame, work: Folder, block_rows: int = BLOCK_ROWS
) -> StreamJob:
    """Count each uuid's status changes (`flips`) and its `reversals` from success to failure.

    Entries must arrive in ascending `entry_no` order. A segment of a uuid's entries is summarized by its counts
    and its first and last status, so consecutive segments can be merged. Each batch is pre-aggregated in blocks
    of `block_rows` entries to mitigate skew from hot keys, and the blocks are merged into the stored state.
    """
    state_table = KeyedTable(work / "table", _FLIP_STATE_SCHEMA, "uuid")
    segments_df = entries.filter("uuid IS NOT NULL").selectExpr(
        "uuid",
        "entry_no AS first_entry_no",
        "success AS first_success",
        "1L AS entries",
        "0L AS flips",
        "0L AS reversals",
        "success",
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_df = with_blocks(batch_df, "uuid", "first_entry_no", block_rows)
        with cached(
            _merge_segments(batch_df, "uuid", "block").drop("block")
        ) as blocks_df:
            state_table.put(
                _merge_segments(
                    blocks_df.unionByName(state_table.read(keys=blocks_df)), "uuid"
                ),
                batch_label,
            )

    def read_flipped_payments() -> DataFrame:
        return (
            state_table.read()
            .filter("flips > 0")
            .drop("first_entry_no", "first_success")
        )

    return StreamJob(segments_df, write_batch, read_flipped_payments, work)


def _merge_segments(segments_df: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive segments grouped by `keys`, counting status changes at segment boundaries."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY first_entry_no"
    return (
        segments_df.selectExpr(
            "*",
            f"lag(success) OVER ({window}) before",
            f"row_number() OVER ({window}) place",
        )
        .groupBy(*keys)
        .agg(
            expr("min(first_entry_no) AS first_entry_no"),
            expr("min_by(first_success, place) AS first_success"),
            expr("sum(entries) AS entries"),
            expr(
                "sum(flips) + count_if(place > 1 AND before IS DISTINCT FROM first_success) AS flips"
            ),
            expr(
                "sum(reversals) + count_if(before AND NOT first_success) AS reversals"
            ),
            expr("max_by(success, place) AS success"),
        )
    )


def stream_feed_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds and return their row counts per four-hour run, with an alert where one had no rows."""
    return replay_tables(
        spark, data_dir, ["order_feed", "payment_feed"], monitor_feed_gaps
    )


def stream_unpaid_order_alerts(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Replay both feeds and return the orders with no successful payment within 72 hours."""
    return replay_tables(
        spark,
        data_dir,
        ["order_feed", "payment_feed"],
        partial(monitor_unpaid_orders, now=now),
    )


def stream_payment_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment feed and return the payments whose status changed, with flip and reversal counts."""
    return replay_tables(spark, data_dir, ["payment_feed"], monitor_payment_flips)
