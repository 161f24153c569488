"""Rebuild the orders dataset from staged inputs or from the full feed history."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest

from feedmill.operators.dedup import keep_last
from feedmill.plans.orders.batch import build_loadable_rows, match_orders
from feedmill.plans.orders.dataset import (
    OrderInputs,
    select_dataset_columns,
    dedup_goods,
    dedup_orders,
    read_feeds,
)
from feedmill.plans.orders.target import TARGET_SCHEMA
from feedmill.session import run_in_parallel
from feedmill.sinks.staging import Staging
from feedmill.sources.tables import DEFAULT_RUN_AT, read_table
from feedmill.storage import Folder, scratch_folder


def stage_inputs(inputs: OrderInputs, staging: Staging, run_at: datetime) -> None:
    """Stage the four inputs in parallel, each under its field name."""
    save_tasks = (
        partial(staging.save, name, df, [run_at])
        for name, df in inputs._asdict().items()
    )
    run_in_parallel(staging.folder.spark, *save_tasks)


def build_from_staging(
    staging: Staging, run_at: datetime, **overrides: DataFrame
) -> DataFrame:
    """Build the dataset from a run's staged inputs without reading the sources.

    A DataFrame passed as `orders`, `payments`, `customers` or `goods` overrides that input and leaves the staged
    copy unchanged. Raises `LookupError` if an input is neither passed nor staged.
    """
    staged = {
        name: staging.require(name, [run_at])
        for name in OrderInputs._fields
        if name not in overrides
    }
    return select_dataset_columns(OrderInputs(**staged, **overrides).joined(), run_at)


def rebuild_published_rows(
    order_lines: DataFrame,
    payment_entries: DataFrame,
    customers: DataFrame,
    goods: DataFrame,
) -> DataFrame:
    """Rebuild the target rows, with age and `last_modified_at` as of the first run with both order and payment.

    A single pass over the history is equivalent to replaying every run, even with late-arriving payments.
    """
    payments = payment_entries.groupBy("uuid").agg(
        expr("max_by(success, entry_no) AS success"),
        expr("min(seen_at) AS payment_seen_at"),
    )
    matched_orders = match_orders(
        OrderInputs(dedup_orders(order_lines), payments, customers, dedup_goods(goods))
    )
    return build_loadable_rows(matched_orders, greatest("seen_at", "payment_seen_at"))


def backfill(df: DataFrame, folder: Folder) -> DataFrame:
    """Write rebuilt rows to `folder`, partitioned by month of `last_modified_at`, and read them back.

    All partitions come from a single write and are then moved into place. Rerunning after an interruption moves
    that write's remaining partitions, so no order is lost or duplicated even if the feeds have changed. Nothing
    is written to a completed folder; use a new folder for each backfill.
    """
    staging_folder = folder / "_rebuilt"
    by_month = df.selectExpr(
        "*", "trunc(date(last_modified_at), 'month') AS month"
    ).hint("rebalance", "month")
    staging_folder.publish_once(by_month.write.partitionBy("month").parquet)
    for partition in staging_folder.names():
        (staging_folder / partition).move_to(folder / partition)
    return folder.read_table(TARGET_SCHEMA).drop("month")


def orders_recompile_staged(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Rebuild the dataset from staged inputs, using each good's latest name and price instead of its first."""
    staging = Staging(scratch_folder(spark, "staging"))
    stage_inputs(OrderInputs.read(spark, data_dir), staging, run_at)
    latest_goods = keep_last(
        read_table(spark, data_dir, "shop_goods"), ["id"], ["row_no"]
    )
    return build_from_staging(staging, run_at, goods=latest_goods)


def orders_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the target table from the full feed history and write it partitioned by month."""
    return backfill(
        rebuild_published_rows(*read_feeds(spark, data_dir)),
        scratch_folder(spark, "backfill"),
    )
