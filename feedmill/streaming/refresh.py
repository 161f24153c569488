"""Streaming upserts that keep the published orders up to date with late and out-of-order records.

Unmatched records are buffered in tables instead of the streaming state store. Each micro-batch then reads only the
parts of a table that hold its keys, and a skewed email or title is still read and joined by many tasks.

The order and payment tables are co-bucketed by lower-cased uuid, so a batch never shuffles their stored rows. If the
target is bucketed the same way, publishing needs no shuffle either.

A key lookup costs two extra scans of the batch's keys. Each batch is therefore counted first, and joined directly to
any table that is not much larger than it.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, lower, struct

from feedmill.functions.text import is_uuid
from feedmill.operators.dedup import keep_first
from feedmill.operators.joins import lookup_join
from feedmill.operators.reshape import union_by_name, estimate_num_partitions
from feedmill.plans.orders.batch import (
    build_loadable_rows,
    to_target_rows,
    with_match_counts,
)
from feedmill.plans.orders.dataset import dedup_goods, dedup_orders, read_feeds
from feedmill.plans.orders.target import (
    TARGET_SCHEMA,
    UPDATE_COLUMNS,
    Target,
    copy_of_target,
)
from feedmill.session import cached, run_in_parallel, override_settings
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.sources.tables import DEFAULT_RUN_AT, read_table
from feedmill.storage import HIGH_COMPRESSION_CODEC, Folder, materialize, scratch_folder
from feedmill.streaming.replay import replay_tables
from feedmill.streaming.runner import StreamJob

_ORDERS_PER_BUCKET = 500_000
_ORDER_SCHEMA = (
    "uuid string, written_uuid string, line_no bigint, good_title string, "
    "date timestamp_ntz, amount int, username string, email string"
)
_READY_SCHEMA = f"{TARGET_SCHEMA}, written_uuid string"
_STATUS_SCHEMA = "uuid string, paid_uuid string, entry_no bigint, success boolean"


class _Publisher:
    """Joins orders awaiting payment to the latest payment entry per uuid and upserts them into the target."""

    def __init__(
        self,
        target: Target,
        ready_dir: Folder,
        status_dir: Folder,
        buckets: int | None = None,
    ) -> None:
        self.target = target
        self.buckets = buckets or ready_dir.spark.sparkContext.defaultParallelism
        self.ready = KeyedTable(
            ready_dir, _READY_SCHEMA, "uuid", buckets=self.buckets, write_once=True
        )
        self.statuses = KeyedTable(
            status_dir,
            _STATUS_SCHEMA,
            "paid_uuid",
            found_by="uuid",
            buckets=self.buckets,
        )

    def grouping_into_buckets(
        self, batch_df: DataFrame
    ) -> AbstractContextManager[None]:
        """Align the streaming session's shuffle partitions with the buckets, so rows grouped by uuid shuffle once."""
        # Keys compress so well that AQE would otherwise coalesce many buckets into one task.
        conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        return override_settings(
            batch_df.sparkSession,
            {"spark.sql.shuffle.partitions": str(self.buckets)} | conf,
        )

    def add_orders(self, orders: DataFrame, label: str) -> None:
        """Store orders to be matched with payment entries. Each order must be added only once."""
        self.ready.put(orders, label)

    def add_entries(self, payments: DataFrame, n_rows: int, label: str) -> None:
        """Upsert a batch of `n_rows` payment entries. A late-arriving entry never overwrites a newer one."""
        latest = self.statuses.aligned(
            payments.filter("uuid IS NOT NULL")
            .groupBy(expr("uuid AS paid_uuid"))
            .agg(
                expr("max(entry_no) AS entry_no"),
                expr("max_by(success, entry_no) AS success"),
            )
            .withColumn("uuid", lower("paid_uuid"))
        )
        # BETWEEN compares the case-sensitive uuid without making it a second join key, which would force a shuffle.
        is_stale = expr(
            """batch.uuid = stored.uuid AND batch.paid_uuid BETWEEN stored.paid_uuid AND stored.paid_uuid
               AND (batch.entry_no <= stored.entry_no OR batch.entry_no IS NULL)"""
        )
        with self.grouping_into_buckets(payments), _cache_for_lookup(
            self.statuses, latest, n_rows
        ):
            stored = self.statuses.read_for(latest, n_rows)
            self.statuses.put(
                latest.alias("batch").join(
                    stored.alias("stored"), is_stale, "left_anti"
                ),
                label,
            )

    def publish(self, label: str) -> None:
        """Upsert, in a single write, the matched orders whose order or payment entry was added in batch `label`."""
        n_orders = self.ready.count_changes(label)
        n_payments = self.statuses.count_changes(label)
        n_rows = n_orders + n_payments
        if n_orders and n_payments:
            changed = union_by_name(
                *(
                    table.changes(label).select("uuid")
                    for table in (self.ready, self.statuses)
                )
            )
            orders = self.ready.read_after(label, changed, n_rows, "is_new_order")
            statuses = self.statuses.read_after(label, changed, n_rows, "is_new_entry")
            self._publish(
                orders.join(statuses, "uuid").filter("is_new_order OR is_new_entry")
            )
        elif n_payments:
            new_statuses = self.statuses.changes(label).select(
                self.statuses.schema.names
            )
            self._publish(
                self.ready.read_for(new_statuses, n_rows).join(new_statuses, "uuid")
            )
        elif n_orders and self.statuses.exists():
            new_orders = self.ready.changes(label).select(self.ready.schema.names)
            self._publish(
                new_orders.join(self.statuses.read_for(new_orders, n_rows), "uuid")
            )

    def _publish(self, joined: DataFrame) -> None:
        # As an equality, the case-sensitive uuid check would become a second join key and force a shuffle.
        matched = joined.filter("written_uuid BETWEEN paid_uuid AND paid_uuid")
        with cached(
            matched.withColumn("payment_status", col("success")).select(
                self.target.schema.names
            )
        ) as updates:
            self.target.upsert(updates, UPDATE_COLUMNS)


def publish_on_payment(
    payments: DataFrame,
    order_lines: DataFrame,
    customers: DataFrame,
    goods: DataFrame,
    target: Target,
    run_at: datetime,
    work: Folder,
    buckets: int | None = None,
) -> StreamJob:
    """Upsert an order into `target` whenever a payment entry for it arrives, however late.

    Only `payments` is a stream. Orders are joined to customers and goods each time the job is built, and those
    whose payment arrived in an earlier run are published immediately. Orders with multiple matches are excluded.
    The job's tables start with `buckets` buckets, by default one per core.
    """
    unpaid = dedup_orders(order_lines).selectExpr(
        "*", "uuid AS written_uuid", "boolean(NULL) AS success"
    )
    ready = build_loadable_rows(
        with_match_counts(unpaid, customers, dedup_goods(goods)), run_at, "written_uuid"
    )
    target.create()
    publisher = _Publisher(
        target, scratch_folder(work.spark, "ready"), work / "statuses", buckets
    )
    publisher.add_orders(ready, "all")
    publisher.publish("all")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df.select("entry_no", "uuid", "success")) as new_payments:
            publisher.add_entries(new_payments, new_payments.count(), label)
        publisher.publish(label)

    return StreamJob(payments, write_batch, target.read, work)


def publish_on_last_record(
    order_lines: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    goods: DataFrame,
    target: Target,
    run_at: datetime,
    work: Folder,
    buckets: int | None = None,
) -> StreamJob:
    """Upsert an order into `target` as soon as its line, a payment entry, a customer and a good have all arrived.

    All four inputs are streams, each in source order. Order lines are deduplicated by id and then uuid, customers
    by email, and goods by id and then name. The first record is always kept and never replaced, so the result
    does not depend on how the streams interleave.
    The job's order and payment tables start with `buckets` buckets, by default one per core.
    """
    feeds = {
        "line": order_lines,
        "entry": payments,
        "customer": customers,
        "good": goods,
    }
    target.create()
    publisher = _Publisher(target, work / "ready", work / "statuses", buckets)
    orders_table = KeyedTable(
        work / "orders",
        _ORDER_SCHEMA,
        "uuid",
        buckets=publisher.buckets,
        write_once=True,
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with publisher.grouping_into_buckets(batch_df), cached(batch_df):
            # Counting also populates the cache, so the parallel steps do not each re-read the source.
            counts = (
                batch_df.select(*(count(name).alias(name) for name in feeds))
                .first()
                .asDict()
            )
            publish(
                {
                    name: batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
                    for name in feeds
                },
                counts,
                label,
            )

    def publish(
        inputs: dict[str, DataFrame], counts: dict[str, int], label: str
    ) -> None:
        n_lines = counts["line"]
        n_customers = counts["customer"]
        n_goods = counts["good"]

        def deduplicate(
            table_name: str, df: DataFrame, n_rows: int, key: str, order_col: str
        ) -> DataFrame:
            state_table = KeyedTable(work / table_name, df.schema, key, write_once=True)
            return _deduplicate_across_batches(
                state_table, label, df, n_rows, order_col
            )

        def ingest_orders() -> DataFrame:
            df = _deduplicate_by_id(
                work / "order_ids",
                label,
                inputs["line"],
                n_lines,
                "line_no",
                publisher.buckets,
            )
            df = df.withColumns(
                {"written_uuid": col("uuid"), "uuid": lower("uuid")}
            ).filter(is_uuid("uuid"))
            return _deduplicate_across_batches(
                orders_table, label, df, n_lines, "line_no"
            )

        def ingest_prices() -> DataFrame:
            df = _deduplicate_by_id(
                work / "good_ids", label, inputs["good"], n_goods, "row_no"
            )
            df = df.selectExpr("name AS good_title", "row_no", "price")
            return deduplicate("prices", df, n_goods, "good_title", "row_no")

        accounts = inputs["customer"].selectExpr(
            "email", "id AS customer_id", "birth_date"
        )
        new_orders, prices, buyers, _ = run_in_parallel(
            work.spark,
            ingest_orders,
            ingest_prices,
            partial(
                deduplicate, "buyers", accounts, n_customers, "email", "customer_id"
            ),
            partial(publisher.add_entries, inputs["entry"], counts["entry"], label),
        )
        # Join only the key columns to buyers and prices, so the other order columns are not shuffled.
        matched = new_orders.select("uuid", "email", "good_title")
        matched = _join_or_buffer(
            work, label, matched, n_lines, "buyers", buyers.drop("customer_id"), "email"
        )
        matched = _join_or_buffer(
            work, label, matched, n_lines, "prices", prices.drop("row_no"), "good_title"
        )
        with _cache_for_lookup(
            orders_table, orders_table.aligned(matched), n_lines
        ) as matched:
            enriched = orders_table.read_for(matched, n_lines).join(matched, "uuid")
            enriched = enriched.selectExpr(
                "*", "boolean(NULL) AS success", "1 AS matches", "uuid AS bucket_key"
            )
            # to_target_rows lower-cases the uuid again, which hides the partitioning from Spark. bucket_key keeps it.
            target_df = to_target_rows(enriched, run_at, "written_uuid", "bucket_key")
            publisher.add_orders(target_df.withColumn("uuid", col("bucket_key")), label)
        publisher.publish(label)

    records = union_by_name(
        *(feed.select(struct("*").alias(name)) for name, feed in feeds.items())
    )
    return StreamJob(records, write_batch, target.read, work)


def _cache_for_lookup(
    table: KeyedTable, df: DataFrame, n_rows: int
) -> AbstractContextManager[DataFrame]:
    """Cache `df` only if `table` will look up its keys. Otherwise it is read just once."""
    return cached(df) if table.dwarfs(n_rows) else nullcontext(df)


def _deduplicate_by_id(
    folder: Folder,
    label: str,
    df: DataFrame,
    n_rows: int,
    order_col: str,
    buckets: int | None = None,
) -> DataFrame:
    """Return the first row per id not seen in an earlier batch. Only ids are stored, and null ids form one group."""
    df = df.withColumn("id_key", expr("coalesce(string(id), 'none')")).drop("id")
    state_table = KeyedTable(
        folder, "id_key string", "id_key", buckets=buckets, write_once=True
    )
    new_ids = _deduplicate_across_batches(state_table, label, df, n_rows, "id_key")
    # Use a sort-merge join: the rows are already sorted by id, and the ids' file size understates their broadcast size.
    return keep_first(df, ["id_key"], [order_col]).join(new_ids.hint("merge"), "id_key")


def _deduplicate_across_batches(
    table: KeyedTable, label: str, df: DataFrame, n_rows: int, order_col: str
) -> DataFrame:
    """Insert the first row of each new key into `table` and return those rows. A replay returns the same rows."""
    df = df.select(table.schema.names).filter(f"{table.key} IS NOT NULL")
    with _cache_for_lookup(
        table, keep_first(df, [table.key], [order_col]), n_rows
    ) as candidates:
        table.upsert(candidates, (), label, n_rows)
    return table.changes(label).select(df.columns)


def _join_or_buffer(
    work: Folder,
    label: str,
    orders: DataFrame,
    n_rows: int,
    name: str,
    lookup_changes: DataFrame,
    join_key: str,
) -> DataFrame:
    """Join lookup table `name` to new `orders` and buffered ones matching `lookup_changes`. Buffer unmatched orders."""
    lookup_table = KeyedTable(
        work / name, lookup_changes.schema, join_key, write_once=True
    )
    buffer_table = KeyedTable(
        work / f"waiting_for_{name}",
        orders.schema,
        "uuid",
        found_by=join_key,
        write_once=True,
    )
    candidates = orders.filter(f"{join_key} IS NOT NULL").unionByName(
        buffer_table.read(keys=lookup_changes)
    )
    lookup_keys = (
        orders.select(join_key)
        .union(lookup_changes.select(join_key))
        .dropna()
        .distinct()
    )
    lookup_df = lookup_table.read_for(lookup_keys, n_rows).withColumn(
        "is_matched", lit(True)
    )
    joined = materialize(
        lookup_join(candidates, lookup_df, [join_key], "left"), HIGH_COMPRESSION_CODEC
    )
    buffer_table.put(joined.filter("is_matched IS NULL"), label)
    return joined.filter("is_matched").drop("is_matched", join_key)


def _estimate_bucket_count(spark: SparkSession, data_dir: str) -> int:
    """Estimate the number of buckets needed for the published and new orders in `data_dir`."""
    orders = union_by_name(
        *(
            read_table(spark, data_dir, name).select("uuid")
            for name in ("order_target", "order_feed")
        )
    )
    return estimate_num_partitions(orders, "1", _ORDERS_PER_BUCKET)


def stream_refresh_upsert(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Replay payment entries as a stream and return the updated published table."""
    order_lines, _, customers, goods = read_feeds(spark, data_dir)
    buckets = _estimate_bucket_count(spark, data_dir)

    def make_job(payments: DataFrame, work: Folder) -> StreamJob:
        target = copy_of_target(data_dir, work, buckets)
        return publish_on_payment(
            payments, order_lines, customers, goods, target, run_at, work, buckets
        )

    return replay_tables(spark, data_dir, ["payment_feed"], make_job)


def stream_refresh_all_inputs(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Replay orders, payments, customers and goods as streams and return the updated published table."""
    buckets = _estimate_bucket_count(spark, data_dir)

    def make_job(*feeds: DataFrame, work: Folder) -> StreamJob:
        return publish_on_last_record(
            *feeds, copy_of_target(data_dir, work, buckets), run_at, work, buckets
        )

    return replay_tables(
        spark,
        data_dir,
        ["order_feed", "payment_feed", "shop_customers", "shop_goods"],
        make_job,
    )
