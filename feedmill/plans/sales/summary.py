"""A daily revenue summary, maintained incrementally from the published table."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from feedmill.functions.dates import format_run_label
from feedmill.functions.money import to_cents
from feedmill.operators.reshape import union_by_name
from feedmill.plans.orders.batch import build_loadable_batch
from feedmill.plans.orders.dataset import OrderInputs
from feedmill.plans.orders.target import UPDATE_COLUMNS, copy_of_target
from feedmill.session import cached, run_in_parallel
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.sources.tables import DEFAULT_RUN_AT
from feedmill.storage import Folder, materialize, scratch_folder

SUMMARY_SCHEMA = "order_day date, orders bigint, paid_orders bigint, paid_cents bigint, refreshed_by string"


def aggregate_daily_revenue(orders: DataFrame, sign: str = "1") -> DataFrame:
    """Sum orders, paid orders and revenue per day, weighting each row by `sign`. Integer cents keep sums exact."""
    paid_weight = expr(f"if(payment_status, {sign}, NULL)")
    return orders.groupBy(expr("date(date) AS order_day")).agg(
        expr(f"sum({sign}) AS orders"),
        coalesce(F.sum(paid_weight), lit(0)).alias("paid_orders"),
        coalesce(
            F.sum(paid_weight * to_cents(col("total_price")).cast("bigint")), lit(0)
        ).alias("paid_cents"),
    )


class RevenueSummary:
    """Daily revenue of `target`, stored in `folder`. `refreshed_by` is the label of the last batch to update a day.

    Once the summary exists, every batch for the target must go through `RevenueSummary.upsert`.
    """

    def __init__(self, target: KeyedTable, folder: Folder) -> None:
        self.target = target
        self.table = KeyedTable(folder, SUMMARY_SCHEMA, "order_day")

    def create(self) -> RevenueSummary:
        """Build the summary from the full target table, unless it already exists."""
        with cached(aggregate_daily_revenue(self.target.read())) as daily_revenue:
            self.table.create(daily_revenue.withColumn("refreshed_by", lit(None)))
        return self

    def upsert(self, batch: DataFrame, label: str) -> None:
        """Upsert a batch into the target and refresh the days with inserted or updated rows.

        Only changed rows are read: their new values are added and their old values subtracted. Both writes are
        labelled, so the call is idempotent and a retry completes an interrupted call.
        """
        target_label = f"summary-{self.table.folder.tag}-{label}"
        self.target.upsert(batch, UPDATE_COLUMNS, target_label)
        changes = self.target.changes(target_label)
        preimages = changes.filter("change = 'update'").withColumn(
            "payment_status", col("old_payment_status")
        )
        deltas = aggregate_daily_revenue(
            union_by_name(
                changes.withColumn("sign", lit(1)),
                preimages.withColumn("sign", lit(-1)),
            ),
            "sign",
        )
        with cached(deltas):
            totals = (
                F.sum(name).alias(name)
                for name in ("orders", "paid_orders", "paid_cents")
            )
            updated_days = (
                union_by_name(deltas, self.table.read(keys=deltas))
                .groupBy("order_day")
                .agg(*totals)
            )
            self.table.put(updated_days.withColumn("refreshed_by", lit(label)), label)


def revenue_summary_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Upsert the dataset and return the daily summary, with the affected days flagged as `touched`."""
    work_dir = scratch_folder(spark, "revenue")
    label = format_run_label(run_at)
    summary, batch = run_in_parallel(
        spark,
        lambda: RevenueSummary(
            copy_of_target(data_dir, work_dir), work_dir / "summary"
        ).create(),
        partial(
            materialize, build_loadable_batch(OrderInputs.read(spark, data_dir), run_at)
        ),
    )
    summary.upsert(batch, label)
    touched = col("refreshed_by").eqNullSafe(label)
    return summary.table.read().withColumn("touched", touched).drop("refreshed_by")
