"""Payment status history, derived from the feed because the target table only stores the latest status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill.operators.sequences import collapse_streaks
from feedmill.plans.orders.dataset import dedup_orders
from feedmill.sources.tables import read_table

_STATES = ("paid", "failed", "unknown")
_STATE_SQL = (
    "CASE WHEN success THEN 'paid' WHEN NOT success THEN 'failed' ELSE 'unknown' END"
)


def reconcile_payments(orders: DataFrame, payment_entries: DataFrame) -> DataFrame:
    """Return the order count, entry count, state and hours to first payment entry for each uuid in either input."""
    order_stats = (
        orders.filter("uuid IS NOT NULL")
        .groupBy("uuid")
        .agg(expr("count(*) AS orders"), expr("min(seen_at) AS order_seen_at"))
    )
    payment_stats = (
        payment_entries.filter("uuid IS NOT NULL")
        .groupBy("uuid")
        .agg(
            expr("count(*) AS entries"),
            expr("min(seen_at) AS payment_seen_at"),
            expr("max_by(success, entry_no) AS success"),
        )
    )
    return order_stats.join(payment_stats, "uuid", "full").selectExpr(
        "uuid",
        "coalesce(orders, 0) AS orders",
        "coalesce(entries, 0) AS entries",
        f"CASE WHEN orders IS NULL THEN 'no_order' WHEN entries IS NULL THEN 'no_payment' ELSE {_STATE_SQL} END state",
        "(payment_seen_at - order_seen_at) DIV INTERVAL 1 HOUR AS lag_hours",
    )


def build_status_history(payment_entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per uuid and status period. The current row has a null `valid_to`."""
    return collapse_streaks(
        payment_entries.filter("uuid IS NOT NULL"),
        "uuid",
        "entry_no",
        "success",
        "seen_at",
    ).selectExpr(
        "uuid",
        "int(streak_no) AS version_no",
        "success",
        "length AS entries",
        "starts AS valid_from",
        "ends AS valid_to",
    )


def compute_daily_backlog(payment_entries: DataFrame) -> DataFrame:
    """Count paid, failed and unknown uuids at the end of each calendar day in the feed's date range.

    Entries are pre-aggregated by uuid and day, so each window partition has at most one row per day. A state
    transition increments one count and decrements another, so the running sum only spans the daily deltas.
    """
    window_spec = "PARTITION BY uuid ORDER BY seen_day"
    daily_states = (
        payment_entries.groupBy("uuid", expr("date(seen_at) AS seen_day"))
        .agg(
            expr("max(entry_no) AS entry_no"),
            expr("max_by(success, entry_no) AS success"),
        )
        .selectExpr(
            "uuid",
            "seen_day",
            f"max_by(success, entry_no) OVER ({window_spec}) AS success",
        )
        .selectExpr(
            "uuid", "seen_day", f"if(uuid IS NULL, NULL, {_STATE_SQL}) AS state"
        )
        .selectExpr(
            "seen_day", "state", f"lag(state) OVER ({window_spec}) AS old_state"
        )
    )
    daily_deltas = daily_states.groupBy("seen_day").agg(
        *(
            expr(f"count_if(state = '{s}') - count_if(old_state = '{s}') AS {s}_change")
            for s in _STATES
        )
    )
    return daily_deltas.selectExpr(
        "sequence(seen_day, coalesce(lead(seen_day) OVER (ORDER BY seen_day) - 1, seen_day)) AS days",
        *(
            f"sum({state}_change) OVER (ORDER BY seen_day) AS {state}_count"
            for state in _STATES
        ),
    ).selectExpr("explode(days) AS seen_day", *(f"{state}_count" for state in _STATES))


def payments_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders and payments to find unpaid orders, orphaned payments and payment delays."""
    orders = dedup_orders(read_table(spark, data_dir, "order_feed"))
    return reconcile_payments(orders, read_table(spark, data_dir, "payment_feed"))


def payment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each payment status, including those the upsert overwrites."""
    return build_status_history(read_table(spark, data_dir, "payment_feed"))


def payment_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day counts of paid, failed and unknown payments."""
    return compute_daily_backlog(read_table(spark, data_dir, "payment_feed"))
