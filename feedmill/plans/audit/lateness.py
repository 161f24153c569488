"""Late-arriving data metrics, which show how long daily aggregates can be expected to keep changing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from feedmill.operators.dedup import keep_first
from feedmill.operators.reshape import union_by_name
from feedmill.plans.orders.dataset import dedup_orders
from feedmill.sources.tables import read_table


def summarise_arrival_delays(
    df: DataFrame,
    event_time_col: str,
    arrival_time_col: str,
    threshold_hours: Sequence[int] = (4, 24, 72, 168),
) -> DataFrame:
    """Return the row count, `over_<n>h` late counts and maximum delay per month, for rows with both timestamps."""
    delay = f"({arrival_time_col} - {event_time_col})"
    return (
        df.filter(f"{delay} IS NOT NULL")
        .groupBy(expr(f"trunc(date({event_time_col}), 'month') AS month"))
        .agg(
            expr("count(*) AS row_count"),
            *(
                expr(f"count_if({delay} > INTERVAL {n:d} HOURS) AS over_{n}h")
                for n in threshold_hours
            ),
            expr(f"max({delay}) DIV INTERVAL 1 HOUR AS worst_hours"),
        )
    )


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, the orders and service requests that arrived hours or days after they were placed.

    Resent orders and redelivered requests are deduplicated to their first arrival.
    """
    arrival_order = [asc_nulls_last("received_at"), asc_nulls_last("ordered_at")]
    requests = keep_first(
        read_table(spark, data_dir, "service_orders"), ["order_id"], arrival_order
    )
    delays = {
        "orders": summarise_arrival_delays(
            dedup_orders(read_table(spark, data_dir, "order_feed")), "date", "seen_at"
        ),
        "services": summarise_arrival_delays(requests, "ordered_at", "received_at"),
    }
    return union_by_name(
        *(df.selectExpr(f"'{feed}' AS feed", "*") for feed, df in delays.items())
    )
