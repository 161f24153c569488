"""Running totals and leaderboards: access points by street, and the most-ordered services of the day."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, expr, posexplode, window

from feedmill.plans.portal.records import filter_pages_by_catalog
from feedmill.plans.portal.streets import extract_street_sites
from feedmill.plans.services.rankings import rank_services
from feedmill.session import cached
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.sources.tables import read_table
from feedmill.storage import Folder
from feedmill.streaming.replay import replay_tables
from feedmill.streaming.runner import StreamJob

_LEADERBOARD_SCHEMA = "window_start timestamp_ntz, leaders array<struct<place: int, service_name: string, orders: bigint>>"
# Number of consecutive windows packed into one row of counts. More would mostly add zeros for rarely ordered services.
_WINDOWS_PER_ROW = 6


def count_street_points(
    pages: DataFrame, catalog: DataFrame, work: Folder
) -> StreamJob:
    """Maintain running totals of Wi-Fi access `points` and `sites` per street. The catalog is static."""
    totals_df = (
        extract_street_sites(filter_pages_by_catalog(catalog, pages))
        .groupBy("street")
        .agg(expr("sum(access_points) AS points"), expr("count(*) AS sites"))
    )
    return StreamJob.mirror(totals_df, "street", work)


def _count_by_sliding_window(requests: DataFrame, span: str, every: str) -> DataFrame:
    """Return `(window_start, service_name, orders)` for every window in which a service was ordered.

    Windows overlap, so consecutive ones are counted as columns of one row. Each service name is then shuffled and
    kept in the state store once per group of windows.
    """
    slide_interval = f"INTERVAL '{every}'"
    count_cols = [f"orders_{slot}" for slot in range(_WINDOWS_PER_ROW)]
    return (
        requests.select(
            window("ordered_at", span, every)
            .start.cast("timestamp_ntz")
            .alias("start"),
            "service_name",
        )
        .withColumn(
            "slot",
            expr(
                f"pmod((start - TIMESTAMP_NTZ '1970-01-01') div {slide_interval}, {len(count_cols)})"
            ),
        )
        .groupBy(
            expr(f"start - slot * {slide_interval} AS first_start"), "service_name"
        )
        .agg(
            *(
                count_if(col("slot") == slot).alias(name)
                for slot, name in enumerate(count_cols)
            )
        )
        .select(
            "first_start",
            "service_name",
            posexplode(array(*count_cols)).alias("slot", "orders"),
        )
        .filter("orders > 0")
        .selectExpr(
            f"first_start + slot * {slide_interval} AS window_start",
            "service_name",
            "orders",
        )
    )


def rank_recent_services(
    requests: DataFrame,
    work: Folder,
    k: int = 10,
    span: str = "24 hours",
    every: str = "4 hours",
) -> StreamJob:
    """Maintain the top `k` services per sliding window. Duplicate rows count once, and late rows are included.

    Counts only increase, so a window's new top `k` come from its previous top `k` and the top `k` of the services
    updated in the batch. This avoids ever ranking a full window.
    """
    counts_df = _count_by_sliding_window(
        requests.filter("ordered_at IS NOT NULL").dropDuplicates(), span, every
    )
    leaderboard_table = KeyedTable(work / "table", _LEADERBOARD_SCHEMA, "window_start")

    def read_leaderboards(windows_df: DataFrame | None = None) -> DataFrame:
        return leaderboard_table.read(keys=windows_df).selectExpr(
            "window_start", "inline(leaders)"
        )

    def write_batch(batch_df: DataFrame, _: str) -> None:
        with cached(rank_services(batch_df, k, per=["window_start"])) as batch_top_k_df:
            candidates_df = (
                batch_top_k_df.unionByName(
                    read_leaderboards(batch_top_k_df.filter("place = 1"))
                )
                .groupBy("window_start", "service_name")
                .agg(expr("max(orders) AS orders"))
            )
            ranked_by_window = rank_services(
                candidates_df, k, per=["window_start"]
            ).groupBy("window_start")
            leaderboard_table.put(
                ranked_by_window.agg(
                    expr("collect_list(struct(place, service_name, orders)) AS leaders")
                )
            )

    return StreamJob(counts_df, write_batch, read_leaderboards, work)


def stream_street_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the portal pages and return the number of Wi-Fi access points per street."""
    make_job = partial(
        count_street_points, catalog=read_table(spark, data_dir, "portal_catalog")
    )
    return replay_tables(spark, data_dir, ["portal_pages"], make_job)


def stream_top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay service orders and return the ten most-ordered services per 24-hour window, sliding every four hours."""
    return replay_tables(spark, data_dir, ["service_orders"], rank_recent_services)
