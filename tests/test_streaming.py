"""Tests for streaming jobs: out-of-order input, failures before or after a write, and checkpoint recovery."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit
from feedmill.sources.landing import read_landed
from feedmill.sources.tables import DEFAULT_RUN_AT, read_table
from feedmill.streaming.monitors import monitor_feed_gaps
from feedmill.streaming.orders import ingest_files
from feedmill.streaming.replay import TableReplay
from feedmill.streaming.runner import StreamJob
from tests.helpers import Stopped, make_table_df, collect_sorted
from tests.odd_rows import HEADER

FEEDS = ["order_feed", "payment_feed"]
ORDER_SENSITIVE_QUERIES = ("stream_payment_flips", "stream_refresh_all_inputs")
STREAMED_TABLES = {
    "stream_refresh_all_inputs": [*FEEDS, "shop_customers", "shop_goods"],
    "stream_feed_gap_alerts": FEEDS,
    "stream_order_files_ingest": ["order_files"],
    "stream_orders_first_per_id": ["order_feed"],
    "stream_payment_flips": ["payment_feed"],
    "stream_refresh_upsert": ["payment_feed"],
    "stream_regional_export": ["region_docs"],
    "stream_street_points": ["portal_pages"],
    "stream_top_services": ["service_orders"],
    "stream_unpaid_order_alerts": FEEDS,
}


def drain_until_stopped(job, fail_after_write):
    def fail_batch(batch_df, label):
        if fail_after_write:
            job.write(batch_df, label)
        raise Stopped

    with pytest.raises(StreamingQueryException, match="Stopped"):
        StreamJob(job.updates, fail_batch, job.result, job.work).drain()


def test_running_job_clears_alert_when_late_rows_arrive(spark, folder):
    order_replay = TableReplay(
        make_table_df(spark, "order_feed", [{"seen_at": DEFAULT_RUN_AT}]),
        lit(0),
        folder / "lines",
    )
    payment_replay = TableReplay(
        make_table_df(spark, "payment_feed", [{"seen_at": DEFAULT_RUN_AT}]),
        lit(0),
        folder / "entries",
    )
    job = monitor_feed_gaps(order_replay.stream, payment_replay.stream, folder / "job")
    session_settings = spark.conf.getAll
    query = job.start(every="100 milliseconds")
    try:
        assert spark.conf.getAll == session_settings
        for replay, expected in [
            (order_replay, (1, 0, "no_payments")),
            (payment_replay, (1, 1, None)),
        ]:
            replay.deliver(0)
            # Wait twice: the first call may return based on a directory listing started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted(job.result()) == [(DEFAULT_RUN_AT, *expected)]
    finally:
        query.stop()


def test_state_store_disk_preallocation_is_disabled(spark, folder):
    replay = TableReplay(spark.range(1), lit(0), folder / "numbers")
    fallocate_settings = []

    def capture_setting(batch_df, _):
        fallocate_settings.append(
            batch_df.sparkSession.conf.get(
                "spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "true"
            )
        )

    replay.deliver(0)
    StreamJob(replay.stream, capture_setting, None, folder / "job").drain()
    assert fallocate_settings == ["false"]


def test_raw_files_are_ingested_as_they_land(spark, folder, tmp_path):
    partition_dir = tmp_path / "landing" / "run_at=2020-06-07 09%3A00%3A00"
    partition_dir.mkdir(parents=True)

    def ingest_and_collect():
        files_df = read_landed(
            spark, str(partition_dir.parent), "order_files", streaming=True
        )
        return collect_sorted(
            ingest_files(files_df, folder / "job").drain().result(),
            "file_id",
            "record_no",
            "run_at",
            "id",
        )

    (partition_dir / "orders-1.csv").write_text(f"{HEADER}\nbroken\n\n7,,,,,,")
    assert ingest_and_collect() == [(1, 2, DEFAULT_RUN_AT, 7)]
    (partition_dir / "orders-2.csv").write_text(f"{HEADER}\n7,,,,,,")
    (partition_dir / "orders-3.csv").write_text("7,,,,,,")
    assert ingest_and_collect() == [
        (1, 2, DEFAULT_RUN_AT, 7),
        (2, 1, DEFAULT_RUN_AT, 7),
    ]
    rejects_df = spark.read.parquet((folder / "job" / "rejects").path)
    assert collect_sorted(rejects_df, "file_id", "reason") == [
        (1, "wrong_width"),
        (3, "bad_header"),
    ]
