"""Tests for the streaming service leaderboard. All requests are synthetic."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from feedmill.session import cached
from feedmill.streaming.rankings import rank_recent_services
from feedmill.streaming.replay import TableReplay
from tests.helpers import assert_rows_equal, make_table_df

EPOCH = datetime(1970, 1, 1)


def make_request(order_id, service_name, hour_offset):
    ordered_at = None if hour_offset is None else EPOCH + timedelta(hours=hour_offset)
    return {
        "order_id": order_id,
        "service_name": service_name,
        "ordered_at": ordered_at,
    }


def make_request_stream(spark, folder, rows):
    replay = TableReplay(
        make_table_df(spark, "service_orders", rows), lit(0), folder / "requests"
    )
    replay.deliver(0)
    return replay.stream


def expected_leaderboards(rows, k, window_duration, slide_duration):
    distinct_rows = {tuple(row.values()) for row in rows if row["ordered_at"]}
    for start in (EPOCH + n * slide_duration for n in range(-100, 100)):
        counts = Counter(
            name
            for _, name, ordered_at in distinct_rows
            if start <= ordered_at < start + window_duration
        )
        ranked = sorted(
            counts.items(), key=lambda pair: (-pair[1], pair[0] is None, pair[0])
        )
        yield from ((start, rank, *pair) for rank, pair in enumerate(ranked[:k], 1))


@pytest.mark.parametrize(("span", "every"), [(24 * 60, 4 * 60), (400, 45)])
def test_ranking_handles_late_duplicate_and_null_requests_across_window_sizes(
    spark, folder, span, every
):
    names = [None, "", "a", "A", "я"]
    rows = [
        make_request(n % 40, names[n * n % 7 % 5], n * 7 % 61 - 30) for n in range(90)
    ]
    rows += [
        *rows[::4],
        make_request(1, "a", None),
        *(make_request(n, "A", 4) for n in range(9)),
    ]
    replay = TableReplay(
        make_table_df(spark, "service_orders", rows),
        F.hash(monotonically_increasing_id()),
        folder / "feed",
    )
    job = rank_recent_services(
        replay.stream, folder / "job", 2, f"{span} minutes", f"{every} minutes"
    )
    for batch_no in range(3):
        replay.deliver(batch_no)
        job.drain()
    assert_rows_equal(
        job.result(),
        expected_leaderboards(
            rows, 2, timedelta(minutes=span), timedelta(minutes=every)
        ),
    )


def test_request_in_six_windows_uses_two_state_rows(spark, folder):
    job = rank_recent_services(
        make_request_stream(spark, folder, [make_request(1, "a", 9)]), folder / "job"
    )
    query = job.start()
    query.awaitTermination()
    state_row_counts = {
        operator.operatorName: operator.numRowsTotal
        for operator in query.lastProgress.stateOperators
    }
    assert job.result().count() == 6 and state_row_counts["stateStoreSave"] == 2


def test_batch_is_pruned_to_top_k_before_merging_with_stored_leaderboard(
    spark, folder, monkeypatch
):
    rows = [make_request(n, f"{n:02d}", 9) for n in range(30)]
    cached_row_counts = []
    monkeypatch.setattr(
        "feedmill.streaming.rankings.cached",
        lambda df: cached_row_counts.append(df.count()) or cached(df),
    )
    job = rank_recent_services(
        make_table_df(spark, "service_orders", rows), folder, k=2
    )
    job.write(job.updates, "all")
    assert cached_row_counts == [6 * 2]
    assert_rows_equal(
        job.result(),
        expected_leaderboards(rows, 2, timedelta(hours=24), timedelta(hours=4)),
    )
