"""Tests for customer identity resolution, distinct-buyer estimates and segmentation."""

import re
from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from feedmill import queries
from feedmill.plans.customers.reach import (
    estimate_rolling_buyers,
    store_daily_buyer_sketches,
)
from feedmill.plans.customers.segments import with_segments
from tests.brute_force import group_linked_rows
from tests.helpers import (
    assert_rows_equal,
    make_table_df,
    collect_sorted,
    make_df,
    query_duckdb,
    read_table_rows,
)


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_identity_groups_match_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    accounts = [
        (
            row["id"],
            (row["email"] or "").strip(" ").lower(),
            re.sub("[^0-9]", "", row["phone"] or ""),
        )
        for row in read_table_rows(data_dir, "shop_customers")
    ]
    groups = group_linked_rows(
        accounts, lambda a, b: a[1] == b[1] != "" or a[2] == b[2] != ""
    )
    expected = [
        (account[0], min(group)[0], len(group)) for group in groups for account in group
    ]
    assert_rows_equal(queries.customer_identity_groups(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["odd_dir", "large_data_dir"])
def test_buyer_estimates_are_within_five_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    emails_by_title = defaultdict(list)
    emails_by_day = defaultdict(set)
    for line in read_table_rows(data_dir, "order_feed"):
        emails_by_title[line["good_title"]].append(line["email"])
        if line["date"] and line["email"] is not None:
            emails_by_day[line["date"].date()].add(line["email"])

    per_good = collect_sorted(queries.approx_buyers_per_good(spark, data_dir))
    assert [row[0] for row in per_good] == sorted(set(emails_by_title) - {None})
    for title, line_count, buyer_count in per_good:
        assert line_count == len(emails_by_title[title])
        assert buyer_count == pytest.approx(
            len(set(emails_by_title[title]) - {None}), rel=0.05
        )

    rolling = collect_sorted(queries.approx_rolling_buyers(spark, data_dir))
    assert [row[0] for row in rolling] == sorted(emails_by_day)
    for day, *estimates in rolling:
        windows = (
            [
                emails
                for order_day, emails in emails_by_day.items()
                if 0 <= (day - order_day).days < n
            ]
            for n in (1, 7, 30)
        )
        assert estimates == pytest.approx(
            [len(set().union(*window)) for window in windows], rel=0.05
        )


def test_rolling_buyers_include_previously_stored_sketches(spark, folder):
    def make_orders_df(day, emails):
        return make_table_df(
            spark,
            "order_feed",
            ({"date": datetime(2020, 1, day), "email": email} for email in emails),
        )

    store_daily_buyer_sketches(make_orders_df(1, "ab"), folder)
    sketches = store_daily_buyer_sketches(make_orders_df(8, "bcc"), folder)
    assert_rows_equal(
        estimate_rolling_buyers(sketches),
        [(date(2020, 1, 1), 2, 2, 2), (date(2020, 1, 8), 2, 2, 3)],
    )


def test_segments_are_compact_and_ordered_by_spend(spark, data_dir):
    result_df = queries.customer_segments(spark, data_dir)
    rfm_sql = """SELECT customer_id, DATE '2020-06-07' - max(date)::DATE, count(*), sum(total_price) FROM result
                WHERE payment_status AND total_price > 0 AND date <= '2020-06-07 09:00:00' GROUP BY customer_id"""
    assert_rows_equal(
        result_df.drop("segment"), query_duckdb(data_dir, "order_matches", rfm_sql)
    )

    actual = result_df.toPandas()
    features = np.log1p(actual[["recency_days", "orders", "spent"]].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[actual.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    assert (
        squared_distances[actual.index, actual.segment].sum()
        <= 0.35 * (features**2).sum()
    )
    assert centroids[:, 2].argmin() == 0 and centroids[:, 2].argmax() == 4


@pytest.mark.parametrize(
    ("spent", "segments"),
    [([5.0], [0]), ([0.1] * 3, [0] * 3), ([9.0, 1.0, 9.0], [1, 0, 1])],
)
def test_segmentation_handles_fewer_distinct_points_than_segments(
    spark, spent, segments
):
    rows = [(n, 3, 1, total) for n, total in enumerate(spent)]
    rfm_df = make_df(spark, "id int, recency_days int, orders int, spent double", rows)
    assert collect_sorted(with_segments(rfm_df), "id", "segment") == list(
        enumerate(segments)
    )
