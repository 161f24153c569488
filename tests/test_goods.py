"""Tests for goods alias groups, purchase PageRank and recommendations."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice, pairwise, product
from random import Random

import pytest

from feedmill import queries
from feedmill.operators.cooccurrence import find_frequent_pairs
from feedmill.plans.goods.recommendations import SHRINKAGE, recommend
from tests.brute_force import exact_pagerank, first_per_id, group_linked_rows
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    collect_sorted,
    make_df,
    read_table_rows,
)


def read_purchases(data_dir):
    """Return sorted `(email, date, line_no, title)` tuples for each order's first line, dropping any with nulls."""
    orders = first_per_id(read_table_rows(data_dir, "order_feed"), "line_no")
    rows = (
        (order["email"], order["date"], order["line_no"], order["good_title"])
        for order in orders
    )
    return sorted(row for row in rows if None not in row)


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_alias_groups_match_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)

    def share_id_or_name(a, b):
        return any(a[key] is not None and a[key] == b[key] for key in ("id", "name"))

    expected = []
    for group in group_linked_rows(
        read_table_rows(data_dir, "shop_goods"), share_id_or_name
    ):
        canonical = min(group, key=lambda good: good["row_no"])
        distinct_counts = [
            len({good[key] for good in group} - {None}) for key in ("id", "name")
        ]
        expected += [
            (good["row_no"], canonical["row_no"], canonical["name"], *distinct_counts)
            for good in group
        ]
    assert_rows_equal(queries.goods_alias_groups(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_purchase_rank_matches_exact_pagerank(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    purchases = read_purchases(data_dir)
    weights = Counter(
        (a[3], b[3]) for a, b in pairwise(purchases) if a[0] == b[0] and a[3] != b[3]
    )
    expected = exact_pagerank((row[3] for row in purchases), weights)
    assert dict(
        collect_sorted(queries.goods_purchase_rank(spark, data_dir))
    ) == pytest.approx(expected, rel=0.001)


def test_recommendations_exclude_past_purchases_and_beat_best_seller_baseline(
    spark, data_dir
):
    catalog_titles = {good["name"] for good in read_table_rows(data_dir, "shop_goods")}
    purchased = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    for email, ordered_at, _, title in read_purchases(data_dir):
        if title in catalog_titles:
            (purchased if ordered_at < datetime(2020, 5, 1) else holdout)[email].add(
                title
            )
    for email, rank, title in collect_sorted(
        queries.goods_recommendations(spark, data_dir)
    ):
        recommended[email][title] = rank
    buyer_counts = Counter(title for titles in purchased.values() for title in titles)
    best_sellers = sorted(buyer_counts, key=lambda title: (-buyer_counts[title], title))

    assert recommended.keys() == purchased.keys()
    hits = baseline_hits = 0
    for email, ranks in recommended.items():
        assert list(ranks.values()) == [1, 2, 3, 4, 5]
        assert ranks.keys() <= buyer_counts.keys() - purchased[email]
        hits += not holdout[email].isdisjoint(ranks)
        baseline_titles = islice(
            (title for title in best_sellers if title not in purchased[email]), 5
        )
        baseline_hits += not holdout[email].isdisjoint(baseline_titles)
    assert hits > baseline_hits


def test_pruned_recommendations_match_exhaustive_scoring(spark):
    rng = Random(2)
    titles = [f"title {n:02d}" for n in range(70)]
    popularity = [1 / (n + 1) for n in range(len(titles))]
    baskets = {
        f"buyer {n}": set(rng.choices(titles, popularity, k=n % 6 + 1 if n else 150))
        for n in range(300)
    }
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in product(basket, basket)
    )

    def get_top_titles(basket):
        def sort_key(title):
            confidence = max(
                max(pair_counts[item, title] - 1, 0)
                / (pair_counts[item, item] + SHRINKAGE)
                for item in basket
            )
            return -confidence, -pair_counts[title, title], title

        return sorted({title for title, _ in pair_counts} - basket, key=sort_key)[:5]

    purchases = enumerate(
        (email, title) for email, basket in baskets.items() for title in basket
    )
    history_df = make_df(
        spark,
        "line_no bigint, email string, good_title string",
        [(n, *row) for n, row in purchases],
    )
    expected = [
        (email, *ranked_title)
        for email, basket in baskets.items()
        for ranked_title in enumerate(get_top_titles(basket), 1)
    ]
    assert_rows_equal(recommend(history_df), expected)


def test_partition_count_scales_with_pair_and_candidate_counts(spark, monkeypatch):
    def get_partition_count(df, column):
        return int(
            re.search(
                rf"hashpartitioning\({column}#.*, (\d+)\), REPARTITION_BY_NUM",
                get_executed_plan(df),
            )[1]
        )

    rng = Random(3)
    purchases = [
        (f"buyer {n}", f"title {title}")
        for n in range(20)
        for title in rng.sample(range(20), 10)
    ]
    history_df = make_df(
        spark,
        "line_no bigint, email string, good_title string",
        [(n, *r) for n, r in enumerate(purchases)],
    )
    expected = collect_sorted(recommend(history_df))
    monkeypatch.setattr("feedmill.plans.goods.recommendations._TASK_CANDIDATES", 200)
    monkeypatch.setattr("feedmill.operators.cooccurrence._TASK_PAIRS", 100)
    recommendations_df = recommend(history_df)
    assert get_partition_count(recommendations_df, "buyer_no") >= 20
    assert (
        get_partition_count(
            find_frequent_pairs(history_df.toDF("row_id", "basket", "item")),
            "basket_id",
        )
        == 10
    )
    assert_rows_equal(recommendations_df, expected)


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(spark):
    purchases = [
        ("all", "x"),
        ("all", "y"),
        ("all", ""),
        ("one", "x"),
        ("one", "x"),
        ("two", "x"),
        ("two", "y"),
    ]
    rows = [
        (n, email, datetime(2020, 1, 1), title)
        for n, (email, title) in enumerate(purchases)
    ]
    history_df = make_df(
        spark,
        "line_no bigint, email string, date timestamp_ntz, good_title string",
        rows,
    )
    assert_rows_equal(
        recommend(history_df), [("one", 1, "y"), ("one", 2, ""), ("two", 1, "")]
    )
