"""Tests for fuzzy title matching, audit sampling, key overlap and anomaly scoring."""

from collections import Counter
from datetime import datetime
from math import ceil, sqrt
from random import Random

import pandas as pd
import pytest

from feedmill import queries
from feedmill.plans.audit.anomalies import score_orders
from tests.brute_force import edit_distance, first_per_id
from tests.helpers import (
    assert_rows_equal,
    make_table_df,
    collect_sorted,
    read_table_rows,
)


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_title_suggestions_match_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    names = {
        good["name"]
        for good in first_per_id(read_table_rows(data_dir, "shop_goods"), "row_no")
    } - {None}
    title_counts = Counter(
        line["good_title"] for line in read_table_rows(data_dir, "order_feed")
    )
    expected = []
    for title in set(title_counts) - names - {None}:
        norm_title = title.strip(" ").lower()
        norm_names = ((name.strip(" ").lower(), name) for name in names)
        candidates = [
            (edit_distance(norm_title, norm_name), name)
            for norm_name, name in norm_names
            if abs(len(norm_name) - len(norm_title)) <= 2
        ]
        distance, name = min(
            (candidate for candidate in candidates if candidate[0] <= 2),
            default=(None, None),
        )
        expected.append((title, title_counts[title], name, distance))
    assert_rows_equal(queries.goods_title_fuzzy_match(spark, data_dir), expected)


def test_audit_sample_represents_every_stratum(spark, large_data_dir):
    def group_by_stratum(orders):
        return dict(
            list(
                orders.groupby(
                    [orders.date.astype(str).str[:7], orders.payment_status.astype(str)]
                )
            )
        )

    published_strata = group_by_stratum(
        pd.DataFrame(read_table_rows(large_data_dir, "order_target"))
    )
    sample_strata = group_by_stratum(
        queries.orders_audit_sample(spark, large_data_dir).toPandas()
    )
    assert sample_strata.keys() == published_strata.keys()
    for stratum, sample in sample_strata.items():
        population = published_strata[stratum]
        assert (
            len(sample)
            == population.uuid.isin(sample.uuid).sum()
            == ceil(len(population) / 100)
        )
        for column in ("total_price", "date"):
            for value in sample[column].dropna():
                cdf_diff = (sample[column] <= value).mean() - (
                    population[column] <= value
                ).mean()
                assert abs(cdf_diff) <= 2.5 / sqrt(len(sample))


@pytest.mark.parametrize("tables", ["empty_dir", "odd_dir", "large_data_dir"])
def test_key_overlap_is_within_five_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)

    def read_distinct_keys(table, column):
        return {row[column] for row in read_table_rows(data_dir, table)} - {None}

    keys_by_link = {
        "customers": (
            read_distinct_keys("order_feed", "email"),
            read_distinct_keys("shop_customers", "email"),
        ),
        "goods": (
            read_distinct_keys("order_feed", "good_title"),
            read_distinct_keys("shop_goods", "name"),
        ),
        "payments": (
            read_distinct_keys("order_feed", "uuid"),
            read_distinct_keys("payment_feed", "uuid"),
        ),
    }
    actual = collect_sorted(queries.approx_key_overlap(spark, data_dir))
    assert [row[0] for row in actual] == list(keys_by_link)
    for link, left_count, right_count, shared_count in actual:
        left_keys, right_keys = keys_by_link[link]
        assert (left_count, right_count) == pytest.approx(
            (len(left_keys), len(right_keys)), rel=0.05
        )
        assert shared_count == pytest.approx(
            len(left_keys & right_keys), abs=0.05 * len(left_keys | right_keys)
        )


def test_flags_injected_anomalies_but_not_recurring_buyer_behavior(spark):
    # All buyers and orders are synthetic.
    rng = Random(1)

    def make_order(buyer=None, title="tea", amount=None, hour=None, day=1):
        return {
            "email": f"{buyer or rng.randrange(50)}@example.com",
            "good_title": title,
            "amount": amount or rng.choice([1, 1, 2, 3]),
            "date": datetime(2020, 1, day, hour or rng.randrange(9, 21)),
            "seen_at": datetime(2020, 1, 2),
        }

    anomalies = [
        ("amount", make_order(amount=400)),
        ("amount", make_order(amount=-1)),
        ("price", make_order(title="piano")),
        ("price", make_order(title="mispriced")),
        ("timing", make_order(hour=4)),
        ("timing", make_order(day=9)),
    ]
    normal_orders = [make_order(title=rng.choice(["tea", "jam"])) for _ in range(6000)]
    normal_orders += [make_order("wholesaler", amount=400) for _ in range(12)] + [
        make_order("owl", hour=2) for _ in range(12)
    ]
    normal_orders += [{}, make_order(title="unlisted")]
    lines = (
        {"line_no": n, **row}
        for n, row in enumerate([*(row for _, row in anomalies), *normal_orders])
    )
    listings = [
        (1, "tea", 10.0),
        (2, "jam", 15.0),
        (3, "piano", 9000.0),
        (4, "mispriced", 12.0),
        (4, "mispriced", 1.2),
    ]
    goods = (
        dict(zip(("row_no", "id", "name", "price"), (n, *row)))
        for n, row in enumerate(listings)
    )

    scored = score_orders(
        make_table_df(spark, "order_feed", lines),
        make_table_df(spark, "shop_customers", []),
        make_table_df(spark, "shop_goods", goods),
    ).toPandas()
    assert (
        len(scored) == len(anomalies) + len(normal_orders)
        and scored.score.notna().all()
    )
    flagged = scored[scored.needs_review].sort_values("line_no")
    assert list(zip(flagged.line_no, flagged.reason)) == [
        (n, reason) for n, (reason, _) in enumerate(anomalies)
    ]


def test_all_supplied_orders_are_scored_with_low_flag_rate(spark, data_dir):
    orders = first_per_id(read_table_rows(data_dir, "order_feed"), "line_no")
    scored = (
        queries.order_anomaly_scores(spark, data_dir).toPandas().set_index("line_no")
    )
    assert sorted(scored.index) == sorted(order["line_no"] for order in orders)
    invalid_amount_lines = [
        order["line_no"]
        for order in orders
        if order["amount"] is not None and order["amount"] <= 0
    ]
    assert (
        invalid_amount_lines
        and scored.needs_review[invalid_amount_lines].all()
        and scored.needs_review.mean() < 0.1
    )
    assert (
        scored.score[scored.needs_review].min()
        >= scored.score[~scored.needs_review].max()
    )
