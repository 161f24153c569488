"""Tests for the payment failure model and order value quantiles."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from feedmill import queries
from feedmill.plans.orders.dataset import OrderInputs
from feedmill.plans.payments.risk import score_payments
from tests.brute_force import first_per_id
from tests.helpers import make_table_df, collect_sorted, query_duckdb, read_table_rows


def test_risk_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, large_data_dir
):
    status_sql = "SELECT uuid, success FROM result WHERE uuid IS NOT NULL"
    success_by_uuid = dict(query_duckdb(large_data_dir, "latest_payments", status_sql))
    expected = [
        (order["line_no"], not success_by_uuid[order["uuid"]])
        for order in first_per_id(
            read_table_rows(large_data_dir, "order_feed"), "line_no"
        )
        if order["date"]
        and order["date"] >= datetime(2020, 5, 1)
        and success_by_uuid.get(order["uuid"]) is not None
    ]
    scored = queries.payment_failure_model(spark, large_data_dir).toPandas()
    assert sorted(zip(scored.line_no, scored.failed)) == sorted(expected)
    assert scored.risk.between(0, 1).all()

    failure_count = scored.failed.sum()
    roc_auc = (scored.risk.rank()[scored.failed].mean() - (failure_count + 1) / 2) / (
        len(scored) - failure_count
    )
    assert roc_auc >= 0.62
    assert scored.risk.mean() == pytest.approx(scored.failed.mean(), abs=0.05)


@pytest.mark.parametrize("later_success", [True, False])
def test_holdout_label_does_not_leak_into_training_via_shared_uuid(
    spark, later_success
):
    orders = [
        ("early", datetime(2020, 1, 1)),
        ("shared", datetime(2020, 1, 1)),
        ("shared", datetime(2020, 9, 1)),
    ]
    order_lines = (
        {"line_no": n, "id": n, "uuid": uuid, "date": ordered_at}
        for n, (uuid, ordered_at) in enumerate(orders)
    )
    outcomes = [("early", True), ("shared", later_success)]
    payments = (
        {"entry_no": n, "uuid": uuid, "success": success}
        for n, (uuid, success) in enumerate(outcomes)
    )
    inputs = OrderInputs.from_feeds(
        make_table_df(spark, "order_feed", order_lines),
        make_table_df(spark, "payment_feed", payments),
        make_table_df(spark, "shop_customers", []),
        make_table_df(spark, "shop_goods", []),
    )
    assert collect_sorted(score_payments(inputs, datetime(2020, 5, 1))) == [
        (2, not later_success, 0.0)
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "large_data_dir"])
def test_order_value_quantiles_are_observed_values_within_rank_tolerance(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    grouped_sql = """SELECT date_trunc('month', date)::DATE, payment_status, list(total_price ORDER BY total_price)
                 FROM result WHERE date IS NOT NULL AND total_price IS NOT NULL GROUP BY ALL"""
    groups = {
        (month, status): values
        for month, status, values in query_duckdb(
            data_dir, "orders_dataset", grouped_sql
        )
    }
    actual = collect_sorted(queries.approx_order_value_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for month, status, order_count, *quantiles in actual:
        values = groups[month, status]
        assert order_count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - probability * order_count) for rank in ranks)
                <= 0.005 * order_count + 1
            )
