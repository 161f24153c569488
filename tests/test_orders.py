"""Tests for the orders job against hand-computed results, from raw files to the published table."""

import json
from datetime import date, datetime

import pytest

from feedmill import queries
from feedmill.plans.orders.dataset import build_dataset
from feedmill.plans.orders.rebuild import backfill
from feedmill.storage import Folder
from tests.helpers import (
    Stopped,
    assert_rows_equal,
    make_table_df,
    collect_sorted,
    query_duckdb,
    inject_failure,
    read_table_rows,
    make_uuid,
)
from tests.odd_rows import HEADER

# All shop, buyer and order data is synthetic.
RUN_TIMES = [datetime(2020, 6, 7, hour) for hour in (1, 5, 9, 13)]
CUSTOMERS = [
    {"id": 1, "email": "a@example.com", "birth_date": date(1990, 6, 8)},
    {"id": 2},
]
GOODS = [
    {"row_no": 1, "id": 1, "name": "Чай", "price": 0.125},
    {"row_no": 2, "id": 1, "name": "Чай", "price": 9.0},
]


def make_order_line(line_no, order_id, **overrides):
    order = {
        "id": order_id,
        "uuid": make_uuid(order_id),
        "good_title": "Чай",
        "amount": 3,
        "email": "a@example.com",
    }
    return {"line_no": line_no, **order, **overrides}


def make_payment_entry(entry_no, order_id, success):
    return {"entry_no": entry_no, "uuid": make_uuid(order_id), "success": success}


def make_input_dfs(spark, order_lines, payments):
    table_names = ("order_feed", "payment_feed", "shop_customers", "shop_goods")
    return [
        make_table_df(spark, name, rows)
        for name, rows in zip(table_names, (order_lines, payments, CUSTOMERS, GOODS))
    ]


def make_order_csv(*orders):
    """Return CSV text with a header and one record per `(id, uuid number, amount)` tuple."""
    records = (
        f"{id_},{make_uuid(n)},Чай,2020-06-01 10:00:00,{amount},Имя,a@example.com"
        for id_, n, amount in orders
    )
    return "\n".join([HEADER, *records])


def test_deduplicates_before_joins_and_keeps_failed_payments(spark):
    order_lines = [
        make_order_line(1, 1),
        make_order_line(2, 1, amount=9),
        make_order_line(3, 2, email="b@example.com"),
        make_order_line(4, 2),
        make_order_line(5, 3),
    ]
    order_lines += [
        make_order_line(6, 4, email=None),
        make_order_line(7, 5, good_title="чай"),
    ]
    payments = [
        make_payment_entry(1, 1, True),
        make_payment_entry(9, 1, False),
        make_payment_entry(2, 2, True),
        make_payment_entry(3, 4, True),
        make_payment_entry(4, 5, True),
    ]
    result_df = build_dataset(
        *make_input_dfs(spark, order_lines, payments), RUN_TIMES[0]
    )
    assert_rows_equal(
        result_df, [(make_uuid(1), None, 30, "Чай", None, False, 0.38, 3)]
    )


def outcome(report):
    return (
        report.outcome,
        report.failed_inputs,
        report.inserted,
        report.changed,
        report.target_rows,
    )


def test_guarded_publish_reports_reconcile_with_published_table(spark, data_dir):
    reports = (
        queries.orders_publish_guarded(spark, data_dir).orderBy("run_at").collect()
    )
    input_run_times = {
        row["run_at"]
        for name in ("order_files", "payment_docs")
        for row in read_table_rows(data_dir, name)
    }
    assert [report.run_at for report in reports] == sorted(input_run_times)
    insert_counts_sql = "SELECT last_modified_at, count(*) FROM result ANTI JOIN order_target USING (uuid) GROUP BY ALL"
    insert_counts = dict(query_duckdb(data_dir, "orders_publish", insert_counts_sql))
    row_count = len(read_table_rows(data_dir, "order_target"))
    for report in reports:
        row_count += report.inserted
        assert (report.inserted, report.target_rows) == (
            insert_counts.get(report.run_at, 0),
            row_count,
        )
        assert (
            (report.outcome == "alerted")
            == (report.alert is not None)
            == (report.failed_inputs is not None)
        )


def test_resumed_backfill_completes_interrupted_write(spark, folder):
    def make_target_df(*months):
        rows = (
            {"uuid": make_uuid(n), "last_modified_at": datetime(2020, month, 9)}
            for n, month in enumerate(months)
        )
        return make_table_df(spark, "order_target", rows)

    with inject_failure(Folder, "move_to", at_call=3), pytest.raises(Stopped):
        backfill(make_target_df(1, 2, 3), folder)
    assert folder.names() == ["month=2020-01-01"]
    for _ in range(2):
        assert_rows_equal(
            backfill(make_target_df(3, 3, 1), folder),
            collect_sorted(make_target_df(1, 2, 3)),
        )
