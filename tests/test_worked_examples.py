"""Tests that compare reports on a small synthetic dataset with hand-calculated results."""

import json
from datetime import date, datetime
from math import log

import pytest

from feedmill import queries
from tests.helpers import assert_rows_equal, make_uuid, write_data_folder

JAN = date(2020, 1, 1)
FEB = date(2020, 2, 1)
MAR = date(2020, 3, 1)
BORN = date(1985, 1, 1)
IN_JAN = datetime(2020, 1, 9)
IN_FEB = datetime(2020, 2, 9)
IN_MAR = datetime(2020, 3, 9)
UUIDS = [make_uuid(number) for number in range(10)]


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_timestamp(day, hour=1):
    return datetime(2020, 4, day, hour)


def make_report(report_id, region_id, population, cases):
    """Build a region report, using the first digit of the two-digit `report_id` as its fetch ID and day."""
    return {
        "report_id": report_id,
        "fetch_id": report_id // 10,
        "fetched_at": make_timestamp(report_id // 10),
        "region_id": region_id,
        "info": {"name": f"region {region_id}", "population": population},
        "dates": [f"d{n}" for n in range(len(cases))],
        "cases": [{"v": value} for value in cases],
    }


# Order 2 matches two customers by email and two products by title, so the joins fan out to four dataset rows.
TABLES = {
    "order_feed": table(
        "line_no seen_at id uuid good_title date amount email",
        (1, make_timestamp(1), 1, UUIDS[1], "tea", IN_JAN, 2, "one"),
        (2, make_timestamp(1), 2, UUIDS[2], "mug", IN_JAN, 3, "two"),
        (3, make_timestamp(1), 1, UUIDS[1], "tea", IN_JAN, 9, None),
        (4, make_timestamp(2), 3, UUIDS[3], "tea", IN_MAR, 1, "one"),
        (5, make_timestamp(2), 4, UUIDS[4], "mug", IN_FEB, 1, "one"),
        (6, make_timestamp(2), 5, UUIDS[5], "tea", IN_MAR, 1, "one"),
        (7, make_timestamp(2), 6, UUIDS[6], "tea", IN_MAR, 1, "nobody"),
        (8, make_timestamp(2), 7, UUIDS[7], "renamed", IN_MAR, 1, "one"),
    ),
    "payment_feed": table(
        "entry_no seen_at uuid success",
        (1, make_timestamp(1, 5), UUIDS[1], False),
        (2, make_timestamp(1), UUIDS[2], True),
        (3, make_timestamp(1), UUIDS[3], True),
        (4, make_timestamp(3), UUIDS[1], True),
        (5, make_timestamp(3), UUIDS[4], False),
        (6, make_timestamp(3), UUIDS[6], True),
        (7, make_timestamp(3), UUIDS[7], None),
        (8, make_timestamp(3), UUIDS[9], True),
    ),
    "shop_customers": table(
        "id email birth_date",
        (1, "one", BORN),
        (2, "two", BORN),
        (3, "two", None),
        (4, "", None),
    ),
    "shop_goods": table(
        "row_no id name price",
        (1, 1, "tea", 1.5),
        (2, 2, "mug", 4.0),
        (3, 3, "mug", 6.0),
        (4, 1, "renamed", 1.0),
    ),
    "order_target": table(
        "uuid age amount total_price",
        (UUIDS[1], 35, 2, 3.004),
        (UUIDS[2], 0, 0, 0.0),
        (UUIDS[3], 34, 1, None),
    ),
    "region_reports": [
        make_report(10, 1, 200_000, [1, 3]),
        make_report(20, 1, 200_000, [1, 2, 4, 8, 16, 32, 64, 128]),
        make_report(21, 2, 1000, [None, 9, None, 7]),
        make_report(22, 3, 30_000_000, [1, 12]),
    ],
    "service_orders": table(
        "order_id service_name ordered_at received_at",
        (1, "b", IN_JAN, datetime(2020, 1, 9, 5)),
        (1, "b", IN_JAN, IN_FEB),
        (2, "a", IN_JAN, datetime(2020, 1, 11)),
        (3, "a", IN_FEB, None),
        (4, None, IN_FEB, None),
    ),
    "portal_pages": table(
        "page_id dataset_id body",
        (
            1,
            5,
            json.dumps([{"Cells": {"X": 1, "x": None}}, {"Cells": {"X": None}}, {}]),
        ),
        (2, 5, '[{"Cells": {"Y": 1}}'),
    ),
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("example"), **TABLES)


def test_redelivered_requests_are_deduplicated_by_earliest_arrival(spark, example_dir):
    delays_df = queries.feed_arrival_delays(spark, example_dir).filter(
        "feed = 'services'"
    )
    assert_rows_equal(delays_df, [("services", JAN, 2, 2, 1, 0, 0, 48)])
