"""Tests for service rankings and the demand forecast."""

import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from feedmill import queries
from feedmill.cli import main
from feedmill.operators.spelling import _compute_name_weights
from feedmill.plans.services.forecast import forecast_demand
from feedmill.plans.services.rankings import (
    find_frequent_services,
    rank_resolved_services,
)
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    make_table_df,
    collect_sorted,
    make_df,
    read_table_rows,
    write_data_folder,
)

START = date(2020, 5, 24)


def test_top_services_breaks_ties_by_code_point_with_nulls_last(
    spark, tmp_path, capsys
):
    names = [None, "😀", "\uffff", *"hgfedcbZ", "h"]
    data_dir = write_data_folder(
        tmp_path / "data", service_orders=[{"service_name": name} for name in names]
    )
    assert (
        main(["query", "top_services", data_dir, f"--output={tmp_path / 'top'}"]) == 0
    )
    expected = [
        (rank, name, 1 + (name == "h"))
        for rank, name in enumerate("hZbcdefg\uffff😀", 1)
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "top")), expected)
    assert main(["list"]) == 0 and "top_services: The ten" in capsys.readouterr().out


def test_variants_and_typos_resolve_to_canonical_service(spark):
    # The names are synthetic, and two contain intentional typos.
    counts = {
        "Boat permit": 30,
        "BOAT  permit ": 2,
        "Boat pemit": 1,
        "Boat pwrmit": 1,
        "Goat permit": 3,
    }
    counts |= {None: 9, " ": 1}
    counts |= {
        f"{subject} {service_type}": 5
        for subject in ("Boat", "Goat")
        for service_type in ("licence", "tax")
    }
    requests_df = make_table_df(
        spark,
        "service_orders",
        ({"service_name": name} for name in Counter(counts).elements()),
    )
    tied_rows = [(name, 5, 0, 1, 2) for name, count in counts.items() if count == 5]
    assert_rows_equal(
        rank_resolved_services(requests_df),
        [("Boat permit", 34, 4, 4, 1), *tied_rows, ("Goat permit", 3, 0, 1, 6)],
    )


def test_exploded_characters_omit_full_name_and_are_not_broadcast(spark):
    usage_df = make_df(
        spark,
        "name string, context string, uses bigint",
        [("long " * 200, "", 1), ("short", "", 2)],
    )
    plan = get_executed_plan(_compute_name_weights(usage_df))
    assert set(
        re.findall(
            r"Generate explode\(regexp_extract_all.*\), \[(\w+)#\w+\], false", plan
        )
    ) == {"name_id"}
    assert "BuildLeft" not in plan


def test_name_resolution_merges_typos_and_preserves_request_count(spark, data_dir):
    name_counts = Counter(
        filter(
            None,
            (
                row["service_name"]
                for row in read_table_rows(data_dir, "service_orders")
            ),
        )
    )
    ranking_pdf = queries.services_resolved_ranking(spark, data_dir).toPandas()
    assert (ranking_pdf.orders.sum(), ranking_pdf.spellings.sum()) == (
        name_counts.total(),
        len(name_counts),
    )
    assert (
        ranking_pdf.orders - ranking_pdf.stray_orders
        == ranking_pdf.service_name.map(name_counts)
    ).all()
    assert len(ranking_pdf) < len(
        {" ".join(name.lower().split()) for name in name_counts}
    )
    assert ranking_pdf.stray_orders.sum() < 0.1 * name_counts.total()


def test_finds_frequent_services_when_cardinality_exceeds_sketch_capacity(spark):
    case_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 198 = 1 THEN 'just above' WHEN id % 252 = 2 THEN 'below'"
    requests_df = spark.range(300_000).selectExpr(
        f"{case_expr} ELSE string(id) END AS service_name"
    )
    approx_counts = dict(collect_sorted(find_frequent_services(requests_df)))
    assert approx_counts == pytest.approx({"hot": 100_000, "just above": 1516}, abs=300)


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_approx_top_services_matches_exact_counts_within_tolerance(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_counts = Counter(
        row["service_name"] for row in read_table_rows(data_dir, "service_orders")
    )
    del exact_counts[None]
    approx_counts = dict(collect_sorted(queries.approx_top_services(spark, data_dir)))
    assert {
        name for name, n in exact_counts.items() if n >= 0.005 * exact_counts.total()
    } <= approx_counts.keys()
    assert approx_counts.keys() <= {
        name for name, n in exact_counts.items() if n >= 0.004 * exact_counts.total()
    }
    assert approx_counts == pytest.approx(
        {name: exact_counts[name] for name in approx_counts},
        abs=0.001 * exact_counts.total(),
    )


def test_excludes_service_below_frequency_threshold(spark):
    requests_df = spark.range(300).selectExpr(
        "if(id = 0, 'rare', 'usual') AS service_name"
    )
    assert_rows_equal(find_frequent_services(requests_df), [("usual", 299)])


def test_forecast_outperforms_four_week_mean_baseline(spark, large_data_dir):
    daily_counts = Counter()
    training_counts = Counter()
    recent_counts = Counter()
    for row in read_table_rows(large_data_dir, "service_orders"):
        if row["service_name"] is not None and row["ordered_at"]:
            name, day = row["service_name"], row["ordered_at"].date()
            daily_counts[name, day] += 1
            training_counts[name] += day < START
            recent_counts[name] += START - timedelta(28) <= day < START

    forecast_rows = collect_sorted(
        queries.service_demand_forecast(spark, large_data_dir)
    )
    expected_keys = [
        (name, START + timedelta(n))
        for name in sorted(training_counts)
        if training_counts[name] >= 20
        for n in range(14)
    ]
    assert [row[:3] for row in forecast_rows] == [
        (*key, daily_counts[key]) for key in expected_keys
    ]
    assert all(0 <= forecast < 1e9 for *_, forecast in forecast_rows)
    squared_error = sum(
        (count - forecast) ** 2 for _, _, count, forecast in forecast_rows
    )
    assert squared_error <= 0.7 * sum(
        (count - recent_counts[name] / 28) ** 2 for name, _, count, _ in forecast_rows
    )


def test_forecast_captures_weekly_seasonality_without_holdout_leakage(spark):
    def get_request_count(day):
        return 500 if day >= START else 4 if day.weekday() >= 5 else 20

    days = [START + timedelta(offset) for offset in range(-56, 3)]
    timestamps = (
        datetime(day.year, day.month, day.day)
        for day in days
        for _ in range(get_request_count(day))
    )
    requests_df = make_table_df(
        spark,
        "service_orders",
        [
            {},
            *(
                {"service_name": "", "ordered_at": timestamp}
                for timestamp in timestamps
            ),
        ],
    )
    forecast_rows = collect_sorted(
        forecast_demand(requests_df, START), "order_day", "forecast"
    )
    assert len(forecast_rows) == 14
    for day, forecast in forecast_rows:
        assert forecast == pytest.approx(
            get_request_count(day - timedelta(14)), rel=0.05
        )
