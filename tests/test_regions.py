"""Tests for the regional statistics export from raw files and the case forecast."""

import csv
import json
from datetime import date
from itertools import count

import pytest

from feedmill import queries
from feedmill.cli import main
from feedmill.plans.regions.export import SeriesExporter
from feedmill.plans.regions.forecast import backtest_last_week
from feedmill.storage import Folder
from tests.helpers import (
    Stopped,
    assert_rows_equal,
    make_table_df,
    collect_sorted,
    query_duckdb,
    inject_failure,
)


def make_series(*values):
    return [{"v": value} for value in values]


def make_region(name, cases, population=1000, **extra_fields):
    return {
        "info": {"name": name, "population": population},
        "cases": make_series(*cases),
        "cured": make_series(0, 1),
        **extra_fields,
    }


def make_document(dates, *regions):
    return json.dumps(
        {"russia_stat_struct": {"dates": list(dates), "data": dict(enumerate(regions))}}
    )


@pytest.fixture
def land(tmp_path):
    def write_document(doc_id, feed_id, day, body):
        partition_dir = (
            tmp_path
            / "docs"
            / f"feed_id={feed_id}"
            / f"fetched_at=2020-06-0{day} 06%3A00%3A00"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"{doc_id}.json").write_text(body)

    return write_document


@pytest.fixture
def export(folder):
    return SeriesExporter((folder / "docs").path, folder / "export")


def test_export_aligns_series_with_dates_and_drops_totals(land, export, tmp_path):
    total_region = {"info": {"name": "total", "population": 25_000_001}}
    long_series_region = make_region(
        " long ", [1, 2, 3, 4], population=25_000_000, deaths=make_series(7)
    )
    land(
        1,
        1,
        1,
        make_document(
            "cab", long_series_region, make_region("", [5, 6], deaths=[]), total_region
        ),
    )
    path_args = [f"--documents={export.source}", f"--folder={export.folder.path}"]
    assert main(["export-series", *path_args, "--run-date=2020-06-01"]) == 0

    expected = [
        (1, "c", 1, 0, 7, " long "),
        (1, "a", 2, 1, None, " long "),
        (1, "b", 3, None, None, " long "),
    ]
    expected += [
        (1, "c", 5, 0, 0, ""),
        (1, "a", 6, 1, 0, ""),
        (1, "b", None, None, None, ""),
    ]
    assert_rows_equal(export.read_current(), expected)
    assert_rows_equal(
        export.read_snapshots(), [(date(2020, 6, 1), *row) for row in expected]
    )
    files = sorted((tmp_path / "export" / "current").glob("*.csv"))
    assert [
        row["date"]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ] == list("aabbcc")


def test_invalid_document_is_reported_without_overwriting_existing_rows(land, export):
    land(1, 1, 1, make_document("a", make_region("old", [1])))
    land(2, 2, 1, make_document("a", make_region("old", [1])))
    export.write_current()
    land(1, 1, 1, make_document("a", make_region("no cases", [])))
    land(3, 2, 2, make_document("a", make_region("new", [1])))
    land(4, 2, 3, "<html>")
    export.write_current()
    assert collect_sorted(export.read_current(), "feed_id", "region") == [
        (1, "old"),
        (2, "new"),
    ]
    assert collect_sorted(export.read_invalid(), "doc_id", "verdict") == [
        (1, "no_series"),
        (4, "unreadable"),
    ]

    land(5, 1, 4, make_document("a", make_region("repaired", [1])))
    export.write_current(since=date(2020, 6, 4))
    assert collect_sorted(export.read_current(), "feed_id", "region") == [
        (1, "repaired"),
        (2, "new"),
    ]
    assert export.read_invalid().isEmpty()


def test_rerun_overwrites_one_date_and_failed_rerun_changes_nothing(land, export):
    def collect_snapshots():
        return collect_sorted(
            export.read_snapshots().selectExpr(
                "day(snapshot_date)", "feed_id", "region"
            )
        )

    for doc_id, feed_id, day in [(1, 1, 1), (2, 1, 2), (3, 2, 2), (4, 1, 3)]:
        land(doc_id, feed_id, day, make_document("a", make_region("old", [1])))
    export.write_snapshots()
    initial_snapshots = collect_snapshots()

    land(5, 1, 1, make_document("a", make_region("not asked for", [1])))
    land(6, 1, 2, make_document("ab", make_region("new", [1])))
    land(7, 1, 3, make_document("a"))
    with inject_failure(Folder, "move_to"), pytest.raises(Stopped):
        export.write_snapshots(date(2020, 6, 2))
    assert collect_snapshots() == initial_snapshots

    export.write_snapshots(date(2020, 6, 2))
    export.write_snapshots(date(2020, 6, 3))
    assert collect_snapshots() == [
        (1, 1, "old"),
        (2, 1, "new"),
        (2, 1, "new"),
        (2, 2, "old"),
    ]


@pytest.mark.parametrize("runs", [1, 2])
def test_snapshot_rows_per_task_are_bounded(land, export, monkeypatch, runs):
    body = make_document("abc", make_region("any", [1, 2, 3]))
    monkeypatch.setattr("feedmill.plans.regions.documents._TASK_BYTES", 2 * len(body))
    for feed_id in range(24):
        land(feed_id, feed_id, 1, body)
    for _ in range(runs):
        export.write_snapshots()
    files_df = export.read_snapshots().selectExpr("input_file_name() AS file")
    row_counts = [
        row_count for _, row_count in collect_sorted(files_df.groupBy("file").count())
    ]
    assert sum(row_counts) == 72 and max(row_counts) <= 18


def test_daily_run_does_not_reread_previous_day_documents(land, export):
    land(1, 1, 1, make_document("a", make_region("first day", [1])))
    export.run(date(2020, 6, 1))
    land(1, 1, 1, make_document("a", make_region("would be reread", [1])))
    land(2, 2, 2, make_document("a", make_region("second day", [1])))
    export.run(date(2020, 6, 2))
    assert collect_sorted(export.read_current(), "feed_id", "region") == [
        (1, "first day"),
        (2, "second day"),
    ]
    assert collect_sorted(export.read_snapshots(), "snapshot_date", "feed_id") == [
        (date(2020, 6, n), n) for n in (1, 2)
    ]


@pytest.mark.parametrize("name", ["current", "snapshot_date=2020-06-02"])
def test_rename_failure_during_directory_swap_preserves_all_feeds(
    land, export, monkeypatch, name
):
    original_rename = Folder._rename
    land(9, 9, 1, make_document("a", make_region("quiet feed", [1])))
    land(0, 0, 2, make_document("a", make_region("busy feed", [1])))
    export.run(date(2020, 6, 2))

    def rename_or_fail(source, destination):
        if name in (source.name, destination.name) and next(rename_counter) == fail_at:
            raise Stopped
        original_rename(source, destination)

    for fail_at in (1, 2, 3):
        land(fail_at - 1, fail_at - 1, 2, "spoilt after it was exported")
        land(fail_at, fail_at, 2, make_document("a", make_region("busy feed", [1])))
        rename_counter = count(1)
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(Folder, "_rename", rename_or_fail)
            export.run(date(2020, 6, 2))
        assert (9,) in collect_sorted(export.read_current(), "feed_id")
        export.run(date(2020, 6, 2))
    assert_rows_equal(export.read_current().select("feed_id"), zip([0, 1, 2, 3, 9]))
    assert_rows_equal(export.read_snapshots().select("feed_id"), zip([0, 1, 2, 3]))


def test_forecast_error_is_at_most_half_of_naive_baseline(spark, large_data_dir):
    last_known_cases = dict(
        query_duckdb(
            large_data_dir,
            "current_regions",
            """SELECT region_id, cases[-8].v FROM result
               WHERE len(cases) >= 28 AND list_count([day.v FOR day IN cases[-21:]]) = 21""",
        )
    )
    forecast_pdf = queries.regional_case_forecast(spark, large_data_dir).toPandas()
    assert sorted(zip(forecast_pdf.region_id, forecast_pdf.horizon)) == [
        (r, h) for r in sorted(last_known_cases) for h in range(1, 8)
    ]
    assert forecast_pdf.forecast.between(0, 1e12).all()
    naive_error = (
        (forecast_pdf.actual - forecast_pdf.region_id.map(last_known_cases)).abs().sum()
    )
    assert (forecast_pdf.actual - forecast_pdf.forecast).abs().sum() <= naive_error / 2


def test_forecast_extrapolates_linear_trend_without_holdout_leakage(spark):
    def run_backtest(holdout):
        histories = {
            1: range(0, 210, 10),
            2: [-4] * 21,
            3: [None] * 7 + [5] * 14,
            4: range(20),
        }
        reports = (
            {"region_id": region_id, "cases": make_series(*history, *holdout)}
            for region_id, history in histories.items()
        )
        return backtest_last_week(make_table_df(spark, "region_reports", reports)).drop(
            "actual"
        )

    expected = [
        row
        for h in range(1, 8)
        for row in [(1, h, 200.0 + 10 * h), (2, h, 0.0), (3, h, 5.0)]
    ]
    assert_rows_equal(run_backtest([0] * 7), expected)
    assert_rows_equal(run_backtest([10**9] * 7), expected)
