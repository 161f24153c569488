"""Consistency checks: detect revisions between fetches and reconcile country totals with their regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedmill.operators.dedup import keep_last
from feedmill.operators.joins import lookup_join
from feedmill.operators.sequences import with_lag_columns
from feedmill.plans.regions.series import MAX_REGION_POPULATION
from feedmill.sources.tables import read_table

_SERIES = ("cases", "cured", "deaths")

# Each report holds four arrays, so a window partition fits far fewer reports than flat rows.
_REPORTS_PER_WINDOW = 2_000


def find_revisions(reports: DataFrame) -> DataFrame:
    """Find values that changed since the region's previous report, matching on date label and series.

    Duplicate labels use their first occurrence. Missing values are not revisions. Reports are paired
    before exploding, so individual values are never shuffled.
    """
    series_arrays = reports.selectExpr(
        "report_id",
        "region_id",
        "fetched_at",
        "dates",
        *(f"{name}.v AS {name}" for name in _SERIES),
    )
    with_previous = with_lag_columns(
        series_arrays,
        "region_id",
        ["fetched_at", "report_id"],
        ["dates", *_SERIES],
        block_rows=_REPORTS_PER_WINDOW,
    )
    stack_args = ", ".join(
        f"'{name}', get({name}_back1, old_pos), get({name}, pos)" for name in _SERIES
    )
    return (
        with_previous.filter("dates_back1 IS NOT NULL")
        .selectExpr("*", "posexplode(dates) AS (pos, date)")
        .selectExpr("*", "int(array_position(dates_back1, date)) - 1 AS old_pos")
        .selectExpr(
            "*",
            f"stack({len(_SERIES)}, {stack_args}) AS (series, old_value, new_value)",
        )
        .filter(
            "if(old_value != new_value, array_position(dates, date) = pos + 1, false)"
        )
        .select("report_id", "date", "series", "region_id", "old_value", "new_value")
    )


def find_total_mismatches(reports: DataFrame) -> DataFrame:
    """Find positions where a country's case total differs from the sum over regions in the same fetch."""
    case_counts = (
        keep_last(reports, ["fetch_id", "region_id"], ["report_id"])
        .selectExpr(
            "report_id",
            "fetch_id",
            "info.population",
            "posexplode(cases.v) AS (pos, value)",
        )
        .filter("value IS NOT NULL")
    )
    region_sums = (
        case_counts.filter(f"population <= {MAX_REGION_POPULATION}")
        .groupBy("fetch_id", "pos")
        .agg(expr("sum(value) AS region_cases"), expr("count(*) AS regions"))
    )
    return (
        lookup_join(
            case_counts.filter(f"population > {MAX_REGION_POPULATION}"),
            region_sums,
            ["fetch_id", "pos"],
            "left",
        )
        .selectExpr(
            "report_id",
            "pos",
            "fetch_id",
            "value AS total_cases",
            "coalesce(region_cases, 0) AS region_cases",
            "coalesce(regions, 0) AS regions",
        )
        .filter("total_cases != region_cases")
    )


def regional_snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical values that the source revised between consecutive fetches of a region."""
    return find_revisions(read_table(spark, data_dir, "region_reports"))


def regional_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country totals that differ from the sum of their regions. The export omits country totals."""
    return find_total_mismatches(read_table(spark, data_dir, "region_reports"))
