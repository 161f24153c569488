"""Flatten region entries, whose three cumulative series are aligned with `dates` by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr

from feedmill.functions.series import value_at, value_or_zero_at
from feedmill.operators.dedup import keep_last
from feedmill.operators.ranking import number_rows
from feedmill.sources.tables import read_table

# An entry with a larger population is a country total, not a region.
MAX_REGION_POPULATION = 25_000_000
SERIES_COLUMNS = ("date", "infected", "recovered", "dead", "region")


def current_regions(reports: DataFrame) -> DataFrame:
    """Return each region's latest report, unless it is a country total or has no population."""
    latest_reports = keep_last(reports, ["region_id"], ["fetched_at", "report_id"])
    return latest_reports.filter(f"info.population <= {MAX_REGION_POPULATION}")


def read_current_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_regions(read_table(spark, data_dir, "region_reports"))


def totals_at(pos: Column) -> dict[str, Column]:
    """Return the `infected`, `recovered` and `dead` columns at `pos`. A missing deaths series defaults to zeros."""
    return {
        "infected": value_at("cases", pos),
        "recovered": value_at("cured", pos),
        "dead": value_or_zero_at("deaths", pos, like="cases"),
    }


def explode_by_date(entries: DataFrame) -> DataFrame:
    """Explode each entry to one row per position `pos` in `dates` and add the series columns, without a shuffle.

    Date labels are not parsed. Series shorter than `dates` are padded with nulls, and longer ones are truncated.
    """
    exploded = entries.selectExpr("*", "posexplode(dates) AS (pos, date)")
    return exploded.withColumns({**totals_at(col("pos")), "region": col("info.name")})


def build_sorted_series(regions: DataFrame) -> DataFrame:
    """Flatten all regions and assign a `row_no` ordered by date, then region."""
    exploded = explode_by_date(regions).select("region_id", "pos", *SERIES_COLUMNS)
    return number_rows(
        exploded,
        [asc_nulls_last("date"), asc_nulls_last("region"), "region_id", "pos"],
        "row_no",
    )


def compute_daily_changes(regions: DataFrame) -> DataFrame:
    """Compute daily changes in the three totals, active cases, and the seven-day moving average of new cases."""
    previous_totals = totals_at(expr("pos - 1"))
    return explode_by_date(regions).select(
        "region_id",
        "pos",
        "date",
        *(
            (col(name) - previous).alias(f"new_{name}")
            for name, previous in previous_totals.items()
        ),
        expr("infected - recovered - dead AS active"),
        (new_cases_in_week() / 7).alias("week_average"),
    )


def new_cases_in_week() -> Column:
    """Return the case total minus the total seven positions earlier, for rows from `explode_by_date`."""
    return col("infected") - value_at("cases", expr("pos - 7"))


def repair_series(regions: DataFrame) -> DataFrame:
    """Return cumulative cases as `reported`, forward-filled (`filled`) and made non-decreasing (`repaired`).

    A decrease is treated as a correction to earlier days. Each window partition covers one entry's dates.
    """
    window_spec = "PARTITION BY region_id ORDER BY pos"
    return (
        explode_by_date(regions)
        .selectExpr("region_id", "pos", "date", "infected AS reported")
        .selectExpr(
            "*", f"coalesce(last(reported, true) OVER ({window_spec}), 0) AS filled"
        )
        .selectExpr("*", f"min(filled) OVER ({window_spec} DESC) AS repaired")
    )


def regional_series_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series of all regions as one table, with row numbers in date order."""
    return build_sorted_series(read_current_regions(spark, data_dir))


def regional_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily changes, active cases and a seven-day average from each region's cumulative totals."""
    return compute_daily_changes(read_current_regions(spark, data_dir))


def regional_series_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's case totals with nulls forward-filled and downward corrections applied retroactively."""
    return repair_series(read_current_regions(spark, data_dir))
