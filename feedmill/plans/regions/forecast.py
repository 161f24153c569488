"""Forecast each region's cumulative case count a week ahead.

Future cases are modelled as the current daily rate times a factor that depends on whether the rate is
rising or falling. The coefficients, one set per forecast horizon, are fitted jointly across all regions,
using the last observed week as the target and the preceding 14 days as input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from feedmill.plans.regions.series import read_current_regions
from feedmill.storage import materialize

HORIZON = 7
LOOKBACK = 14

_TERMS = (
    "rate",
    "rate * (rate - earlier_rate) / (rate + earlier_rate + 1)",
    "rate * (latest_rate - rate) / (latest_rate + rate + 1)",
)

# Regularization strength toward the constant-rate prior, in equivalent daily cases.
_PRIOR_WEIGHT = 5.0


def forecast_totals(regions: DataFrame) -> DataFrame:
    """Return one row per region and `horizon` (1 to 7 days ahead), with the cumulative case `forecast`.

    `regions` must have a `history` array of cumulative totals whose last 14 values are not null.
    """
    coefficients = _fit(regions)
    increment_exprs = ", ".join(
        " + ".join(f"{coef!r}D * terms[{i}]" for i, coef in enumerate(day_coefs))
        for day_coefs in coefficients
    )
    return (
        _add_model_terms(regions, f"slice(history, -{LOOKBACK}, {LOOKBACK})")
        .selectExpr(
            *regions.columns, f"posexplode(array({increment_exprs})) AS (day, gain)"
        )
        .selectExpr(
            *regions.columns,
            "day + 1 AS horizon",
            "greatest(element_at(history, -1) + greatest(gain, 0), 0) AS forecast",
        )
    )


def _add_model_terms(regions: DataFrame, lookback_expr: str) -> DataFrame:
    """Add the model's `terms`, computed from the 14 consecutive totals in `lookback_expr`."""
    return (
        regions.selectExpr("*", f"{lookback_expr} AS known")
        .selectExpr(
            "*",
            f"{_new_cases_expr('known', 0, 6)} / 6 AS earlier_rate",
            f"{_new_cases_expr('known', 6, 13)} / 7 AS rate",
            f"{_new_cases_expr('known', 10, 13)} / 3 AS latest_rate",
        )
        .selectExpr("*", f"array({', '.join(_TERMS)}) AS terms")
    )


def _new_cases_expr(totals_col: str, start: int, end: int) -> str:
    """Build SQL that sums daily increases between two positions. Decreases are corrections, not trend, so count as 0."""
    return (
        "("
        + " + ".join(
            f"greatest(double({totals_col}[{i + 1}]) - {totals_col}[{i}], 0)"
            for i in range(start, end)
        )
        + ")"
    )


def _fit(regions: DataFrame) -> list[list[float]]:
    """Fit by weighted least squares. Spark aggregates the normal equations to 30 values regardless of data size."""
    window_size = LOOKBACK + HORIZON
    training_df = regions.filter(
        f"array_size(array_compact(slice(history, -{window_size}, {window_size}))) = {window_size}"
    )
    increment_exprs = ", ".join(
        _new_cases_expr("week", 0, day + 1) for day in range(HORIZON)
    )
    sums = (
        _add_model_terms(training_df, f"slice(history, -{window_size}, {LOOKBACK})")
        .selectExpr(
            "rate", "terms", f"slice(history, -{HORIZON + 1}, {HORIZON + 1}) AS week"
        )
        .selectExpr(
            "rate",
            "terms",
            f"posexplode(concat(terms, array({increment_exprs}))) AS (column, value)",
        )
        .selectExpr(
            "column",
            "value / (rate + 1) AS weighted",
            "posexplode(terms) AS (row, term)",
        )
        .selectExpr("row", "column", "term * weighted AS product")
        .groupBy("row", "column")
        .sum("product")
    )
    num_terms = len(_TERMS)
    equations = np.zeros((num_terms, num_terms + HORIZON))
    equations[:, :num_terms] = _PRIOR_WEIGHT * np.eye(num_terms)
    equations[0, num_terms:] = _PRIOR_WEIGHT * np.arange(1, HORIZON + 1)
    for row, column, total in sums.collect():
        equations[row, column] += total
    return np.linalg.solve(
        equations[:, :num_terms], equations[:, num_terms:]
    ).T.tolist()


def backtest_last_week(regions: DataFrame) -> DataFrame:
    """Hold out each region's last seven totals, and return their forecasts alongside the `actual` values.

    Only regions with at least four weeks of totals and no nulls in the last three weeks are included.
    """
    window_size = LOOKBACK + HORIZON
    holdout_split = (
        regions.selectExpr("region_id", "cases.v AS totals")
        .filter(
            f"size(totals) >= {window_size + HORIZON} AND size(array_compact(slice(totals, -{window_size}, {window_size}))) = {window_size}"
        )
        .selectExpr(
            "region_id",
            f"slice(totals, 1, size(totals) - {HORIZON}) AS history",
            f"slice(totals, -{HORIZON}, {HORIZON}) AS held_out",
        )
    )
    forecasts = forecast_totals(materialize(holdout_split))
    return forecasts.selectExpr(
        "region_id", "horizon", "element_at(held_out, horizon) AS actual", "forecast"
    )


def regional_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each region's week-ahead cumulative case forecast on the last week of data."""
    return backtest_last_week(read_current_regions(spark, data_dir))
