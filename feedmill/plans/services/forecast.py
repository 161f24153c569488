"""Forecast each service's daily requests as a linear trend with multiplicative weekday seasonality.

Most services have too few requests to estimate their own seasonality or trend. Weekday factors are therefore
pooled across services, and each service's slope is shrunk towards the overall trend, less so the more
significantly it differs. Weights decay exponentially with age. Days without requests contribute nothing to
any sum, so the per-service series are not zero-filled.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from feedmill.sources.tables import read_table
from feedmill.storage import materialize

_HALF_LIFE_DAYS = 28

# A service's own trend gets 50% weight when it is this many standard errors from the overall trend.
_TREND_SHRINKAGE = 3


def forecast_demand(
    requests: DataFrame, start: date, horizon_days: int = 14, min_requests: int = 20
) -> DataFrame:
    """Return `forecast` and `actual` requests for `horizon_days` from `start`, fitted on earlier requests only.

    Services with fewer than `min_requests` earlier requests are excluded. `actual` is 0 for future days.
    """
    daily_counts = materialize(
        requests.filter("service_name IS NOT NULL AND ordered_at IS NOT NULL")
        .groupBy("service_name", expr(f"datediff(ordered_at, DATE '{start}') AS day"))
        .count()
    )
    overall = _OverallDemand(
        dict(daily_counts.filter("day < 0").groupBy("day").sum("count").collect())
    )

    weighted_count = f"if(day < 0, count * pow(0.5, -day / {_HALF_LIFE_DAYS}), 0)"
    fitted = (
        daily_counts.groupBy("service_name")
        .agg(
            expr("sum(if(day < 0, count, 0)) AS requests"),
            expr(f"sum({weighted_count}) / {overall.exposure}D AS level"),
            expr(
                f"sum({weighted_count} * (day - {overall.centre}D)) / {overall.leverage}D AS own_slope"
            ),
            expr(
                f"collect_list(struct(day, count)) FILTER (WHERE day >= 0 AND day < {horizon_days:d}) AS actuals"
            ),
        )
        .filter(f"requests >= {min_requests:d}")
        .selectExpr("*", f"own_slope - level * {overall.growth}D AS surplus")
        .selectExpr(
            "*", f"{_TREND_SHRINKAGE**2 * overall.slope_noise}D * level AS doubt"
        )
        .selectExpr(
            "*",
            "own_slope - surplus * coalesce(try_divide(doubt, doubt + surplus * surplus), 0) AS slope",
        )
    )
    trend = expr(f"greatest(level + slope * (day - {overall.centre}D), 0)")
    return fitted.selectExpr(
        "*", f"explode(sequence(0, {horizon_days - 1:d})) AS day"
    ).select(
        "service_name",
        expr(f"DATE '{start}' + day AS order_day"),
        expr("coalesce(try_element_at(map_from_entries(actuals), day), 0) AS actual"),
        (trend * get(lit(overall.weekday_factors), expr("day % 7"))).alias("forecast"),
    )


class _OverallDemand:
    """Model parameters pooled across services, fitted on daily totals keyed by negative day offset."""

    def __init__(self, daily_totals: dict[int, int]) -> None:
        days = np.arange(min([*daily_totals, -7]), 0)
        counts = np.array([daily_totals.get(day, 0) for day in days], dtype=float)
        weights = 0.5 ** (-days / _HALF_LIFE_DAYS)

        weekday_means = (np.bincount(days % 7, counts) + 1) / np.bincount(days % 7)
        factors = weekday_means / weekday_means.mean()
        exposure = weights * factors[days % 7]

        self.weekday_factors = factors.tolist()
        self.exposure = exposure.sum()
        self.centre = exposure @ days / self.exposure
        centred_days = days - self.centre
        self.leverage = exposure @ centred_days**2
        self.slope_noise = (weights * exposure) @ centred_days**2 / self.leverage**2
        level = weights @ counts / self.exposure
        self.growth = (
            (weights * centred_days) @ counts / self.leverage / level if level else 0.0
        )


def service_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2020, 5, 24)
) -> DataFrame:
    """Return forecast and actual daily requests per service for the two weeks from `start`."""
    return forecast_demand(read_table(spark, data_dir, "service_orders"), start)
