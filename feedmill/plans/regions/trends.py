"""Regional incidence rankings and case growth rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from feedmill.operators.ranking import top_k
from feedmill.plans.regions.series import (
    explode_by_date,
    new_cases_in_week,
    read_current_regions,
)

# Slopes below this magnitude are floating-point noise on a flat series.
_SLOPE_TOLERANCE = 1e-9


def rank_by_incidence(regions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` regions per date by new cases per 100,000 people over seven days."""
    candidates = (
        explode_by_date(regions.filter("info.population > 0"))
        .withColumn("new_cases", new_cases_in_week())
        .filter("date IS NOT NULL AND new_cases IS NOT NULL")
        .selectExpr("*", "new_cases * 100000D / info.population AS incidence")
    )
    ranked = top_k(candidates, k, [desc("incidence"), "region_id", "pos"], per=["date"])
    return ranked.select(
        "date", "place", "region_id", "region", "new_cases", "incidence"
    )


def fit_growth_rate(
    regions: DataFrame, lookback_days: int = 14, min_points: int = 7
) -> DataFrame:
    """Estimate each region's daily growth rate and doubling time by log-linear regression over `lookback_days`."""
    return (
        explode_by_date(regions)
        .filter(f"pos >= size(dates) - {lookback_days:d} AND infected > 0")
        .groupBy("region_id")
        .agg(
            expr("int(count(*)) AS points"),
            expr("regr_slope(ln(infected), pos) AS slope"),
        )
        .filter(f"points >= {min_points:d}")
        .selectExpr(
            "region_id",
            "points",
            f"if(abs(slope) < {_SLOPE_TOLERANCE}, 0, slope) AS growth_rate",
        )
        .selectExpr(
            "*", "if(growth_rate > 0, ln(2) / growth_rate, NULL) AS doubling_days"
        )
    )


def regional_incidence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten regions with the highest seven-day incidence for each date."""
    return rank_by_incidence(read_current_regions(spark, data_dir))


def regional_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's recent exponential case growth rate and doubling time."""
    return fit_growth_rate(read_current_regions(spark, data_dir))
