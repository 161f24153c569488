"""Anomaly scoring for orders, so that outliers can be reviewed before the upsert makes their values immutable.

An order's amount, unit price and hour are z-scored against the other orders of its good and of its buyer.
The statistics are leave-one-out, so an outlier cannot mask itself by inflating the variance. For a good or
buyer with few orders, they are dominated by a global prior.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, greatest, lit, nullif

from feedmill.functions.text import normalize_text
from feedmill.operators.joins import lookup_join
from feedmill.plans.orders.dataset import dedup_orders
from feedmill.sources.tables import read_table
from feedmill.storage import materialize

REVIEW_SCORE = 4.0
IMPOSSIBLE_SCORE = 10.0

_MEASURES = ("log_amount", "log_price", "odd_hour")

# Weight of the global prior, as a number of pseudo-orders added to every good and buyer.
_PRIOR_ORDERS = 10

# Measures are on a log scale, so this floor keeps a difference of about 25% within one standard deviation.
_MIN_STDDEV = 0.25


def score_orders(
    orders: DataFrame,
    customers: DataFrame,
    listings: DataFrame,
    review_threshold: float = REVIEW_SCORE,
) -> DataFrame:
    """Return one row per order with three scores, the highest as `score` with its `reason`, and `needs_review`.

    * `amount_score` is high if the amount is unusual for both good and buyer, which avoids flagging wholesalers.
    * `price_score` is high if the price is unusual for the buyer or far from the good's latest listing.
    * `timing_score` is high if the hour has low order volume and is unusual for both good and buyer.

    A non-positive amount or price, or a date after `seen_at`, scores 10. A missing value scores 0.
    `listings` is the goods table before deduplication by id.
    """
    enriched_df = materialize(_enrich_orders(orders, customers, listings))
    hourly_counts = dict(
        enriched_df.filter("date IS NOT NULL").groupBy(F.hour("date")).count().collect()
    )
    hour_rarity = lit([-log(hourly_counts.get(hour, 0) + 1) for hour in range(24)])
    measures_df = enriched_df.withColumn("odd_hour", get(hour_rarity, F.hour("date")))
    prior = measures_df.selectExpr(
        *(f"array(nvl(avg({m}), 0), nvl(avg({m} * {m}), 0)) AS {m}" for m in _MEASURES)
    ).first()

    z_scores = measures_df
    for key in ("buyer", "good_title"):
        joined_df = lookup_join(
            z_scores,
            _compute_group_stats(measures_df, key, prior),
            [key],
            nulls_match=True,
        )
        z_scores = joined_df.selectExpr(
            *z_scores.columns,
            *(f"{_z_score_sql(m)} AS {m}_for_{key}" for m in _MEASURES),
        )

    def build_score(is_invalid: str, deviation: str) -> Column:
        return expr(
            f"if({is_invalid}, {IMPOSSIBLE_SCORE}D, rint(greatest({deviation}, 0) * 100) / 100)"
        )

    price_deviation = f"abs(log_price - ln(latest_price)) / {_MIN_STDDEV}D"
    scores = {
        "amount_score": build_score(
            "amount <= 0",
            "least(abs(log_amount_for_buyer), abs(log_amount_for_good_title))",
        ),
        "price_score": build_score(
            "price <= 0", f"greatest(abs(log_price_for_buyer), {price_deviation})"
        ),
        "timing_score": build_score(
            "date > seen_at", "least(odd_hour_for_buyer, odd_hour_for_good_title)"
        ),
    }
    return (
        z_scores.withColumns(scores)
        .select(
            "line_no",
            "id",
            "uuid",
            "customer_id",
            "good_title",
            "date",
            "amount",
            "price",
            *scores,
        )
        .withColumn("score", greatest(*scores))
        .selectExpr(
            "*",
            "CASE score WHEN amount_score THEN 'amount' WHEN price_score THEN 'price' ELSE 'timing' END AS reason",
            f"score >= {float(review_threshold)} AS needs_review",
        )
    )


def _enrich_orders(
    orders: DataFrame, customers: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return one row per order with its buyer, the price that would be published, and its good's latest price."""
    prices = (
        listings.groupBy("id")
        .agg(
            expr("min_by(struct(name, price), row_no) AS kept"),
            expr("max_by(price, row_no) AS latest_price"),
        )
        .groupBy(expr("kept.name AS good_title"))
        .agg(expr("max(struct(kept.price, latest_price)) AS dearest"))
        .select("good_title", "dearest.*")
    )
    buyer = nullif(normalize_text("email"), lit("")).alias("buyer")
    accounts = customers.groupBy(buyer).agg(expr("min(id) AS customer_id"))
    buyer_orders = orders.select(
        "line_no", "seen_at", "id", "uuid", "good_title", "date", "amount", buyer
    )
    enriched_df = lookup_join(
        lookup_join(buyer_orders, accounts, ["buyer"], "left"),
        prices,
        ["good_title"],
        "left",
    )
    return enriched_df.selectExpr(
        "*", "ln(amount) AS log_amount", "ln(price) AS log_price"
    )


def _compute_group_stats(measures_df: DataFrame, key: str, prior: Row) -> DataFrame:
    """Compute the count, sum and sum of squares per group and measure, smoothed with the global prior's moments."""
    moments = []
    for measure in _MEASURES:
        mean, mean_square = prior[measure]
        moments += [
            f"double(count({measure}) + {_PRIOR_ORDERS - 1}) AS {measure}_others",
            f"sum({measure}) + {_PRIOR_ORDERS * mean}D AS {measure}_sum",
            f"sum({measure} * {measure}) + {_PRIOR_ORDERS * mean_square}D AS {measure}_squares",
        ]
    return measures_df.groupBy(key).agg(*map(expr, moments))


def _z_score_sql(measure: str) -> str:
    """Build SQL for a measure's leave-one-out z-score, using the joined `_compute_group_stats` columns."""
    mean = f"({measure}_sum - {measure}) / {measure}_others"
    variance = f"({measure}_squares - {measure} * {measure}) / {measure}_others - pow({mean}, 2)"
    return f"({measure} - {mean}) / sqrt(greatest({variance}, {_MIN_STDDEV**2}D))"


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order by how unusual its amount, price and timing are for its good and buyer."""
    orders = dedup_orders(read_table(spark, data_dir, "order_feed"))
    customers, listings = (
        read_table(spark, data_dir, name) for name in ("shop_customers", "shop_goods")
    )
    return score_orders(orders, customers, listings)
