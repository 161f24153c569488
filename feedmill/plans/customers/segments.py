"""Segmentation of paying customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, expr, get, lit, log1p

from feedmill.functions.dates import timestamp_ntz_lit
from feedmill.operators.joins import lookup_join
from feedmill.plans.customers.activity import orders_by_email
from feedmill.plans.orders.dataset import OrderInputs
from feedmill.sources.tables import DEFAULT_RUN_AT
from feedmill.storage import materialize

_MEASURES = ("recency_days", "orders", "spent")

# A standard deviation this small is floating-point noise on a constant measure.
_SPREAD_EPSILON = 1e-12


def compute_rfm(inputs: OrderInputs, now: datetime) -> DataFrame:
    """Compute recency in days, order count and total spend per paying customer, from paid orders up to `now`."""
    per_email = (
        orders_by_email(inputs, counted="total_price > 0")
        .filter(col("success") & (col("date") <= timestamp_ntz_lit(now)))
        .groupBy("email")
        .agg(
            datediff(timestamp_ntz_lit(now), F.max("date")).alias("recency_days"),
            expr("sum(goods) AS orders"),
            expr("sum(total_price) AS spent"),
        )
    )
    return lookup_join(inputs.customers, per_email, ["email"]).selectExpr(
        "id AS customer_id", *_MEASURES
    )


def with_segments(rfm_df: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Add each customer's `segment` using k-means on the log-transformed, standardised RFM measures.

    Segments are numbered by ascending spend, so segment ids keep their meaning between runs.
    """
    rfm_df = materialize(rfm_df)
    moments = rfm_df.selectExpr(
        *(f"array(avg(log1p({m})), stddev_pop(log1p({m})))" for m in _MEASURES)
    ).first()
    scaled_features = [
        (log1p(measure) - mean) / stddev
        for measure, (mean, stddev) in zip(_MEASURES, moments)
        if stddev is not None and stddev > _SPREAD_EPSILON
    ]
    if not scaled_features:
        return rfm_df.selectExpr("*", "0 AS segment")

    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02).fit(features_df)
    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment_ids = lit(
        [clusters_by_spend.index(cluster) for cluster in range(len(centroid_spend))]
    )
    return model.transform(features_df).select(
        *rfm_df.columns, get(segment_ids, "prediction").alias("segment")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Cluster paying customers into five segments by recency, frequency and spend."""
    return with_segments(compute_rfm(OrderInputs.read(spark, data_dir), now))
