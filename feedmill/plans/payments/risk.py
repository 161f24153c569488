"""Predict the risk of payment failure for each order."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedmill.functions.dates import age_in_years, timestamp_ntz_lit
from feedmill.operators.joins import lookup_join
from feedmill.plans.orders.batch import with_match_counts
from feedmill.plans.orders.dataset import OrderInputs
from feedmill.storage import materialize

# Only use data available at order time. String features are categorical, and nulls are ignored.
FEATURES = {
    "log_value": "ln(price * amount)",
    "has_value": "string(coalesce(price * amount > 0, false))",
    "log_amount": "ln(amount)",
    "time_of_day": "string(hour(date) DIV 6)",
    "age_band": "string(if(age > 60, 60, age) DIV 5)",
    "mail_domain": "substring_index(lower(trim(email)), '@', -1)",
    "is_customer": "string(customers IS NOT NULL)",
}
_NUM_HASH_FEATURES = 2**12

# Pseudo-count for smoothing a buyer's failure rate toward the overall rate.
_PRIOR_ORDERS = 20


def build_payment_examples(inputs: OrderInputs) -> DataFrame:
    """Build one example per dated order with a known payment outcome, with the `failed` label and `FEATURES`."""
    labeled_orders = lookup_join(
        inputs.orders.filter("date IS NOT NULL"),
        inputs.payments.filter("success IS NOT NULL"),
        ["uuid"],
    )
    return (
        with_match_counts(labeled_orders, inputs.customers, inputs.goods, "left")
        .withColumn("age", age_in_years("birth_date", col("date")))
        .withColumns({name: expr(sql_expr) for name, sql_expr in FEATURES.items()})
        .selectExpr(
            "line_no", "uuid", "email", "date", "NOT success AS failed", *FEATURES
        )
    )


def score_payments(inputs: OrderInputs, split: datetime) -> DataFrame:
    """Fit a logistic regression on orders before `split` and predict the failure `risk` of the remaining orders.

    An additional feature is the buyer's leave-one-out failure rate in the training set, in excess of the base
    rate. Orders that share a uuid with a test order also share its outcome, so they are excluded from training
    to prevent label leakage. If the training set is empty, every risk is 0.5.
    """
    examples = materialize(build_payment_examples(inputs))
    is_before_split = col("date") < timestamp_ntz_lit(split)
    test_df = examples.filter(~is_before_split)
    train_df = lookup_join(
        examples.filter(is_before_split),
        test_df.select("uuid").distinct(),
        ["uuid"],
        "left_anti",
    )
    train_df = materialize(
        train_df.selectExpr("email", "double(failed) AS label", *FEATURES)
    )
    (base_rate,) = train_df.selectExpr("avg(label)").first()
    if base_rate is None:
        return test_df.selectExpr("line_no", "failed", "0.5D AS risk")

    buyer_stats = train_df.groupBy("email").agg(
        expr("count(*) AS orders"), expr("sum(label) AS failures")
    )
    hasher = FeatureHasher(
        inputCols=[*FEATURES, "buyer_excess"],
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )

    def encode_features(
        df: DataFrame, orders_expr: str, failures_expr: str
    ) -> DataFrame:
        excess_expr = f"({failures_expr} - {base_rate}D * ({orders_expr})) / ({orders_expr} + {_PRIOR_ORDERS})"
        enriched_df = lookup_join(df, buyer_stats, ["email"], "left").selectExpr(
            "*", f"nvl({excess_expr}, 0) AS buyer_excess"
        )
        return hasher.transform(enriched_df)

    estimator = LogisticRegression(
        family="binomial", regParam=0.003, maxIter=40, tol=1e-4
    )
    model = estimator.fit(encode_features(train_df, "orders - 1", "failures - label"))
    risk = vector_to_array(col("probability"))[1]
    return model.transform(encode_features(test_df, "orders", "failures")).select(
        "line_no", "failed", risk.alias("risk")
    )


def payment_failure_model(
    spark: SparkSession, data_dir: str, split: datetime = datetime(2020, 5, 1)
) -> DataFrame:
    """Return the predicted payment failure risk and the actual outcome for orders dated on or after `split`."""
    return score_payments(OrderInputs.read(spark, data_dir), split)
