"""Recommend goods that each buyer has not ordered yet.

The model is a set of association rules ("buyers of A also order B") mined from full purchase histories.
A candidate title's score is the highest confidence of any rule from one of the buyer's titles to that
candidate. Popularity breaks ties, and therefore also ranks titles with no matching rule.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    expr,
    monotonically_increasing_id,
)

from feedmill.functions.dates import timestamp_ntz_lit
from feedmill.operators.cooccurrence import find_frequent_pairs
from feedmill.operators.joins import lookup_join
from feedmill.operators.ranking import number_rows, top_k
from feedmill.operators.reshape import (
    repeat_rows,
    union_by_name,
    estimate_num_partitions,
)
from feedmill.plans.goods.affinity import extract_purchases
from feedmill.sources.tables import read_table
from feedmill.storage import materialize

# Added to a title's buyer count so that a few chance co-occurrences of a rare title yield low confidence.
SHRINKAGE = 20

_TASK_CANDIDATES = 500_000


def recommend(history: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` unpurchased titles per email in `history (line_no, email, good_title)`, ranked by `place`.

    For a buyer with n titles, the first n + k entries of any ranking include k unpurchased ones. Candidates are
    pruned to that many rules per title and that many popular titles, with the same result as scoring everything.
    """
    history = materialize(
        history.groupBy("email", "good_title").agg(expr("min(line_no) AS line_no"))
    )
    titles = number_rows(
        history.groupBy("good_title").count(), [desc("count"), "good_title"], "title_no"
    )
    buyers = history.groupBy("email").agg(expr(f"count(*) + {k:d} AS depth"))
    buyers = materialize(buyers.withColumn("buyer_no", monotonically_increasing_id()))
    purchases = lookup_join(history, buyers, ["email"], nulls_match=True).drop("email")
    purchases = materialize(
        lookup_join(
            purchases, titles.withColumnRenamed("count", "buyers"), ["good_title"]
        ).drop("good_title")
    )

    rules = _rank_association_rules(purchases)
    rule_ranges = rules.groupBy("premise").agg(
        expr("min(rule_no) - 1 AS before"), expr("count(*) AS n_rules")
    )
    antecedents = materialize(
        lookup_join(purchases, rule_ranges, {"title_no": "premise"}, "left").selectExpr(
            "buyer_no",
            "depth",
            "title_no",
            "buyers",
            "before",
            "least(depth, coalesce(n_rules, 0)) AS n_rules",
        )
    )
    # Each purchased title adds one row per rule, one for itself and at most k + 1 for popular titles.
    num_partitions = estimate_num_partitions(
        antecedents, f"n_rules + {k + 2:d}", _TASK_CANDIDATES
    )
    top_rules = repeat_rows(
        antecedents.repartition(num_partitions, "buyer_no", "title_no"),
        "n_rules",
        "nth",
    )
    top_rules = top_rules.selectExpr(
        "buyer_no", "depth", "buyers", "before + nth AS rule_no"
    )
    # Every row matches. The left join stops Spark from broadcasting the exploded rows, whose size it underestimates.
    matched_rules = lookup_join(
        top_rules,
        rules.withColumnRenamed("conclusion", "title_no"),
        ["rule_no"],
        "left",
    )
    scores = (
        union_by_name(
            matched_rules.selectExpr(
                "buyer_no",
                "depth",
                "title_no",
                f"evidence / (buyers + {SHRINKAGE}) AS confidence",
            ),
            repeat_rows(
                buyers.drop("email").repartition(num_partitions, "buyer_no"),
                "depth",
                "title_no",
            ),
            antecedents.selectExpr("buyer_no", "depth", "title_no", "true AS is_owned"),
        )
        # A buyer has at most about depth squared candidates. Salt the key only if they could overload one task.
        .selectExpr(
            "*", f"title_no % ceil(depth * depth / {_TASK_CANDIDATES}) AS share"
        )
        .repartition(num_partitions, "buyer_no", "share")
        .groupBy("buyer_no", "share", "title_no")
        .agg(expr("max(confidence) AS score"), expr("count(is_owned) = 0 AS is_new"))
    )
    recommendations = top_k(
        scores.filter("is_new"),
        k,
        [desc_nulls_last("score"), "title_no"],
        per=["buyer_no"],
    )
    return lookup_join(
        lookup_join(recommendations, buyers, ["buyer_no"]), titles, ["title_no"]
    ).select("email", "place", "good_title")


def _rank_association_rules(purchases: DataFrame) -> DataFrame:
    """Return `(rule_no, premise, conclusion, evidence)`, numbered by premise and then by descending evidence.

    `evidence` is the number of buyers of both titles minus one, which discounts the first co-occurrence.
    """
    pairs = find_frequent_pairs(
        purchases.selectExpr(
            "line_no AS row_id", "buyer_no AS basket", "title_no AS item"
        )
    )
    rules = pairs.toDF("a", "b", "together", "lift").selectExpr(
        "stack(2, a, b, b, a) AS (premise, conclusion)", "together - 1 AS evidence"
    )
    return number_rows(rules, ["premise", desc("evidence"), "conclusion"], "rule_no")


def goods_recommendations(
    spark: SparkSession, data_dir: str, before: datetime = datetime(2020, 5, 1)
) -> DataFrame:
    """Recommend five unpurchased goods per buyer, based on orders of listed goods dated earlier than `before`."""
    purchases = extract_purchases(read_table(spark, data_dir, "order_feed")).filter(
        col("date") < timestamp_ntz_lit(before)
    )
    listed_titles = read_table(spark, data_dir, "shop_goods").select("name").distinct()
    return recommend(
        lookup_join(purchases, listed_titles, {"good_title": "name"}, "left_semi")
    )
