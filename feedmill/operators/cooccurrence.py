"""Exact co-occurrence counts for item pairs that appear in multiple baskets of any size.

A bulk buyer's basket can contain most of the catalog, and nearly all its pairs occur nowhere else. A pair that
shares two baskets must share one that is not the largest for either item. Each item is therefore excluded from
its largest oversized basket during pair generation, and that basket is added back to the count by a lookup.
The remaining items in oversized baskets are split into tiles to distribute their pairs across tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedmill.operators.joins import lookup_join
from feedmill.operators.reshape import estimate_num_partitions
from feedmill.session import run_in_parallel
from feedmill.storage import materialize

TILE_ITEMS = 128
_TASK_PAIRS = 1_000_000


def find_frequent_pairs(df: DataFrame, tile_size: int = TILE_ITEMS) -> DataFrame:
    """Return `(item_a, item_b, baskets, lift)` for items that share at least two baskets, with `item_a < item_b`.

    `df` must have a unique numeric `row_id` and non-null `basket` and `item`; an item counts once per basket.
    Lift is the ratio of observed co-occurrences to those expected by chance. Baskets with more than
    `tile_size` items are treated as oversized; this threshold does not affect the result.
    """
    basket_items = materialize(_get_basket_items(df))
    items = basket_items.groupBy("item").agg(
        expr("min(row_id) AS item_id"),
        expr("count(*) AS support"),
        expr(
            f"max(if(size > {tile_size:d}, struct(size, basket_id), NULL)) AS left_out"
        ),
    )
    basket_stats = basket_items.selectExpr(
        "count_if(row_id = basket_id)", "coalesce(max(size), 0)"
    )
    items, (basket_count, max_basket_size) = run_in_parallel(
        df.sparkSession,
        partial(materialize, items.filter("support > 1")),
        basket_stats.first,
    )

    basket_items = lookup_join(basket_items.filter("size > 1"), items, ["item"])
    pairs = _count_pairs(
        basket_items.filter("left_out.basket_id IS DISTINCT FROM basket_id"), tile_size
    )
    pairs = lookup_join(
        lookup_join(pairs, items, {"id_a": "item_id"}),
        items,
        {"id_b": "item_id"},
        suffix="_b",
    )
    if max_basket_size > tile_size:
        oversized_baskets = materialize(
            basket_items.filter(f"size > {tile_size:d}").select("basket_id", "item_id")
        )
        pairs = _add_oversized_basket_counts(pairs, oversized_baskets)
    return pairs.filter("baskets > 1").selectExpr(
        "least(item, item_b) AS item_a",
        "greatest(item, item_b) AS item_b",
        "baskets",
        f"double(baskets) * {basket_count} / (double(support) * support_b) AS lift",
    )


def _get_basket_items(df: DataFrame) -> DataFrame:
    """Deduplicate each basket's items and add its `size`. Like item IDs, basket IDs are the minimum `row_id`."""
    basket_items = df.groupBy("basket", "item").agg(expr("min(row_id) AS row_id"))
    baskets = basket_items.groupBy("basket").agg(
        expr("min(row_id) AS basket_id"), expr("count(*) AS size")
    )
    return lookup_join(basket_items, baskets, ["basket"]).drop("basket")


def _count_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Return `(id_a, id_b, baskets)` for pairs that recur, or may recur once an excluded basket is counted."""
    basket_items = materialize(
        basket_items.selectExpr(
            "basket_id", "item_id", "size", "left_out IS NOT NULL AS was_left_out"
        )
    )
    num_partitions = estimate_num_partitions(
        basket_items.groupBy("basket_id").count(), "count * count / 2", _TASK_PAIRS
    )
    tiled_df = basket_items.selectExpr(
        "*", f"int(ceil(size / {tile_size:d})) AS tiles"
    ).selectExpr(
        "basket_id",
        "item_id",
        "was_left_out",
        "pmod(hash(item_id), tiles) AS own_tile",
        "explode(sequence(0, tiles - 1)) AS other_tile",
    )
    join_keys = ["basket_id", "tile_a", "tile_b"]
    left = tiled_df.toDF(
        "basket_id", "id_a", "left_out_a", "tile_a", "tile_b"
    ).repartition(num_partitions, *join_keys)
    right = tiled_df.toDF(
        "basket_id", "id_b", "left_out_b", "tile_b", "tile_a"
    ).repartition(num_partitions, *join_keys)
    return (
        left.join(right.hint("merge"), join_keys)
        .filter("id_a < id_b")
        .groupBy("id_a", "id_b")
        .agg(
            expr("count(*) AS baskets"),
            expr("bool_or(left_out_a AND left_out_b) AS may_gain"),
        )
        .filter("baskets > 1 OR may_gain")
        .drop("may_gain")
    )


def _add_oversized_basket_counts(
    pairs: DataFrame, oversized_baskets: DataFrame
) -> DataFrame:
    """Add excluded baskets to the counts. One lookup suffices: only the smaller of the two can hold both items."""
    probes = pairs.selectExpr("*", "least(left_out, left_out_b).basket_id AS basket_id")
    probes = probes.selectExpr(
        "*", "if(basket_id = left_out.basket_id, id_b, id_a) AS item_id"
    )
    joined_df = lookup_join(
        probes,
        oversized_baskets.selectExpr("*", "1 AS gain"),
        ["basket_id", "item_id"],
        "left",
    )
    return joined_df.withColumn("baskets", expr("baskets + coalesce(gain, 0)"))
