"""Connected components, for grouping rows that are transitively linked by shared values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, posexplode

from feedmill.operators.joins import lookup_join
from feedmill.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for the undirected `edges (a, b)` between integer node IDs.

    Each component is labelled with one of its node IDs. Nodes with only self-loops are excluded.

    Applies randomised contraction (Bögeholz, Brand and Todor, 2020) until no edges remain: each node is
    relabelled with the lowest-hash node within two hops. A star collapses in one iteration, and even a long
    chain needs only a logarithmic number of iterations. High-degree nodes are aggregated before the shuffle.
    """
    label_mappings = []
    edges = materialize(
        edges.filter("a != b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    )
    while not edges.isEmpty():
        label_mapping, edges = _contract_graph(edges, seed=len(label_mappings))
        label_mappings.append(label_mapping)
    if not label_mappings:
        return edges.toDF("node", "component")

    labels = label_mappings.pop().toDF("node", "component")
    for label_mapping in reversed(label_mappings):
        joined_df = lookup_join(label_mapping, labels, {"new_name": "node"}, "left")
        labels = joined_df.selectExpr(
            "node", "coalesce(component, new_name) AS component"
        )
    return materialize(labels) if label_mappings else labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column. A row without edges forms its own component."""
    labelled_df = lookup_join(
        df, connected_components(edges), {node_col: "node"}, "left"
    )
    return labelled_df.withColumn("component", coalesce("component", node_col))


def shared_value_edges(
    df: DataFrame, node_col: str, match_columns: Sequence[Column]
) -> DataFrame:
    """Build edges between rows that share a non-null value in any one of `match_columns`.

    Each row links to the minimum node ID with the same value, so n rows produce n edges instead of all pairs.
    """
    node_values = df.select(
        col(node_col).alias("a"),
        posexplode(array(*(column.cast("string") for column in match_columns))).alias(
            "kind", "value"
        ),
    ).filter("value IS NOT NULL")
    value_groups = node_values.groupBy("kind", "value").agg(
        expr("min(a) AS b"), expr("count(*) AS holders")
    )
    return lookup_join(
        node_values, value_groups.filter("holders > 1"), ["kind", "value"]
    ).select("a", "b")


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("node").agg(
            expr(f"min_by(new_name, xxhash64(new_name, {seed})) AS new_name")
        )

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    min_hash_expr = f"if(xxhash64(node, {seed}) < xxhash64(other, {seed}), node, other)"
    one_hop_labels = select_min_hash_label(
        adjacency.selectExpr("node", f"{min_hash_expr} AS new_name")
    )
    label_mapping = materialize(
        select_min_hash_label(lookup_join(adjacency, one_hop_labels, {"other": "node"}))
    )
    relabelled = lookup_join(
        lookup_join(edges, label_mapping, {"a": "node"}),
        label_mapping,
        {"b": "node"},
        suffix="_b",
    )
    remaining_edges = relabelled.filter("new_name != new_name_b").selectExpr(
        "least(new_name, new_name_b) AS a", "greatest(new_name, new_name_b) AS b"
    )
    return label_mapping, materialize(remaining_edges.distinct())
