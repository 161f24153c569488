"""Weighted PageRank by power iteration, run until its error is provably within a tolerance."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from feedmill.operators.joins import lookup_join
from feedmill.operators.reshape import union_by_name
from feedmill.storage import materialize

# Teleports pass through a virtual node. This preserves the relative scores of real nodes and makes each iteration
# one join and one sum, with no global total to collect. A self-loop on the virtual node prevents oscillation.
_TELEPORT_NODE = -1
_SELF_LOOP_PROBABILITY = 0.25

_STEPS_PER_CHECKPOINT = 6

# Out-degree is bounded by the node count, so up to this graph size a hub's transitions fit in one task.
NODES_PER_TASK = 100_000


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    task_nodes: int = NODES_PER_TASK,
) -> DataFrame:
    """Return `(node, score)` for `edges (source, target, weight)`, which needs unique pairs and positive weights.

    A row with a null `source` only declares its target as a node. Dangling nodes (no outgoing edges) always
    teleport. Scores sum to 1, and each is within the relative `tolerance` of its converged value.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, double(weight), target, 0D) AS (node, weight)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(expr("sum(weight) AS out_weight"))
        .withColumn("id", monotonically_increasing_id())
    )
    node_count = nodes.count()
    if not node_count:
        return nodes.selectExpr("node", "0D AS score")

    transitions = materialize(_build_transitions(edges, nodes, node_count, damping))
    mass = transitions.filter(f"id = {_TELEPORT_NODE}").selectExpr(
        "next_id AS id", "chance AS mass"
    )
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            previous_mass = mass
            mass = _step(transitions, mass, split_hubs=node_count > task_nodes)
        state = materialize(
            mass.join(
                previous_mass.toDF("id", "mass_before").hint("shuffle_hash"), "id"
            )
        )
        mass = state.drop("mass_before")
        error, total_mass = _error_bound(state, node_count, damping)
        # The total has the same error bound e, so normalizing by it increases the error to at most 2e / (1 - 2e).
        if 2 * error <= tolerance * (1 - 2 * error):
            return nodes.join(mass, "id").select(
                "node", (col("mass") / total_mass).alias("score")
            )


def _error_bound(
    state: DataFrame, node_count: int, damping: float
) -> tuple[float, float]:
    """Return an upper bound on the relative error of any node's mass, and the total mass of the real nodes.

    A node's error is the sum of the last iteration's residuals over all walks that reach it. This is bounded by
    the maximum residual divided by the teleport mass per node, and also by the maximum relative residual
    times the mean length of those walks, which damping keeps logarithmic. The second bound is better for hubs.
    """
    real_node_filter = f"FILTER (WHERE id != {_TELEPORT_NODE})"
    max_residual, max_relative_residual, total_mass, teleport_mass = state.selectExpr(
        f"max(abs(mass - mass_before)) {real_node_filter}",
        f"max(abs(mass / mass_before - 1)) {real_node_filter}",
        f"sum(mass) {real_node_filter}",
        f"max(mass_before) FILTER (WHERE id = {_TELEPORT_NODE})",
    ).first()
    teleport_mass_per_node = teleport_mass * (1 - _SELF_LOOP_PROBABILITY) / node_count
    walk_length = 2 + log(node_count / (1 - damping) ** 2, 1 / damping)
    return (
        min(max_residual / teleport_mass_per_node, max_relative_residual * walk_length),
        total_mass,
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the random walk's transition probabilities as `(id, next_id, chance)`."""
    indexed_edges = lookup_join(
        lookup_join(edges, nodes, {"source": "node"}),
        nodes,
        {"target": "node"},
        suffix="_next",
    )
    teleport_id = f"{_TELEPORT_NODE}L"
    return union_by_name(
        indexed_edges.selectExpr(
            "id", "id_next AS next_id", f"{damping}D * weight / out_weight AS chance"
        ),
        nodes.selectExpr(
            f"""stack(2, id, {teleport_id}, if(out_weight > 0, 1 - {damping}D, 1D),
                         {teleport_id}, id, (1 - {_SELF_LOOP_PROBABILITY}D) / {node_count}) AS (id, next_id, chance)"""
        ),
        edges.sparkSession.sql(
            f"SELECT {teleport_id} AS id, {teleport_id} AS next_id, {_SELF_LOOP_PROBABILITY}D AS chance"
        ),
    )


def _step(transitions: DataFrame, mass: DataFrame, split_hubs: bool) -> DataFrame:
    joined_df = (
        lookup_join(transitions, mass, ["id"])
        if split_hubs
        else transitions.join(mass.hint("shuffle_hash"), "id")
    )
    return joined_df.groupBy(expr("next_id AS id")).agg(
        expr("sum(mass * chance) AS mass")
    )
