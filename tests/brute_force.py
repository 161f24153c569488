"""Brute-force reference implementations for verifying the distributed operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import numpy as np


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_linked_rows(
    rows: Sequence, is_linked: Callable[[object, object], bool]
) -> list[list]:
    """Group rows into connected components, with an edge between each pair that satisfies `is_linked`."""
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_linked(rows[a], rows[b])
    ]
    return [
        [rows[n] for n in group]
        for group in components([*((n, n) for n in range(len(rows))), *edges])
    ]


def partition(assignments: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Group `(member, label)` pairs into sets of members that share a label."""
    members_by_label = defaultdict(set)
    for member, label in assignments:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def exact_pagerank(
    nodes: Iterable[str], weights: dict[tuple[str, str], float]
) -> dict[str, float]:
    index = {node: n for n, node in enumerate(set(nodes))}
    n_nodes = len(index)
    transitions = np.zeros((n_nodes, n_nodes))
    for (source, target), weight in weights.items():
        transitions[index[source], index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return dict(
        zip(
            index,
            np.linalg.solve(
                np.eye(n_nodes) - 0.85 * transitions.T, np.full(n_nodes, 0.15 / n_nodes)
            ),
        )
    )


def first_per_id(rows: Iterable[dict], order_col: str) -> list[dict]:
    return list(
        {
            row["id"]: row for row in sorted(rows, key=lambda row: -row[order_col])
        }.values()
    )
