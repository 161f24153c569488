"""Single-linkage clustering of points on an integer grid, without comparing all pairs."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedmill.operators.components import with_component

_CELLS_PER_COLUMN = 2**32


def with_cluster(points: DataFrame, x: str, y: str, radius: int) -> DataFrame:
    """Add a `component` column that groups points transitively linked by distances of at most `radius`.

    `x` and `y` name non-null 32-bit integer columns. The plane is divided into cells small enough that any two
    points in a cell are within `radius`, so only cells need to be connected. A cell's nearest point to another
    cell is the first or last on its grid line, so each cell is represented by at most four boundary points per
    unit of side length, regardless of how many points it contains.
    """
    if radius < 2:
        raise ValueError("reach must be at least 2")
    cell_size = isqrt(radius * radius // 2) + 1
    binned_df = points.selectExpr(
        "*",
        f"floor({x} / {cell_size}) * {_CELLS_PER_COLUMN} + floor({y} / {cell_size}) AS _cell",
    )

    cell_boundaries = (
        binned_df.selectExpr(
            "_cell",
            f"stack(2, true, {y}, {x}, false, {x}, {y}) AS (is_row, line, along)",
        )
        .groupBy("_cell", "is_row", "line")
        .agg(expr("array(min(along), max(along)) AS ends"))
        .selectExpr("_cell", "is_row", "bigint(line) AS line", "explode(ends) AS along")
        .groupBy("_cell")
        .agg(
            expr(
                "collect_set(struct(if(is_row, along, line) AS x, if(is_row, line, along) AS y)) AS rim"
            )
        )
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in _neighbour_cell_offsets(cell_size, radius)
    )
    within_radius = (
        f"(p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) <= {radius * radius}"
    )
    edges = (
        cell_boundaries.selectExpr(
            "_cell AS a", "rim", f"explode(array({offsets_sql})) AS step"
        )
        .selectExpr("a", "rim", "a + step AS b")
        .join(cell_boundaries.toDF("b", "other_rim"), "b")
        .filter(f"exists(rim, p -> exists(other_rim, q -> {within_radius}))")
    )
    return with_component(binned_df, "_cell", edges).drop("_cell")


def _neighbour_cell_offsets(cell_size: int, radius: int) -> list[int]:
    """Return the positive cell ID offsets of neighbouring cells that can contain a point within `radius`."""

    def min_axis_distance(cell_offset: int) -> int:
        return max(0, (abs(cell_offset) - 1) * cell_size + 1)

    return [
        dx * _CELLS_PER_COLUMN + dy
        for dx in range(3)
        for dy in range(-2, 3)
        if (dx, dy) > (0, 0)
        and min_axis_distance(dx) ** 2 + min_axis_distance(dy) ** 2 <= radius * radius
    ]
