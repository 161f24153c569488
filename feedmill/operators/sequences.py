"""Lag and streak operators over each key's ordered rows, with skewed keys split across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag

from feedmill.operators.joins import lookup_join
from feedmill.operators.ranking import number_rows
from feedmill.storage import materialize

BLOCK_ROWS = 2**15

_STREAK_COLUMNS = ("key", "streak_no", "value", "length", "starts", "ends")


def with_lag_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    depth: int = 1,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add lag columns `<column>_back<n>` for n from 1 to `depth`, partitioned by a non-null `key`.

    `order_by` must have no ties. Keys with up to `block_rows` rows use a window function. Larger keys are
    numbered by a distributed range sort and self-joined on the row number offset by n.
    """
    offsets = range(1, depth + 1)
    window = Window.partitionBy(key).orderBy(*order_by)
    regular_df, skewed_df = _split_by_key_size(df, key, block_rows)
    windowed_df = regular_df.withColumns(
        {f"{c}_back{n}": lag(c, n).over(window) for n in offsets for c in columns}
    )
    if skewed_df is None:
        return windowed_df

    joined_df = numbered_df = number_rows(skewed_df, [key, *order_by], "_number")
    for n in offsets:
        lagged_df = numbered_df.selectExpr(
            key, f"_number + {n} AS _number", *(f"{c} AS {c}_back{n}" for c in columns)
        )
        joined_df = joined_df.join(lagged_df, ["_number", key], "left")
    return windowed_df.unionByName(joined_df.drop("_number"))


def collapse_streaks(
    df: DataFrame,
    key: str,
    position_col: str,
    value_col: str,
    time_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same `value_col` into one row, using null-safe equality.

    `position_col` is a unique integer that orders the rows, and `key` must be non-null. The result has `key`,
    `streak_no` (1-based), `value_col`, `length`, `starts` (the first row's `time_col`) and `ends` (the next
    streak's start). Keys with more than `block_rows` rows are processed in blocks of that size.
    """
    df = df.selectExpr(
        f"{key} AS key",
        f"{position_col} AS position",
        f"{value_col} AS value",
        f"{time_col} AS starts",
    )
    regular_df, skewed_df = _split_by_key_size(df, "key", block_rows)
    streaks = _streaks_per_group(regular_df, "key").select(*_STREAK_COLUMNS)
    if skewed_df is not None:
        blocks = with_blocks(skewed_df, "key", "position", block_rows)
        streaks = streaks.unionByName(
            _merge_block_streaks(materialize(_streaks_per_group(blocks, "key, block")))
        )
    return streaks.withColumnsRenamed({"key": key, "value": value_col})


def with_blocks(
    df: DataFrame, key: str, position_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add a `block` id shared by at most `block_rows` consecutive rows of a key, regardless of position gaps."""
    numbered_df = number_rows(df, [key, position_col], "block")
    return numbered_df.withColumn("block", expr(f"(block - 1) DIV {block_rows:d}"))


def _split_by_key_size(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows of keys with at most `max_rows` rows and rows of larger keys (None if there are none)."""
    skewed_keys = df.groupBy(key).count().filter(f"count > {max_rows:d}").select(key)
    if not skewed_keys.count():
        return df, None
    skewed_keys = materialize(skewed_keys)
    return lookup_join(df, skewed_keys, [key], "left_anti"), lookup_join(
        df, skewed_keys, [key], "left_semi"
    )


def _value_changed_sql(window: str) -> str:
    return f"(row_number() OVER ({window}) = 1 OR value IS DISTINCT FROM lag(value) OVER ({window}))"


def _streaks_per_group(df: DataFrame, partition_by: str) -> DataFrame:
    """Return the first row of each streak in a group, with its `streak_no`, `length`, `ends` and `is_last`."""
    window = f"PARTITION BY {partition_by} ORDER BY position"
    return (
        df.selectExpr(
            "*",
            f"{_value_changed_sql(window)} AS is_start",
            f"row_number() OVER ({window}) AS row_no",
            f"count(*) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS row_count",
        )
        .filter("is_start")
        .selectExpr(
            *df.columns,
            f"bigint(row_number() OVER ({window})) AS streak_no",
            f"coalesce(lead(row_no) OVER ({window}), row_count + 1) - row_no AS length",
            f"lead(starts) OVER ({window}) AS ends",
            f"lead(row_no) OVER ({window}) IS NULL AS is_last",
        )
    )


def _merge_block_streaks(block_streaks: DataFrame) -> DataFrame:
    """Merge per-block streaks into per-key streaks.

    Only a block's first and last streak can cross a block boundary, so only those two go through the per-key
    window. Interior streaks are renumbered using an offset from their block's last streak.
    """
    key_window = "PARTITION BY key ORDER BY position"
    block_streaks = block_streaks.withColumnRenamed("streak_no", "piece_no")
    boundary_df = (
        block_streaks.filter("piece_no = 1 OR is_last")
        .selectExpr(
            "*",
            f"if(piece_no = 1, int({_value_changed_sql(key_window)}), piece_no - 1) AS step",
            f"if(is_last, lead(starts) OVER ({key_window}), ends) AS next_start",
        )
        .selectExpr("*", f"sum(step) OVER ({key_window}) AS streak_no")
    )
    merged_df = boundary_df.groupBy("key", "streak_no", "value").agg(
        expr("sum(length) AS length"),
        expr("min_by(starts, position) AS starts"),
        expr("max_by(next_start, position) AS ends"),
    )
    offsets = boundary_df.filter("is_last").selectExpr(
        "key", "block", "streak_no - piece_no AS streaks_before"
    )
    interior_df = block_streaks.filter("piece_no > 1 AND NOT is_last").join(
        offsets, ["key", "block"]
    )
    renumbered_df = interior_df.withColumn(
        "streak_no", expr("streaks_before + piece_no")
    )
    return merged_df.unionByName(renumbered_df.select(*_STREAK_COLUMNS))
