"""Partial upserts: insert full rows for new keys and update only selected columns for existing keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


class UpsertCounts(NamedTuple):
    """The number of keys an upsert inserted, and the number of existing keys whose values it changed."""

    inserted: int = 0
    changed: int = 0


def check_update_columns(
    update_columns: Sequence[str], table_columns: Sequence[str], key: str
) -> None:
    """Raise ValueError if `update_columns` includes the key or a column that is not in the table."""
    invalid_columns = [
        name for name in update_columns if name == key or name not in table_columns
    ]
    if invalid_columns:
        raise ValueError(
            f"Cannot update {', '.join(invalid_columns)}: not a value column of the table"
        )


def compute_upsert_changes(
    target_df: DataFrame, batch_df: DataFrame, key: str, update_columns: Sequence[str]
) -> DataFrame:
    """Return the rows that upserting `batch_df` into `target_df` would insert or change, with their new values.

    Both sides need a unique, non-null `key`. For existing keys, only `update_columns` are overwritten, even
    with nulls. `change` is `insert` or `update`, and `old_<column>` holds each previous value.
    """
    check_update_columns(update_columns, target_df.columns, key)
    is_new = f"stored.`{key}` IS NULL"
    change_conditions = [
        f"stored.`{name}` IS DISTINCT FROM batch.`{name}`" for name in update_columns
    ]
    # Without update columns, only inserts are returned, so only the key is read from the target.
    batch_columns = [key, *update_columns] if update_columns else target_df.columns
    merge_exprs = [
        (
            f"batch.`{name}`"
            if name in batch_columns
            else f"if({is_new}, batch.`{name}`, stored.`{name}`) AS `{name}`"
        )
        for name in target_df.columns
    ]
    return (
        batch_df.alias("batch")
        .join(
            target_df.alias("stored"), expr(f"batch.`{key}` = stored.`{key}`"), "left"
        )
        .filter(" OR ".join([is_new, *change_conditions]))
        .selectExpr(
            *merge_exprs,
            f"if({is_new}, 'insert', 'update') AS change",
            *(f"stored.`{name}` AS `old_{name}`" for name in update_columns),
        )
    )
