"""A skew-tolerant equi-join, used wherever a join key may be hot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
    *,
    suffix: str = "_right",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `lookup_df` to `df` so that adaptive query execution (AQE) can always split skewed partitions.

    `on` lists the shared join keys, or maps keys in `df` to keys in `lookup_df`; key types must match on
    both sides. `how` is `inner`, `left`, `left_semi` or `left_anti`. The join keys of `lookup_df` are
    dropped, and `suffix` is appended to its other columns when their names collide.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream step
    reuses the join's partitioning. That excludes two common cases: an input just grouped by the key, and a
    result grouped by it next. Adding the key's hash to the join keys gives the join dedicated shuffles.
    No broadcast is forced; Spark chooses one when either side is small enough.
    """
    key_mapping = dict(on) if isinstance(on, Mapping) else {key: key for key in on}
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    for left_key, right_key in key_mapping.items():
        if left_types[left_key] != right_types[right_key]:
            raise TypeError(
                f"Cannot join {left_key} ({left_types[left_key]}) to {right_key} ({right_types[right_key]})"
            )

    def build_key_exprs(keys: list[str]) -> list[str]:
        quoted_keys = [f"`{key}`" for key in keys]
        match_exprs = (
            [f"named_struct('value', {key})" for key in quoted_keys]
            if nulls_match
            else quoted_keys
        )
        key_exprs = [f"xxhash64({', '.join(quoted_keys)})", *match_exprs]
        return [f"{expr} AS _key_{index}" for index, expr in enumerate(key_exprs)]

    value_exprs = [
        f"`{name}` AS `{name + suffix if name in left_types else name}`"
        for name in right_types
        if name not in key_mapping.values()
    ]
    join_keys = [f"_key_{index}" for index in range(len(key_mapping) + 1)]
    left = df.selectExpr("*", *build_key_exprs(list(key_mapping)))
    right = lookup_df.selectExpr(
        *value_exprs, *build_key_exprs(list(key_mapping.values()))
    )
    return left.join(right, join_keys, how).drop(*join_keys)
