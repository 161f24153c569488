"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with exact counts of rows, nulls, distinct values and the most frequent value.

    `max_length` is the length of the longest value in a string column. All columns are profiled in one scan.
    """
    dtypes = dict(df.dtypes)
    stack_args = ", ".join(
        f"{index}, string(`{name}`)" for index, name in enumerate(columns)
    )
    metadata_rows = ", ".join(
        f"({index}, '{name}', {dtypes[name] == 'string'})"
        for index, name in enumerate(columns)
    )
    column_stats = (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_no, value)")
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_count"),
            expr("max(length(value)) AS max_length"),
        )
    )
    count_columns = ("row_count", "null_count", "distinct_count", "top_count")
    return (
        df.sparkSession.sql(
            f"VALUES {metadata_rows} AS names(column_no, column_name, is_text)"
        )
        .join(column_stats, "column_no", "left")
        .selectExpr(
            "column_name",
            *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
            "if(is_text, max_length, NULL) AS max_length",
        )
    )
