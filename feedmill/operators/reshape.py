"""DataFrame reshaping utilities: unions, row replication, schema casting and repartitioning of small inputs."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

_REPEATS_PER_ROW = 10_000
_SPREAD_BYTES_PER_CORE = 128 * 2**20


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in `schema`, in schema order, and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, with a 1-based index in `index_col`. Drop rows with a count below 1.

    Indices are generated in chunks, so a very large count never has to fit in a single array.
    """
    chunk_end = f"_start + least({count_col} - _start, {_REPEATS_PER_ROW - 1})"
    return (
        df.filter(f"{count_col} > 0")
        .selectExpr(
            "*", f"explode(sequence(1, {count_col}, {_REPEATS_PER_ROW})) AS _start"
        )
        .selectExpr("*", f"explode(sequence(_start, {chunk_end})) AS {index_col}")
        .drop("_start")
    )


def estimate_num_partitions(
    df: DataFrame, cost_expr: str, cost_per_partition: int
) -> int:
    """Estimate a partition count as the sum of `cost_expr` divided by `cost_per_partition`, at least one per core.

    Spark sizes tasks by compressed input bytes, which is a poor estimate of cost when rows later expand.
    """
    (total_cost,) = df.selectExpr(f"coalesce(sum({cost_expr}), 0)").first()
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(total_cost / cost_per_partition),
    )


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores by an evenly distributed `key`, before expensive per-row work.

    A few megabytes of compressed documents are read by a single task but are slow to parse. An input already
    large enough to use all cores is returned unchanged, without a shuffle.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
    return (
        df.repartition(num_cores, xxhash64(key))
        if input_bytes < num_cores * _SPREAD_BYTES_PER_CORE
        else df
    )
