"""Shared DataFrame utilities for the corpus operators.

Operators wrap each input row in a single struct column, `row`, so input columns cannot collide with
intermediate columns. When the row is unwrapped, output columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from feedmill.session import override_settings
from feedmill.storage import materialize_and_clean_up, materialize

# Composite document key. `version` is a hash of the text that distinguishes rows with the same id.
DOCUMENT_KEY = ["doc_id", "version"]

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def document_key() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, version, text)` for documents with a non-null id."""
    return docs.filter(col("doc_id").isNotNull()).select(*document_key(), "text")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, version, row)` for all documents."""
    return docs.select(*document_key(), struct("*").alias("row"))


def unwrap_rows(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Select the fields of `row` in order, then `outputs`. An output replaces any field of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns | {name: value.alias(name) for name, value in outputs.items()}
        ).values()
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column."""
    wrapped = rows.select(struct("*").alias("row"), struct_col.alias("result"))
    return unwrap_rows(
        wrapped,
        **{
            name: col("result")[name]
            for name in wrapped.schema["result"].dataType.names
        },
    )


def materialize_with_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and have Spark delete the write's shuffle files as soon as it finishes.

    A multi-step job then only needs enough disk space for its largest step. Arrow batches are kept small
    because both the JVM and Python hold several off-heap copies of each batch.
    """
    with override_settings(rows.sparkSession, _LOW_FOOTPRINT_CONF):
        return materialize(rows)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` as in `materialize_with_cleanup`, then release its intermediate tables."""
    with override_settings(spark, _LOW_FOOTPRINT_CONF):
        return materialize_and_clean_up(build)
