"""Readers for raw documents in the landing zone: one row per document, with the full text in `body`.

A landing path has one of two forms:

* A path ending in `.parquet` is a table of documents. Prefer it when there are millions of small ones.
* Any other path is a folder of raw files. The last number in a file's name is its id, and the other
  columns come from Hive-style partitions, as in `run_at=2020-06-07 09%3A00%3A00/orders-17.csv` or
  `dataset_id=861/3.json`. Filters on those columns prune partitions. Spark ignores zero-byte files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, raise_error, regexp_extract
from pyspark.sql.types import StructType

from feedmill.sources.tables import SCHEMAS
from feedmill.storage import Folder

_LAST_NUMBER_PATTERN = r"([0-9]+)[^0-9]*\z"


def is_parquet_table(path: str) -> bool:
    """Return whether a landing path is a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files of any size, one row per `line`. Sort by `file`, `split` and `stamp` for the original order."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS stamp",
        "value AS line",
    )


def read_landed(
    spark: SparkSession, path: str, table_name: str, *, streaming: bool = False
) -> DataFrame:
    """Read the documents at `path` with the schema of `table_name`, as a batch or as a stream."""
    reader = spark.readStream if streaming else spark.read
    if is_parquet_table(path) or (not streaming and Folder(spark, path).is_empty()):
        return reader.schema(SCHEMAS[table_name]).parquet(path)

    id_field, *partition_fields, body_field = StructType.fromDDL(SCHEMAS[table_name])
    files_df = reader.schema(StructType([body_field, *partition_fields])).text(
        path, wholetext=True
    )
    file_id = regexp_extract("_metadata.file_name", _LAST_NUMBER_PATTERN, 1).try_cast(
        "bigint"
    )
    missing_id_error = raise_error(
        concat(lit("No number in the name of "), "_metadata.file_path")
    )
    return files_df.select(
        coalesce(file_id, missing_id_error).alias(id_field.name),
        *(field.name for field in partition_fields),
        "body",
    )
