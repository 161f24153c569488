"""Read corpus tables from a data directory and locate tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedmill.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents (doc_id, text)`, `embeddings (vec_id, embedding)` or `conversations`, with all columns."""
    return spark.read.parquet(table_path(data_dir, name))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has too few files and partitions to use all cores; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        len(df.inputFiles()) < parallelism and df.rdd.getNumPartitions() <= parallelism
    )
    return df.repartition(parallelism) if needs_repartition else df


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
