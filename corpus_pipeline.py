"""Turn raw documents into packed training sequences: quality filtering, three deduplication stages, and packing.

Each stage reads the full output of the previous one and is materialized before the next starts, so losing an
executor recomputes at most part of one stage. The stage's input is then released, so scratch storage holds at
most two copies of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from feedmill.llm.frames import materialize_result, unwrap_rows
from feedmill.llm.line_dedup import remove_repeated_lines
from feedmill.llm.near_dedup import drop_near_duplicates
from feedmill.llm.packing import pack_documents
from feedmill.llm.quality import fit_rules, filter_by_quality
from feedmill.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from feedmill.llm.substring_dedup import remove_repeated_passages
from feedmill.llm.tables import ensure_min_parallelism, read_corpus, tokenizer_file


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible. Null and empty texts count as too short."""
    docs = ensure_min_parallelism(docs)
    return filter_by_quality(docs, fit_rules(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines that occurred earlier. All rows are kept, even if their text becomes empty."""
    return _apply_text_operator(docs, remove_repeated_lines)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. All null and empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document. All rows are kept."""
    return _apply_text_operator(docs, remove_repeated_passages)


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks, with their token ids and positions in 2,048-token sequences."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_passages),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a data folder. An empty table produces no rows."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_result(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def _apply_text_operator(docs: DataFrame, operator) -> DataFrame:
    """Replace `text` with the operator's output and recompute `n_chars`, leaving other columns unchanged."""
    transformed_df = operator(docs.select("doc_id", "text", struct("*").alias("row")))
    updates = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return unwrap_rows(
        transformed_df,
        **{name: value for name, value in updates.items() if name in docs.columns},
    )
