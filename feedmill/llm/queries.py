"""Queries that run the corpus operators on the full tables in a data directory, reducing large outputs to digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from feedmill.llm.byte_bpe import ByteBpe
from feedmill.llm.chat import format_conversations
from feedmill.llm.line_dedup import remove_repeated_lines
from feedmill.llm.near_dedup import with_duplicate_classes
from feedmill.llm.neighbours import build_index, search
from feedmill.llm.packing import pack_documents
from feedmill.llm.quality import fit_rules, with_quality
from feedmill.llm.sharding import assign_shards
from feedmill.llm.substring_dedup import remove_repeated_passages
from feedmill.llm.tables import ensure_min_parallelism, read_corpus, tokenizer_file
from feedmill.llm.token_counts import with_token_counts

__all__ = [
    "bpe_round_trip",
    "document_token_counts",
    "formatted_conversations",
    "near_duplicate_classes",
    "nearest_neighbours",
    "packed_pieces",
    "quality_verdicts",
    "repeated_lines",
    "repeated_passages",
    "shuffled_shards",
]

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 1024
N_SHARDS = 24
N_NEIGHBOURS = 20
QUERY_STRIDE = 20


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    pieces = pack_documents(
        _documents(spark, data_dir), tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return with_duplicate_classes(_documents(spark, data_dir)).select(
        "doc_id", "class_id", "kept"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and compression metrics, and whether it passes the quality rules."""
    docs = _documents(spark, data_dir)
    return with_quality(docs, fit_rules(docs)).drop("text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    token_counts = with_token_counts(
        _documents(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER)
    )
    return token_counts.select(
        "doc_id",
        _byte_length("text").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in an earlier document and return per-document removal statistics."""
    deduplicated = remove_repeated_passages(
        _documents(spark, data_dir).withColumn("n_bytes", _byte_length("text"))
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - _byte_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shuffled shards. Shards are balanced by row count, so `grown_shard` is always null."""
    return assign_shards(read_corpus(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        (_byte_length("text") + 8).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and report how many characters the token offsets cover."""
    return (
        ByteBpe(tokenizer_file(ENCODING_RANKS))
        .encode_and_decode(_documents(spark, data_dir))
        .selectExpr(
            "doc_id",
            "bigint(size(ids)) AS n_tokens",
            "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
            "sha2(decoded_bytes, 256) AS decoded_sha256",
            "coalesce(array_max(token_ends) - array_min(token_starts), 0) AS covered_chars",
        )
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return search(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0),
        N_NEIGHBOURS,
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen runs of lines removed, along with removal counts."""
    return remove_repeated_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        "n_removed_lines",
        size("removed_runs").alias("n_removed_runs"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's turns."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def _byte_length(column: str) -> Column:
    return coalesce(octet_length(column), lit(0)).cast("bigint")
