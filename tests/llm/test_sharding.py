"""Test that the permutation is invertible and that shards are balanced and reproducible."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from feedmill.llm.queries import shuffled_shards
from feedmill.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.helpers import assert_rows_equal, collect_sorted, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    generate_text,
)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 10_001])
def test_permutation_is_bijective(spark, size):
    permutation = FeistelPermutation(size, seed=5)
    permuted_df = spark.range(size).withColumn("place", permutation.apply(col("id")))
    ids, positions, restored_ids = zip(
        *collect_sorted(
            permuted_df.withColumn("back", permutation.invert(col("place")))
        )
    )
    assert tuple(sorted(positions)) == restored_ids == ids
    if size > 1000:
        assert (
            abs(np.corrcoef(ids, positions)[0, 1]) < 0.04
            and abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.04
        )


def test_edge_case_rows_get_unique_slots_independent_of_partitioning(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)]),
        (None, "no id"),
        (3, "same id"),
        *[(5, "crowd")] * 30,
    ]
    sharded_df = assign_shards(
        documents(spark, rows).selectExpr("*", "'stale' AS shard"), 5
    )
    assert_rows_equal(sharded_df.select("doc_id", "text"), rows)
    assert_rows_equal(
        sharded_df.select("slot", "shard"),
        [divmod(position, 5) for position in range(len(rows))],
    )
    assert_columns_pass_through(sharded_df)

    columns = ["shard", "slot", "doc_id", "text"]
    reordered_df = documents(spark, rows[::-1]).repartition(7)
    assert collect_sorted(assign_shards(reordered_df, 5), *columns) == collect_sorted(
        sharded_df, *columns
    )
    assert collect_sorted(
        assign_shards(reordered_df, 5, seed=1), *columns
    ) != collect_sorted(sharded_df, *columns)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_written_shards_are_sorted_by_slot(spark, folder):
    write_shards(
        assign_shards(spark.range(100).selectExpr("id AS doc_id", "'text' AS text"), 3),
        folder / "shards",
    )
    for shard, n_rows in enumerate([34, 33, 33]):
        files = sorted(Path(folder.path, "shards", f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(n_rows))


def test_shards_sample_documents_evenly(spark, data_dir):
    sharded_df = shuffled_shards(spark, data_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)
    assert_rows_equal(
        sharded_df.select("slot", "shard"),
        [divmod(position, 24) for position in range(len(texts))],
    )
