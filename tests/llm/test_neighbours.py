"""Test the binary-quantized vector index against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest

from feedmill.llm import neighbours
from feedmill.llm.neighbours import build_index, search
from feedmill.llm.queries import nearest_neighbours
from tests.helpers import assert_rows_equal, collect_sorted, make_df, read_table_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(result_df, matrix, query_ids, k):
    """Return recall@k, asserting that each query has `k` ranked neighbours, excluding itself, with exact scores."""
    results_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in collect_sorted(result_df):
        results_by_query[query_id].append((-score, vec_id))
        assert rank == len(results_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(matrix[query_id] @ matrix[vec_id], rel=1e-12)
    assert list(results_by_query) == list(query_ids) and all(
        len(top_k) == k and top_k == sorted(top_k)
        for top_k in results_by_query.values()
    )
    hits = 0
    for query_id, top_k in results_by_query.items():
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-(matrix @ matrix[query_id]))[: k + 1]
            if vec_id != query_id
        ][:k]
        hits += len(set(expected_ids) & {vec_id for _, vec_id in top_k})
    return hits / (k * len(results_by_query))


def make_unnormalized_vectors(n_rows, dim):
    rng = np.random.default_rng(1)
    return (
        rng.standard_normal((n_rows, dim)) * rng.lognormal(0, 0.5, (n_rows, 1)) + 0.5
    ).astype(np.float32)


def test_recall_across_multiple_blocks_with_unnormalized_vectors(spark):
    matrix = make_unnormalized_vectors(1500, 45)
    vectors_df = make_df(spark, SCHEMA, enumerate(matrix.tolist()))
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id % 2 = 0"), 10, block_rows=400
    )
    assert compute_recall(result_df, matrix.astype(float), range(0, 1500, 2), 10) > 0.99


def test_estimates_are_unbiased_and_match_reported_standard_error(spark):
    matrix = make_unnormalized_vectors(600, 96).astype(float)
    queries = np.random.default_rng(2).standard_normal((200, 96))
    index = build_index(make_df(spark, SCHEMA, enumerate(matrix.tolist())))
    entries = index.entries.orderBy("vec_id").toArrow()
    assert {len(code) for code in entries["code"].to_pylist()} == {96 // 8}
    estimates = neighbours.estimate_inner_products(
        entries, queries, index.centres[96], neighbours._random_rotation(96, index.seed)
    )
    z_scores = (estimates - queries @ matrix.T) / np.outer(
        np.linalg.norm(queries, axis=1), entries["error"]
    )
    assert abs(z_scores.mean()) < 0.02 and 0.95 < z_scores.std() < 1.05


def test_handles_invalid_vectors_ties_duplicates_and_mixed_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_df(
        spark,
        SCHEMA,
        [
            *rows,
            (5, [1.0]),
            (6, [3.0]),
            (7, [1.0] * 3),
            *enumerate(invalid_vectors, 10),
        ],
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS score", "2 AS dim", "3 AS rank")
    assert_rows_equal(
        search(
            build_index(vectors_df), vectors_df.filter("vec_id NOT IN (2, 3, 6)"), 20
        ),
        [
            *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0), (1, 4, 4, -1.0)],
            *[(4, 1, 1, -1.0), (4, 2, 2, -2.0), (4, 3, 3, -2.0), (5, 1, 6, 3.0)],
        ],
    )


def test_breaks_ties_between_identical_vectors_by_lowest_id(spark):
    vectors_df = make_df(spark, SCHEMA, [(n, [0.3, -0.7, 0.1]) for n in range(300)])
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 1"), 3, block_rows=100
    )
    assert collect_sorted(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = make_df(spark, SCHEMA, [])
    single_row_df = make_df(spark, SCHEMA, [(1, [1.0])])
    assert (
        search(build_index(empty_df), single_row_df, 5).collect()
        == search(build_index(single_row_df), empty_df, 5).collect()
        == []
    )


def test_recall_on_sample_embeddings(spark, large_data_dir):
    rows = sorted(
        read_table_rows(large_data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            nearest_neighbours(spark, large_data_dir),
            matrix,
            range(0, len(rows), 20),
            20,
        )
        > 0.99
    )
