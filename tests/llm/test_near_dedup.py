"""Test signature collision rates, and check duplicate clusters against an all-pairs comparison."""

from collections import Counter
from functools import cache

import numpy as np
import pytest

from feedmill.llm import near_dedup
from feedmill.llm.darts import dart_signatures
from feedmill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    with_duplicate_classes,
)
from feedmill.llm.queries import near_duplicate_classes
from tests.brute_force import group_linked_rows
from tests.helpers import assert_rows_equal, collect_sorted, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    apply_random_edits,
    generate_text,
)


@cache
def shingles(text):
    """Return hashed five-word shingles, numbering occurrences so that repeats count separately."""
    words = (text or "").lower().encode().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {
        hash((shingle, n)) for shingle, count in counts.items() for n in range(count)
    }


def expected_clusters(rows):
    def is_near_duplicate(left, right):
        a, b = sorted([shingles(left[1]), shingles(right[1])], key=len)
        return 5 * len(a) >= 4 * len(b) and 9 * len(a & b) >= 4 * (len(a) + len(b))

    return [
        (doc_id, min(row[0] for row in cluster))
        for cluster in group_linked_rows(rows, is_near_duplicate)
        for doc_id, _ in cluster
    ]


@pytest.mark.parametrize("n_elements", [1, 30, 3000])
def test_signature_collision_rate_matches_weighted_jaccard(n_elements):
    rng = np.random.default_rng(n_elements)
    weights = rng.lognormal(0, 1.5, n_elements) * rng.uniform(0.3, 1, (2, n_elements))
    elements = np.tile(rng.integers(0, 2**63, n_elements).astype(np.uint64), 2)
    left, right = dart_signatures(
        np.repeat([0, 1], n_elements), elements, weights.ravel(), 1024
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.05
    )


def test_large_clusters_chains_boilerplate_and_edge_cases_match_brute_force(spark):
    base = generate_text(0, 300)
    boilerplate = generate_text(1, 200)
    long_text = generate_text(2, 150_000)
    chain = [generate_text(3, 200)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 3))
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(base, n, n % 9) for n in range(120)),
        *(f"{boilerplate} {generate_text(100 + n, 10 + n)}" for n in range(80)),
        *chain,
        *[
            base.upper(),
            base.replace(" ", "\n"),
            long_text,
            apply_random_edits(long_text, 0, 50),
        ],
        *["ha " * 104, "ha " * 84, "ha " * 60, "one two", "one two", "one three"],
    ]
    rows = list(enumerate(texts))
    clusters_df = with_duplicate_classes(documents(spark, rows[::-1]).repartition(3))
    expected = [
        (doc_id, canonical_id, doc_id == canonical_id)
        for doc_id, canonical_id in expected_clusters(rows)
    ]
    assert_rows_equal(clusters_df.select("doc_id", "class_id", "kept"), expected)
    assert_columns_pass_through(clusters_df)


def test_finds_matches_between_non_pivot_documents_in_single_bucket(spark, monkeypatch):
    monkeypatch.setattr(
        near_dedup,
        "dart_signatures",
        lambda doc_indices, *_: np.ones((doc_indices.max() + 1, 1), np.uint64),
    )
    rows = list(
        enumerate(
            apply_random_edits(generate_text(n % 10, 100), n, n % 3) for n in range(40)
        )
    )
    clusters_df = with_duplicate_classes(
        documents(spark, rows), SimilarityConfig(bands=1, band_rows=1)
    )
    assert_rows_equal(clusters_df.select("doc_id", "class_id"), expected_clusters(rows))


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_ids(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    docs_df = documents(
        spark,
        [
            (2, text),
            (2, text),
            (2, other_text),
            (5, apply_random_edits(text, 0, 1)),
            (None, text),
            (7, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(2, text), (2, other_text), (None, text), (7, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert with_duplicate_classes(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert collect_sorted(
        near_duplicate_classes(spark, data_dir), "doc_id", "class_id"
    ) == sorted(expected_clusters(rows))
