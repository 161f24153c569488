"""Test substring deduplication against a brute-force reference that tracks all earlier byte windows."""

import random
import re
from hashlib import sha256
from itertools import groupby

import pytest

from feedmill.llm import anchors
from feedmill.llm.queries import repeated_passages
from feedmill.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_rows_equal, sort_rows, collect_sorted, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    apply_random_edits,
    generate_text,
)


def brute_force_substring_dedup(rows, width):
    """Return `(doc_id, kept bytes, removed spans)` for each row."""
    seen_windows, results = set(), []
    for doc_id, doc_rows in groupby(
        sorted(rows, key=lambda row: row[0]), lambda row: row[0]
    ):
        doc_windows = set()
        for _, text in doc_rows:
            data = (text or "").encode()
            removal_mask = bytearray(len(data))
            for start in range(len(data) - width + 1):
                doc_windows.add(window := data[start : start + width])
                if window in seen_windows:
                    removal_mask[start : start + width] = b"x" * width
            spans = [
                (run.start(), len(run[0])) for run in re.finditer(b"x+", removal_mask)
            ]
            results.append(
                (
                    doc_id,
                    bytes(
                        byte
                        for byte, is_removed in zip(data, removal_mask)
                        if not is_removed
                    ),
                    spans,
                )
            )
        seen_windows |= doc_windows
    return results


def assert_matches_brute_force(spark, rows, width, **options):
    result_df = remove_repeated_passages(
        documents(spark, rows).repartition(4), width, **options
    )
    actual = [
        (row.doc_id, bytes(row.kept_bytes), list(map(tuple, row.removed_spans)))
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, width))
    assert_columns_pass_through(result_df)


def test_handles_duplicates_near_threshold_passages_periodic_runs_and_edge_cases(spark):
    rng = random.Random(0)
    source = generate_text(0, 400)
    long_text = generate_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        source,
        source,
        long_text,
        apply_random_edits(long_text, 0, 40),
    ]
    texts += ["a" * 49, "a" * 50, "a" * 9000]
    for n in range(300):
        start = rng.randrange(300)
        texts.append(
            f"{generate_text(10 + n, n % 5)}{source[start : start + rng.randint(45, 70)]}{generate_text(900 + n, n % 7)}"
        )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_matches_brute_force(
        spark,
        [*rows, *rows[-40:], (600, generate_text(5, 30)), (600, generate_text(5, 40))],
        50,
    )


@pytest.mark.parametrize("width", [16, 101])
def test_custom_thresholds_on_binary_alphabet_with_small_blocks(
    spark, width, monkeypatch
):
    monkeypatch.setattr(anchors, "_BLOCK_WINDOWS", 256)
    monkeypatch.setattr(anchors, "_TEXT_PER_BATCH", 512)
    rng = random.Random(width)
    fragments = ["".join(rng.choices("ab", k=rng.randint(1, width))) for _ in range(12)]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 40)))) for n in range(40)
    ]
    assert_matches_brute_force(spark, rows, width, parts=1)


def test_drops_partial_utf8_characters_from_text_and_skips_null_ids(spark):
    prefix = "x" * 60
    docs_df = documents(
        spark, [(1, prefix + "é"), (2, prefix + "è!"), (None, prefix), (3, None)]
    )
    assert collect_sorted(
        remove_repeated_passages(docs_df), "doc_id", "text", "kept_bytes"
    ) == [
        (None, prefix, prefix.encode()),
        (1, prefix + "é", (prefix + "é").encode()),
        (2, "!", b"\xa8!"),
        (3, None, b""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, data_dir):
    expected = []
    for doc_id, kept_bytes, spans in brute_force_substring_dedup(
        [(r["doc_id"], r["text"]) for r in read_table_rows(data_dir, "documents")], 50
    ):
        n_removed = sum(length for _, length in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows_equal(repeated_passages(spark, data_dir), expected)
