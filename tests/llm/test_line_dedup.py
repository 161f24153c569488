"""Test line deduplication against a brute-force reference that tracks all earlier runs of lines."""

import random

import pytest

from feedmill.llm import line_dedup
from feedmill.llm.line_dedup import remove_repeated_lines
from feedmill.llm.queries import repeated_lines
from tests.helpers import assert_rows_equal, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    generate_text,
)


def brute_force_line_dedup(rows, min_chars=None, min_lines=1):
    """Return `(doc_id, text, lines removed, runs removed)` for each row by checking every run of up to 64 lines."""
    seen_hashes, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: row[0]):
        lines, removed = [] if text is None else text.split("\n"), set()
        for start in range(len(lines)):
            n_chars, has_alnum = 0, False
            for stop in range(start + 1, min(start + 64, len(lines)) + 1):
                run_hash = hash(tuple(lines[start:stop]))
                n_chars = n_chars + len(lines[stop - 1]) + 1
                has_alnum = has_alnum or any(map(str.isalnum, lines[stop - 1]))
                is_eligible = (
                    (has_alnum or n_chars >= 50)
                    if min_chars is None
                    else n_chars >= min_chars
                )
                if (
                    run_hash in seen_hashes
                    and is_eligible
                    and stop - start >= min_lines
                ):
                    removed.update(range(start, stop))
                seen_hashes.add(run_hash)
        deduped_text = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        results[doc_id] = (
            doc_id,
            deduped_text,
            len(removed),
            sum(n - 1 not in removed for n in removed),
        )
    return [results[doc_id] for doc_id, _ in rows]


def summarize_removals(result_df):
    return result_df.selectExpr(
        "doc_id", "text", "n_removed_lines", "size(removed_runs)"
    )


def test_removes_duplicate_lines_except_short_formatting_lines(spark):
    # Synthetic boilerplate interleaved with unique lines.
    separator = "=" * 60
    texts = [
        f"one\nAll rights reserved.\ntwo\n\nthree\n}}\nfour\nЯ\nfive\n{separator}",
        f"six\nAll rights reserved.\nseven\n\neight\n}}\nnine\nЯ\nten\n{separator}",
        "7\neleven\n7",
    ]
    assert_rows_equal(
        summarize_removals(remove_repeated_lines(documents(spark, enumerate(texts)))),
        [
            (0, texts[0], 0, 0),
            (1, "six\nseven\n\neight\n}\nnine\nten", 3, 3),
            (2, "7\neleven", 1, 1),
        ],
    )


@pytest.mark.parametrize(
    ("min_chars", "second"),
    [
        (None, ("second\nend", (0, 2, 1), (3, 2, 1), (6, 5, 1))),
        (50, ("Home\nProducts\nsecond\nend", (3, 2, 1), (6, 5, 1))),
    ],
)
def test_keeps_short_runs_only_when_min_chars_is_set(spark, min_chars, second):
    menu = "Home\nProducts\nAbout the company\nContact and directions\nJobs"
    notice = "n" * 49
    docs_df = documents(
        spark,
        [
            (1, f"{menu}\nfirst\n}}\n{notice}"),
            (2, f"Home\nProducts\nsecond\n}}\n{notice}\nend\n{menu}"),
            (3, f"{'m' * 60}\nthird\n{'m' * 60}"),
            (4, menu),
            (4, "another text under the same id"),
            (None, menu),
        ],
    )
    result_df = remove_repeated_lines(docs_df, min_chars)
    assert {
        (row.doc_id, row.text, *map(tuple, row.removed_runs))
        for row in result_df.collect()
    } == {
        (1, f"{menu}\nfirst\n}}\n{notice}"),
        (2, *second),
        (3, f"{'m' * 60}\nthird", (2, 1, 3)),
        (4, "", (0, 5, 1)),
        (4, "another text under the same id"),
        (None, menu),
    }
    assert_columns_pass_through(result_df)


@pytest.mark.parametrize(("min_chars", "min_lines"), [(None, 1), (24, 1), (1, 5)])
def test_random_and_edge_case_texts_match_brute_force_with_small_blocks(
    spark, min_chars, min_lines, monkeypatch
):
    monkeypatch.setattr(line_dedup, "isqrt", lambda size: 3)
    rng = random.Random(0)
    lines = ["", "a", "bb", "ccc", "é" * 7, "d" * 23]
    texts = [
        "\n".join(rng.choices(lines, [6, 6, 4, 4, 2, 1], k=rng.randint(1, 60)))
        for _ in range(150)
    ]
    long_text = generate_text(0, 30_000).replace(" ", "\n")
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                *EDGE_CASE_TEXTS,
                "same\n" * 500,
                long_text,
                long_text,
            ]
        )
    )
    rows += rows[20:30]
    result_df = remove_repeated_lines(
        documents(spark, rows[::-1]), min_chars, min_lines
    )
    assert_rows_equal(
        summarize_removals(result_df),
        brute_force_line_dedup(rows, min_chars, min_lines),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_rows_equal(repeated_lines(spark, data_dir), brute_force_line_dedup(rows))
