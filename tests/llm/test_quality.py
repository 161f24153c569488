"""Test word counts against a Python reference, and compression thresholds on synthetic and labelled documents."""

import base64
import random
import re
from collections import Counter

from corpus_pipeline import filter_quality
from feedmill.llm.quality import QualityRules, filter_by_quality, with_quality
from feedmill.llm.queries import quality_verdicts
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    collect_sorted,
    read_table_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    generate_text,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(WORD_PATTERN.search(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n \na b\n \n#*$%&|<>\na b",
        "x " * 8,
        "x " * 9,
        generate_text(1, 300_000) + generate_text(1, 40),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "same id"), (3, "same id")]
    quality_df = with_quality(documents(spark, rows).selectExpr("*", "'stale' AS kept"))
    assert_rows_equal(
        quality_df.select(COUNT_COLUMNS), [expected_counts(*row) for row in rows]
    )
    assert (
        quality_df.dtypes.count(("kept", "boolean"))
        == quality_df.columns.count("kept")
        == 1
    )
    assert_columns_pass_through(quality_df)


def test_each_rule_rejects_low_quality_text_with_expected_reason(spark):
    rng = random.Random(0)

    def generate_noise(n_words):
        """Return space-separated chunks of Base85-encoded random bytes."""
        return " ".join(
            base64.b85encode(rng.randbytes(40)).decode() for _ in range(n_words)
        )

    def generate_log(n_lines):
        return "\n".join(f"entry_{n} {'padding-' * 12}" for n in range(n_lines))

    texts_by_reason = {
        "few_words": generate_text(0, 19),
        "repeated_words": (generate_text(0, 30) + " ") * 3,
        "repetitive": generate_log(60),
        "incompressible": generate_noise(100),
        "bad_chunks": generate_text(0, 1500) + generate_log(50),
        None: generate_text(0, 1500),
    }
    docs_df = documents(spark, enumerate(texts_by_reason.values()))
    expected = [(n, reason, reason is None) for n, reason in enumerate(texts_by_reason)]
    assert collect_sorted(with_quality(docs_df), "doc_id", "reason", "kept") == expected
    assert collect_sorted(filter_by_quality(docs_df)) == collect_sorted(
        docs_df.filter("doc_id = 5")
    )


def test_fitted_thresholds_reject_symbol_heavy_text_and_keep_non_latin_text(spark):
    # Synthetic texts: prose padded with symbols, Cyrillic prose, and many duplicates of a less compressible text.
    symbol_text = generate_text(0, 400).replace(" ", "###|### ")[:5000]
    cyrillic_text = generate_text(1, 1000).translate(
        {letter: letter + 975 for letter in range(97, 123)}
    )[:2700]
    duplicate_text = " ".join(
        f"{word}{n}" for n, word in enumerate(generate_text(2, 1000).split())
    )[:5000]
    texts = [
        symbol_text,
        cyrillic_text,
        *[duplicate_text] * 200,
        *(generate_text(seed, 1000)[:5000] for seed in range(3, 63)),
    ]
    docs_df = documents(spark, enumerate(texts))
    assert filter_by_quality(docs_df).count() == len(texts)
    assert_rows_equal(
        filter_quality(spark, docs_df, "").select("doc_id"), zip(range(1, len(texts)))
    )


def test_compression_thresholds_decrease_with_length():
    lower_bounds, upper_bounds = zip(
        *(QualityRules().band(2**power) for power in range(30))
    )
    assert list(lower_bounds) == sorted(lower_bounds, reverse=True) and list(
        upper_bounds
    ) == sorted(upper_bounds, reverse=True)


def test_empty_input_returns_no_rows(spark):
    assert (
        with_quality(documents(spark, [])).collect()
        == filter_by_quality(documents(spark, [])).collect()
        == []
    )


def test_quality_filter_evaluates_udf_once_without_shuffle(spark):
    plan = get_executed_plan(
        with_quality(documents(spark, [(1, "text")])).filter("kept")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_compression_thresholds_keep_documents_labelled_good(spark, data_dir):
    quality_df = quality_verdicts(spark, data_dir)
    expected = [
        expected_counts(row["doc_id"], row["text"])
        for row in read_table_rows(data_dir, "documents")
    ]
    assert_rows_equal(quality_df.select(COUNT_COLUMNS), expected)
    good_doc_ids = {
        row["doc_id"] for row in read_table_rows(data_dir, "labels") if row["quality"]
    }
    assert all(
        row.kept != row.base_failed
        for row in quality_df.collect()
        if row.doc_id in good_doc_ids
    )
