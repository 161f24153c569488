"""Test the compiled transducer's token counts against the tokenizers library."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedmill.llm import token_counts
from feedmill.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from feedmill.llm.tables import tokenizer_file
from feedmill.llm.token_counts import TokenCounter, with_token_counts
from feedmill.llm.transducer import get_special_tokens
from tests.helpers import assert_rows_equal, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    generate_text,
)

FRAGMENTS = [
    *" \n\t'srevltmda1.é語\u00a0",
    "  ",
    "the",
    "ing",
    "<|endoftext|>",
    "<|",
    "----",
    "😀",
]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(tokenizer_file(COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    tokenizer_json = Path(tokenizer_file(COUNTING_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    return TokenCounter(tokenizer_json, get_special_tokens(tokenizer_json))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=150).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_counts_match_library_for_arbitrary_text(counter, library_count, texts):
    assert counter.count(texts).tolist() == list(map(library_count, texts))


def test_counts_match_library_when_state_depends_on_run_offset(counter, library_count):
    texts = [
        "x" * offset + pattern * 3000
        for pattern in ("a", "-", "0", "\n", "abc", "語")
        for offset in range(5)
    ]
    assert counter.count(texts).tolist() == list(map(library_count, texts))


def test_state_persists_across_scans_and_transducer_recompilation(
    counter, library_count, monkeypatch
):
    monkeypatch.setattr(token_counts, "_CHUNKS_PER_SCAN", 3)
    monkeypatch.setattr(token_counts, "_MOST_TRANSITIONS", 50)
    texts = [generate_text(1, 700), "", generate_text(2, 300).replace(" ", "")]
    assert counter.count(texts).tolist() == list(map(library_count, texts))


def test_counts_match_library_for_edge_case_rows_and_long_text(spark, library_count):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(3, 2000) * 200]),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
    ]
    counts_df = with_token_counts(
        documents(spark, rows), tokenizer_file(COUNTING_TOKENIZER)
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, library_count(text)) for doc_id, text in rows],
    )
    assert_columns_pass_through(counts_df)
    assert (
        with_token_counts(
            documents(spark, []), tokenizer_file(COUNTING_TOKENIZER)
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(documents(spark, []), tokenizer_file(PACKING_TOKENIZER))


def test_counts_match_library_for_sample_documents(spark, data_dir, library_count):
    counts = [
        (row, library_count(row["text"]))
        for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 1024)
        for row, count in counts
    ]
    assert_rows_equal(document_token_counts(spark, data_dir), expected)
