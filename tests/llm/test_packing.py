"""Test packing plan invariants, and check packed token IDs against the tokenizers library."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedmill.llm import word_encoding
from feedmill.llm.packing import assemble_sequences, pack_documents
from feedmill.llm.packing_plan import (
    nonnegative_least_squares,
    plan_sequences,
    take_solved_patterns,
)
from feedmill.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, packed_pieces
from feedmill.llm.tables import tokenizer_file
from feedmill.llm.word_encoding import ID_TYPE, build_text_encoder, word_end_ranks
from tests.helpers import collect_sorted, read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def count_used_pieces(plan):
    counts_by_length = Counter()
    for pattern, count in plan:
        for length in pattern:
            counts_by_length[length] += count
    return counts_by_length


def compute_fill_ratio(pieces, window):
    """Return the fraction of sequence capacity used, asserting that sequence IDs and offsets are contiguous."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return sum(sequence_lengths.values()) / (window * len(sequence_lengths))


def test_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    columns = rng.integers(0, 40, (60, 3))
    target = rng.exponential(100, 40)
    weights = rng.random(40) + 0.1
    solution = nonnegative_least_squares(columns, target, weights)
    matrix = np.array([np.bincount(column, minlength=40) for column in columns]).T
    neg_gradient = matrix.T @ (weights * (target - matrix @ solution))
    assert (
        solution.min() == 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[solution > 0]).max() < 1e-6
    )


@settings(deadline=None)
@given(st.data(), st.integers(1, 40))
def test_plan_uses_every_piece_exactly_once(data, window):
    histogram = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**12))
    )
    plan = plan_sequences(histogram, window)
    assert count_used_pieces(plan) == histogram and all(
        0 < sum(pattern) <= window for pattern, _ in plan
    )


def test_least_squares_finds_packing_missed_by_best_fit():
    """Best fit alone would pair the longest pieces and need 700 sequences."""
    assert plan_sequences({820: 600, 616: 600, 612: 600}, 2048) == [
        ((820, 616, 612), 600)
    ]


def test_least_squares_packs_most_of_large_corpus_with_compact_plan():
    histogram = {
        length: int(1e9 / length * np.exp(-np.log(length / 700) ** 2 / 2))
        for length in range(8, 2049)
    }
    total_tokens = sum(length * count for length, count in histogram.items())
    solved_patterns = take_solved_patterns(Counter(histogram), 2048)
    assert (
        sum(sum(pattern) * count for pattern, count in solved_patterns)
        > 0.9 * total_tokens
    )
    plan = plan_sequences(histogram, 2048)
    assert count_used_pieces(plan) == histogram and len(plan) < 4 * 2048
    assert total_tokens > 0.995 * 2048 * sum(count for _, count in plan)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(word_encoding, "_REMEMBERED_WORDS", 100)
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    ranks = word_end_ranks(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert (ranks is not None) == (name == PACKING_TOKENIZER)
    unicode_texts = [f"{c} a{c}B {c}{c}. 1{c}'s \n{c}" for c in map(chr, range(0x3100))]
    vocab_text = " x".join(
        token.removesuffix("</w>") for token in sorted(tokenizer.get_vocab())
    )
    encoder = build_text_encoder(tokenizer_json, ranks)
    for texts in (
        EDGE_CASE_TEXTS,
        unicode_texts,
        [None],
        [vocab_text],
        EDGE_CASE_TEXTS,
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_edge_case_rows_round_trip_through_packed_sequences(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *(generate_text(n, n % 40) for n in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "twice"), (3, "twice")]
    pieces_df = pack_documents(
        documents(spark, rows), tokenizer_file(PACKING_TOKENIZER), end_id=1, window=128
    )
    assert compute_fill_ratio(pieces_df.collect(), 128) > 0.99

    actual = Counter()
    for sequence in assemble_sequences(pieces_df, pad_id=7, window=128).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        n_tokens = sum(piece.length for piece in sequence.pieces)
        assert ids[n_tokens:] == [7] * (128 - n_tokens)
        actual.update(
            (p.doc_id, p.start, *ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        )
    encoded_docs = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 128])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 128)
    )

    reordered_df = documents(spark, rows[::-1]).repartition(3)
    assert collect_sorted(
        pack_documents(reordered_df, tokenizer_file(PACKING_TOKENIZER), 1, 128)
    ) == collect_sorted(pieces_df)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), tokenizer_file(PACKING_TOKENIZER), end_id=1
        ).collect()
        == []
    )


def test_packs_all_tokens_of_sample_documents(spark, data_dir, ids_of):
    pieces = packed_pieces(spark, data_dir).collect()
    assert compute_fill_ratio(pieces, 2048) > 0.99
    ids_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), ID_TYPE)
        for row in read_table_rows(data_dir, "documents")
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
