"""Test byte-level BPE: encoding against tiktoken, offsets against `tokenizers`, and decoding by round trip."""

import base64
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from feedmill.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from feedmill.llm.queries import ENCODING_RANKS, bpe_round_trip
from feedmill.llm.tables import tokenizer_file
from feedmill.llm.vocabulary import bytes_to_token, token_to_bytes
from tests.helpers import assert_rows_equal, make_df, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def codec():
    return ByteBpe(tokenizer_file(ENCODING_RANKS))


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(
        bytes.split, Path(tokenizer_file(ENCODING_RANKS)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_byte_alphabet_matches_tokenizers_and_round_trips():
    all_bytes = bytes(range(256))
    assert sorted(bytes_to_token(all_bytes)) == sorted(
        pre_tokenizers.ByteLevel.alphabet()
    )
    assert token_to_bytes(bytes_to_token(all_bytes)) == all_bytes


def test_edge_cases_match_reference_ids_and_offsets_and_round_trip(
    spark, codec, by_ranks
):
    tokens = [token.decode(errors="ignore") for token in by_ranks.token_byte_values()]
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(tokens),
        "\n".join(tokens),
        generate_text(1, 60_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "twice"), (3, "twice")]
    result = codec.decode(
        codec.encode(documents(spark, rows).selectExpr("*", "'stale' AS ids"))
    )
    reference_tokenizer = Tokenizer.from_str(codec.definition)
    actual = result.toArrow().to_pylist()
    assert len(actual) == len(rows)
    for row in actual:
        text = row["text"] or ""
        assert row["ids"] == by_ranks.encode_ordinary(text)
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == reference_tokenizer.encode(text).offsets
        )
        assert (row["decoded_text"], row["decoded_bytes"]) == (text, text.encode())
    assert_columns_pass_through(result)


def test_decode_preserves_bytes_of_character_split_across_windows(
    spark, codec, by_ranks
):
    ids = by_ranks.encode_ordinary("a\U00013000b")
    first, second = codec.decode(
        make_df(spark, "ids array<int>", [(ids[:2],), (ids[2:],)])
    ).collect()
    assert (first.decoded_text, second.decoded_text) == ("a", "b")
    assert (
        first.split_tail
        and (first.split_tail + second.split_head).decode() == "\U00013000"
    )


def test_decode_skips_null_ids_and_rejects_unknown_ids(spark, codec, by_ranks):
    df = make_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([None, *by_ranks.encode_ordinary("ok")],)],
    )
    assert [row.decoded_text for row in codec.decode(df).collect()] == ["", "", "ok"]
    with pytest.raises(PythonException, match="out of bounds"):
        codec.decode(make_df(spark, "ids array<int>", [([10**6],)])).collect()


def test_handles_empty_and_all_null_input(spark, codec):
    assert codec.encode_and_decode(documents(spark, [])).collect() == []
    assert codec.encode_and_decode(documents(spark, [(1, None)])).select(
        "ids", "decoded_bytes"
    ).first() == ([], b"")


def test_supplied_documents_round_trip(spark, data_dir, by_ranks):
    def make_expected(doc_id, text, **_):
        ids = by_ranks.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests, len(text)

    assert_rows_equal(
        bpe_round_trip(spark, data_dir),
        [make_expected(**row) for row in read_table_rows(data_dir, "documents")],
    )
