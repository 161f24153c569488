"""Byte-level BPE encoding and decoding from a ranks file, using the tokenizers library.

Tokens are mapped to the library's one-character-per-byte alphabet, and merge rules are derived from their ranks.
Decoding inverts that mapping. A token may contain a partial character, so the bytes of all tokens are
concatenated before they are decoded as UTF-8.
"""

from __future__ import annotations

import base64
import codecs
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from feedmill.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    cache_per_worker,
    sliced_udf,
)
from feedmill.llm.frames import with_struct_fields
from feedmill.llm.vocabulary import derive_merges, bytes_to_token, token_to_bytes
from feedmill.llm.word_encoding import CachedWordEncoder, encode_words

# Pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "ids array<int>, token_starts array<int>, token_ends array<int>"
_DECODED_SCHEMA = (
    "decoded_bytes binary, decoded_text string, split_head binary, split_tail binary"
)
_UTF8_CONTINUATION_PATTERN = re.compile(rb"[\x80-\xBF]{0,3}")


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a ranks file with one base64 token and its id per line.

    All methods work row by row without a shuffle, so duplicate rows produce duplicate results and an empty table
    produces no rows. Other columns pass through, unless an output column has the same name.
    """

    def __init__(self, ranks_file: str, pattern: str = SPLIT_PATTERN) -> None:
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = [
            (bytes_to_token(left), bytes_to_token(right))
            for left, right in derive_merges(ranks)
        ]
        vocabulary = {bytes_to_token(token): rank for token, rank in ranks.items()}
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self.definition = tokenizer.to_str()

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each `text` in full, adding `ids` and the code point offsets `token_starts` and `token_ends`.

        A character split across tokens is included in each token's span. There are no special tokens. Null text
        is treated as empty.
        """
        return self._apply(docs, "text", _Codec.encode, _ENCODED_SCHEMA)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode the `ids` column, adding the exact `decoded_bytes` and their complete characters as `decoded_text`.

        If the ids start or end mid-character, the partial bytes go in `split_head` or `split_tail`; one window's
        tail and the next window's head form the character. Other invalid bytes are replaced with U+FFFD. Null
        lists and null ids decode as empty, and an out-of-vocabulary id raises an error.
        """
        return self._apply(df, "ids", _Codec.decode, _DECODED_SCHEMA)

    def encode_and_decode(self, docs: DataFrame) -> DataFrame:
        """Like `encode`, but also add `decoded_bytes` in the same pass, for verifying a lossless round trip."""
        return self._apply(
            docs,
            "text",
            _Codec.encode_and_decode,
            f"{_ENCODED_SCHEMA}, decoded_bytes binary",
        )

    def _apply(self, df: DataFrame, column: str, method, return_type: str) -> DataFrame:
        get_codec = cache_per_worker(df.sparkSession, _Codec, self.definition)

        def apply(values: pa.Array) -> pa.Array:
            fields = method(get_codec(), values)
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return with_struct_fields(df, sliced_udf(apply, return_type)(column))


class _Codec:
    """The encoder and decoder that `ByteBpe` runs in each Python worker."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._words = CachedWordEncoder(partial(encode_words, tokenizer))
        id_to_bytes = {
            rank: token_to_bytes(token) for token, rank in tokenizer.get_vocab().items()
        }
        tokens = [id_to_bytes.get(rank, b"") for rank in range(max(id_to_bytes) + 1)]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._begun = np.array(
            [sum(byte & 0xC0 != 0x80 for byte in token) for token in tokens], np.int32
        )
        self._continues = np.array(
            [b"\x80" <= token[:1] < b"\xc0" for token in tokens], np.int32
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        ids, offsets = self._words.encode(texts)
        char_counts = self._begun[ids]
        char_offsets = lengths_to_offsets(char_counts).astype(np.int32)
        ends = char_offsets[1:] - np.repeat(
            char_offsets[offsets[:-1]], np.diff(offsets)
        )
        return {
            "ids": to_list_array(ids.view(np.int32), offsets),
            "token_starts": to_list_array(
                ends - char_counts - self._continues[ids], offsets
            ),
            "token_ends": to_list_array(ends, offsets),
        }

    def decode(self, ids: pa.Array) -> dict[str, pa.Array]:
        decoded_bytes = self._join(ids)
        heads, texts, tails = zip(*map(_decode_partial_utf8, decoded_bytes.to_pylist()))
        return {
            "decoded_bytes": decoded_bytes,
            "decoded_text": pa.array(texts, pa.string()),
            "split_head": pa.array(heads, pa.binary()),
            "split_tail": pa.array(tails, pa.binary()),
        }

    def encode_and_decode(self, texts: pa.Array) -> dict[str, pa.Array]:
        encoded = self.encode(texts)
        return encoded | {"decoded_bytes": self._join(encoded["ids"])}

    def _join(self, ids: pa.Array) -> pa.Array:
        data, token_offsets = flatten_bytes(self._tokens.take(ids.flatten()))
        return to_binary_array(
            data,
            token_offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )


def _decode_partial_utf8(data: bytes) -> tuple[bytes, str, bytes]:
    head = _UTF8_CONTINUATION_PATTERN.match(data).group()
    text, n_consumed = codecs.utf_8_decode(data[len(head) :], "replace", False)
    return head, text, data[len(head) + n_consumed :]
