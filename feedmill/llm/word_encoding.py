"""Text encoding with a per-word cache, so that frequent words are tokenized only once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from feedmill.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets
from feedmill.llm.vocabulary import derive_merges, token_to_bytes

# The dtype used to serialize token IDs.
ID_TYPE = np.dtype("<u4")

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 256

# For visible Latin and Cyrillic characters, this normalizer is equivalent to lowercasing.
_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_NOT_LATIN_OR_CYRILLIC = r"[^\n\x20-\x7E\xA1-ɏЀ-џ]"
# A pre-tokenizer that drops whitespace and keeps contractions, words, single digits and punctuation or symbol runs.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}


class CachedWordEncoder:
    """Encodes texts word by word, caching the serialized token IDs that `encode_fn` returns for each word.

    Texts are split before each space or newline that is followed by a non-whitespace character. The
    tokenizer must start a new piece at these positions, as those with the standard split patterns do.
    """

    def __init__(self, encode_fn: Callable[[list[str]], list[bytes]]) -> None:
        self._encode_words = encode_fn
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        ) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        # Evict the newest entries, since the most frequent words tend to be cached first.
        if len(self._known) > _REMEMBERED_WORDS:
            while len(self._known) > _REMEMBERED_WORDS * 3 // 4:
                self._known.popitem()
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        newly_encoded = self._encode_words(
            [words[index].decode(errors="replace") for index in cache_misses]
        )
        for index, ids in zip(cache_misses, newly_encoded):
            encoded[index] = ids
            if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = ids
        return encoded


def encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Return each word's serialized token IDs, running the tokenizers library single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoded = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        encoded += _split_ids(
            encoding.ids, np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
        )
    return encoded


def word_end_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Return the token ranks of a lowercasing BPE tokenizer, with its end-of-word suffix replaced by a space.

    Return None for any other kind of tokenizer, or if the merges derived from the ranks differ from those listed.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    special_tokens = {token["content"] for token in config["added_tokens"]}
    suffix = model.get("end_of_word_suffix")
    if (
        not suffix
        or config["normalizer"] != _LOWERCASE_NORMALIZER
        or config["pre_tokenizer"] != _WORD_PRE_TOKENIZER
    ):
        return None

    def to_bytes(token: str) -> bytes:
        return token_to_bytes(token.removesuffix(suffix)) + b" " * token.endswith(
            suffix
        )

    ranks = {
        to_bytes(token): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    derived_merges = derive_merges(ranks)
    listed_merges = [tuple(map(to_bytes, merge)) for merge in model["merges"]]
    suffix_merges_first = all(right == b" " for _, right in derived_merges[:256])
    return (
        ranks if suffix_merges_first and derived_merges[256:] == listed_merges else None
    )


def build_text_encoder(
    tokenizer_json: str, ranks: dict[bytes, int] | None
) -> CachedWordEncoder:
    """Build an encoder that produces the same token IDs as the tokenizer defined by `tokenizer_json`.

    Given `ranks` from `word_end_ranks`, supported words use tiktoken, which is equivalent but several times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if ranks is None:
        return CachedWordEncoder(lambda words: encode_words(tokenizer, words))

    fast_encoder = tiktoken.Encoding(
        "word_ends", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}
    )
    is_piece_end = np.zeros(max(ranks.values()) + 1, bool)
    is_piece_end[[rank for token, rank in ranks.items() if token.endswith(b" ")]] = True
    special_token_patterns = [
        regex.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    needs_fallback = regex.compile(
        "|".join([_NOT_LATIN_OR_CYRILLIC, *special_token_patterns])
    ).search
    find_pieces = regex.compile(_WORD_PATTERN).findall

    def encode(words: list[str]) -> list[bytes]:
        pieces = [find_pieces(word.lower()) for word in words]
        ids = fast_encoder.encode_to_numpy(" ".join([*chain.from_iterable(pieces), ""]))
        piece_offsets = np.append(0, np.flatnonzero(is_piece_end[ids]) + 1)
        encoded = _split_ids(
            ids, piece_offsets[lengths_to_offsets(list(map(len, pieces)))]
        )
        fallback_indices = [
            index for index, word in enumerate(words) if needs_fallback(word)
        ]
        for index, fallback_ids in zip(
            fallback_indices,
            encode_words(tokenizer, [words[index] for index in fallback_indices]),
        ):
            encoded[index] = fallback_ids
        return encoded

    return CachedWordEncoder(encode)


def _split_ids(ids: np.ndarray | list[int], offsets: np.ndarray) -> list[bytes]:
    data = np.asarray(ids, ID_TYPE).tobytes()
    return [
        data[start:stop]
        for start, stop in pairwise((offsets * ID_TYPE.itemsize).tolist())
    ]
