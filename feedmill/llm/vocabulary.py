"""Byte-level BPE vocabulary utilities: mapping bytes to characters and deriving merges from ranks."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise
from math import inf

# Vocabulary files map visible bytes to their Latin-1 characters and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
BYTE_TO_CHARACTER = {
    byte: (
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
}
CHARACTER_TO_BYTE = {char: byte for byte, char in BYTE_TO_CHARACTER.items()}


def bytes_to_token(data: bytes) -> str:
    """Convert `data` to the byte-level BPE alphabet, one character per byte."""
    return data.decode("latin-1").translate(BYTE_TO_CHARACTER)


def token_to_bytes(token: str) -> bytes:
    """Convert a token back to raw bytes. The inverse of `bytes_to_token`."""
    return token.translate(CHARACTER_TO_BYTE).encode("latin-1")


def derive_merges(ranks: Mapping[bytes, int]) -> list[tuple[bytes, bytes]]:
    """Return the merge list equivalent to `ranks`, where the adjacent pair with the lowest rank merges first.

    A token's bytes merge in the same order within any text as they do in isolation. Each token is therefore
    always formed from the same pair: the last two parts remaining when it is encoded on its own.
    """
    merges = []
    for token in sorted(ranks, key=ranks.get):
        parts = [token[index : index + 1] for index in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            if (min_rank := min(pair_ranks)) == inf:
                break
            index = pair_ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        if len(parts) == 2:
            merges.append((parts[0], parts[1]))
    return merges
