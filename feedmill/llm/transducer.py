"""A byte-level BPE tokenizer compiled to a deterministic transducer that maps characters to token counts.

A state has two parts. The pre-tokenizer part records the type of the current piece and buffers the one or two
characters that need lookahead to be assigned to a piece. The BPE part is the suffix of the piece whose merges
later bytes could still change. Each transition is labelled with the number of tokens its character finalizes.

The full transducer has many millions of states, but a corpus visits only a few. As in lazy DFA regex engines,
each transition is compiled on first use and cached in a lookup table.
"""

from __future__ import annotations

import json

import numpy as np
from tokenizers import Regex, Tokenizer, normalizers

from feedmill.llm.batches import GOLDEN_RATIO_64
from feedmill.llm.vocabulary import bytes_to_token

# Surrogates never occur in valid text, so they are safe sentinels for end of text and special tokens.
END_OF_TEXT, SPECIAL_TOKEN = "\ud800", "\ud801"

# (piece type, characters buffered by the pre-tokenizer, pending bytes)
State = tuple[str, str, str]
START: State = ("start", "", "")

_CHAR_CLASS_PATTERNS = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}
_CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
_CONTRACTION_PREFIXES = {contraction[:-1] for contraction in _CONTRACTIONS}
_CODE_POINT_BITS = 21
_COUNT_BITS = 20
_EMPTY_SLOT = -1


def get_special_tokens(tokenizer_json: str) -> list[str]:
    """Return the special tokens, which count as one token each. Raise if the tokenizer cannot be compiled."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    model_ok = (
        model["type"] == "BPE"
        and not config["normalizer"]
        and not any(map(model.get, unsupported_options))
    )
    split_ok = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_ok = not any(
        token["single_word"] or token["lstrip"] or token["rstrip"]
        for token in added_tokens
    )
    if not (model_ok and split_ok and added_tokens_ok):
        raise ValueError(
            "Only byte-level BPE with the standard split and no normalizer can be compiled"
        )
    return [token["content"] for token in added_tokens]


class Transducer:
    """A lazily compiled token-counting transducer. State IDs are assigned in discovery order; `START` is 0."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merge = tokenizer.model.tokenize
        vocab = tokenizer.get_vocab(with_added_tokens=False)
        self._unfinished = {
            token[:length] for token in vocab for length in range(1, len(token))
        }
        # Classify characters with the tokenizers library's regex engine so both use the same Unicode version.
        self._erasers = {
            char_class: normalizers.Replace(Regex(pattern), "")
            for char_class, pattern in _CHAR_CLASS_PATTERNS.items()
        }
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states and transitions, invalidating existing state IDs."""
        self.states: list[State] = [START]
        self._numbers = {START: 0}
        self._symbols = {END_OF_TEXT: ("end", ""), SPECIAL_TOKEN: ("end", "")}
        self._token_ends = {"": 0}
        self.transitions = _HashTable()

    def number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return state_id

    def run(
        self, state_ids: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process rows of code points in lockstep, each from its own state. Return final states and token counts."""
        token_counts = np.zeros(len(state_ids), np.int64)
        for code_points in np.ascontiguousarray(chunks.T):
            keys = state_ids << _CODE_POINT_BITS | code_points
            labels = self.transitions.get(keys)
            if len(missing := np.flatnonzero(labels == _EMPTY_SLOT)):
                new_keys, inverse = np.unique(keys[missing], return_inverse=True)
                new_labels = np.array([self._compile(key) for key in new_keys.tolist()])
                self.transitions.add(new_keys, new_labels)
                labels[missing] = new_labels[inverse]
            state_ids = labels >> _COUNT_BITS
            token_counts += labels & ((1 << _COUNT_BITS) - 1)
        return state_ids, token_counts

    def _compile(self, key: int) -> int:
        state_id, code_point = divmod(key, 1 << _CODE_POINT_BITS)
        next_state, count = self._step(self.states[state_id], chr(code_point))
        return self.number(next_state) << _COUNT_BITS | count

    def _step(self, state: State, char: str, count: int = 0) -> tuple[State, int]:
        """Consume `char` and return the next state and `count` plus the number of tokens emitted."""
        piece_type, buffered, pending = state
        char_class, byte_chars = self._symbol(char)
        if piece_type == "start":
            if char_class == "end":
                return START, count + (char == SPECIAL_TOKEN)
            if char_class == "space" or char == "'":
                return (
                    "space" if char_class == "space" else "contraction",
                    char,
                    "",
                ), count
            return self._settle(char_class, "", byte_chars, count)
        if piece_type == "contraction":
            if buffered + char in _CONTRACTIONS:
                return START, count + self._count(buffered + char)
            if buffered + char in _CONTRACTION_PREFIXES:
                return (piece_type, buffered + char, ""), count
            if buffered == "'":
                return self._step(("mark", "", buffered), char, count)
            return self._step(("letter", "", buffered[1:]), char, count + 1)
        if piece_type == "space":
            last_space = self._symbol(buffered)[1]
            if char_class == "space":
                return self._settle(piece_type, char, pending + last_space, count)
            if char_class == "end":
                return self._step(
                    START, char, count + self._count(pending + last_space)
                )
            # Split off the last character of a whitespace run. If it is a plain space, it prefixes the next piece.
            if buffered == " ":
                return self._settle(
                    char_class,
                    "",
                    last_space + byte_chars,
                    count + self._count(pending),
                )
            return self._step(
                START, char, count + self._count(pending) + self._count(last_space)
            )
        if char_class == piece_type:
            return self._settle(piece_type, "", pending + byte_chars, count)
        return self._step(START, char, count + self._count(pending))

    def _settle(
        self, piece_type: str, buffered: str, pending: str, count: int
    ) -> tuple[State, int]:
        """Emit the leading tokens of `pending` that no further bytes can change.

        For any continuation of the piece, a token starts either at the end of `pending` or at a suffix that is
        a proper prefix of a token, and the preceding bytes merge as they would in isolation. Token boundaries
        common to all of these cases are final.
        """
        boundary_mask = self._ends(pending)
        for start in range(len(pending)):
            if boundary_mask and pending[start:] in self._unfinished:
                boundary_mask &= self._ends(pending[:start])
        return (
            piece_type,
            buffered,
            pending[boundary_mask.bit_length() :],
        ), count + boundary_mask.bit_count()

    def _ends(self, byte_chars: str) -> int:
        """Return a bitmask of the byte positions where tokens end when `byte_chars` is tokenized in isolation."""
        if (boundary_mask := self._token_ends.get(byte_chars)) is None:
            boundary_mask = 0
            for token in self._merge(byte_chars):
                boundary_mask |= 1 << (
                    boundary_mask.bit_length() + len(token.value) - 1
                )
            self._token_ends[byte_chars] = boundary_mask
        return boundary_mask

    def _count(self, byte_chars: str) -> int:
        return self._ends(byte_chars).bit_count()

    def _symbol(self, char: str) -> tuple[str, str]:
        if char not in self._symbols:
            classes = (
                name
                for name, normalizer in self._erasers.items()
                if not normalizer.normalize_str(char)
            )
            self._symbols[char] = next(classes, "mark"), bytes_to_token(char.encode())
        return self._symbols[char]


class _HashTable:
    """A vectorized hash table with linear probing, for non-negative integer keys and values."""

    def __init__(self, bits: int = 16) -> None:
        self._bits, self._size = bits, 0
        self._slots = np.full((1 << bits, 2), _EMPTY_SLOT)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or `_EMPTY_SLOT` if it is missing."""
        return self._slots[:, 1][self._find(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        while 4 * (self._size + len(keys)) > len(self._slots):
            entries = self._slots[self._slots[:, 0] != _EMPTY_SLOT]
            self.__init__(self._bits + 1)
            self.add(*entries.T)
        self._size += len(keys)
        while len(keys):
            slots, first_indices = np.unique(self._find(keys), return_index=True)
            self._slots[slots] = np.column_stack(
                [keys[first_indices], values[first_indices]]
            )
            keys = np.delete(keys, first_indices)
            values = np.delete(values, first_indices)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the first empty slot in its probe sequence if it is missing."""
        stored_keys = self._slots[:, 0]
        slots = (keys.astype(np.uint64) * GOLDEN_RATIO_64 >> (64 - self._bits)).view(
            np.int64
        )
        unresolved = np.flatnonzero(stored_keys[slots] != keys)
        while len(
            unresolved := unresolved[stored_keys[slots[unresolved]] != _EMPTY_SLOT]
        ):
            slots[unresolved] = (slots[unresolved] + 1) % len(stored_keys)
            unresolved = unresolved[stored_keys[slots[unresolved]] != keys[unresolved]]
        return slots
