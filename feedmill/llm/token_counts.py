"""Count tokens exactly without materializing them, by running a compiled tokenizer over chunks in parallel.

Texts are split into fixed-length chunks regardless of token boundaries, and all chunks are processed at once. A
chunk's entry state is not known in advance, so each chunk maps every candidate entry state to an exit state and
a token count. A parallel prefix scan composes these maps to recover the actual state sequence.
"""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.llm.batches import lengths_to_offsets, cache_per_worker, sliced_udf
from feedmill.llm.transducer import (
    END_OF_TEXT,
    SPECIAL_TOKEN,
    START,
    State,
    Transducer,
    get_special_tokens,
)

_CHUNK_CHARS = 128
_CONTEXT_CHARS = 16
_CHUNKS_PER_SCAN = 16_384
_MOST_TRANSITIONS = 1_000_000


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_tokens`, the number of token ids the tokenizers library produces for each full `text`.

    No special tokens are added, but one that appears in the text counts as a single token. Null text is treated
    as empty. Rows are counted independently and without a shuffle, so duplicates get the same count and empty
    input returns no rows. Other columns pass through; an existing `n_tokens` column is overwritten.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_counter = cache_per_worker(
        docs.sparkSession,
        TokenCounter,
        tokenizer_json,
        get_special_tokens(tokenizer_json),
    )
    count_udf = sliced_udf(
        lambda texts: pa.array(get_counter().count(texts.fill_null("").to_pylist())),
        "bigint",
    )
    return docs.withColumn("n_tokens", count_udf("text"))


class TokenCounter:
    """Counts tokens for one task's texts. The transducer is recompiled when it exceeds its memory budget."""

    def __init__(self, tokenizer_json: str, special_tokens: list[str]) -> None:
        self._machine = Transducer(tokenizer_json)
        self._special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or SPECIAL_TOKEN
        )

    def count(self, texts: list[str]) -> np.ndarray:
        # Padding terminates each text and fills its last chunk, so no chunk spans two texts.
        substituted = (self._special.sub(SPECIAL_TOKEN, text) for text in texts)
        padded = [
            text + END_OF_TEXT * (_CHUNK_CHARS - len(text) % _CHUNK_CHARS)
            for text in substituted
        ]
        stream = "".join(padded)
        chars_per_scan = _CHUNK_CHARS * _CHUNKS_PER_SCAN
        state, totals = START, [np.zeros(1, np.int64)]
        for start in range(0, len(stream), chars_per_scan):
            symbols = np.frombuffer(
                stream[start : start + chars_per_scan].encode(
                    "utf-32-le", "surrogatepass"
                ),
                "<i4",
            )
            state, cumulative_counts = self._scan(
                state, symbols.reshape(-1, _CHUNK_CHARS)
            )
            totals.append(totals[-1][-1] + cumulative_counts)
        return np.diff(
            np.concatenate(totals)[
                lengths_to_offsets(list(map(len, padded))) // _CHUNK_CHARS
            ]
        )

    def _scan(self, entry: State, chunks: np.ndarray) -> tuple[State, np.ndarray]:
        """Return the state after consecutive `chunks` and the cumulative token count at the end of each chunk.

        Each iteration composes every map with its successor (pointer jumping). This doubles both the number of
        chunks a map spans and the number of chunks whose actual entry state is known.
        """
        if len(self._machine.transitions) > _MOST_TRANSITIONS:
            self._machine.forget()
        exits, counts, successors = self._state_maps(
            self._machine.number(entry), chunks
        )
        path = np.zeros(1, np.int64)
        prefix_sums = np.zeros(1, np.int64)
        span_counts = counts
        while len(path) < len(chunks):
            path, prefix_sums = np.append(path, successors[path]), np.append(
                prefix_sums, prefix_sums + span_counts[path]
            )
            successors, span_counts = (
                successors[successors],
                span_counts + span_counts[successors],
            )
        path = path[: len(chunks)]
        prefix_sums = prefix_sums[: len(chunks)]
        return self._machine.states[exits[path[-1]]], prefix_sums + counts[path]

    def _state_maps(
        self, entry: int, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the exit state, token count and successor index for each (chunk, candidate entry state) pair.

        A chunk's first candidate entry state is predicted from the characters immediately before it. Any unmatched
        exit state is then added as a candidate for the next chunk, and for all chunks with the same preceding
        context, until every exit is matched. As a result, even a very long word needs only a few passes.
        """
        n_chunks = len(chunks)
        contexts = np.ascontiguousarray(chunks[:-1, -_CONTEXT_CHARS:])
        context_ids = np.append(
            0,
            1
            + np.unique(
                contexts.view(f"V{4 * _CONTEXT_CHARS}").ravel(), return_inverse=True
            )[1],
        )
        predicted_entries, _ = self._machine.run(
            np.zeros(n_chunks - 1, np.int64), contexts
        )
        pending_chunks = np.arange(n_chunks)
        pending_entries = np.append(entry, predicted_entries)
        state_table = np.empty((4, 0), np.int64)
        while len(pending_chunks):
            state_table = np.hstack(
                [
                    state_table,
                    [
                        pending_chunks,
                        pending_entries,
                        *self._machine.run(pending_entries, chunks[pending_chunks]),
                    ],
                ]
            )
            chunk_ids, entries, exits, counts = state_table
            entry_keys = entries * n_chunks + chunk_ids
            successor_keys = exits * n_chunks + chunk_ids + 1
            order = np.argsort(entry_keys)
            successors = order[
                np.searchsorted(entry_keys[order], successor_keys) % len(order)
            ]
            unmatched = (entry_keys[successors] != successor_keys) & (
                chunk_ids + 1 < n_chunks
            )
            new_entry_by_context = np.full(n_chunks, -1)
            new_entry_by_context[context_ids[chunk_ids[unmatched] + 1]] = exits[
                unmatched
            ]
            pending_chunks = np.flatnonzero(new_entry_by_context[context_ids] >= 0)
            pending_entries = new_entry_by_context[context_ids[pending_chunks]]
        return exits, counts, successors
