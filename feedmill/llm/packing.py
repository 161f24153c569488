"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

Only documents longer than the context window are split. A packing plan is built from the histogram of piece
lengths (see `packing_plan`), and each piece is assigned a slot based on its rank among pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
)

from feedmill.llm.batches import (
    to_binary_array,
    expand_counts,
    lengths_to_offsets,
    cache_per_worker,
    iter_text_batches,
)
from feedmill.llm.frames import DOCUMENT_KEY, document_key, materialize_with_cleanup
from feedmill.llm.packing_plan import Pattern, plan_sequences
from feedmill.llm.word_encoding import ID_TYPE, build_text_encoder, word_end_ranks
from feedmill.operators.ranking import number_rows

_PIECE_SCHEMA = "doc_id bigint, version bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
_SLOT_FIELDS = ["length", "first_sequence", "first_offset", "per_sequence", "n_pieces"]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 2048
) -> DataFrame:
    """Pack documents, returning one `(doc_id, start, length, doc_tokens, sequence_id, offset, ids)` row per piece.

    Each `text` is tokenized in full and terminated with `end_id`, for a total of `doc_tokens` tokens. A piece
    holds `length` tokens from `start`, stored in `ids` as little-endian 32-bit integers, and is placed at `offset`
    in its sequence. Sequence ids and offsets are zero-based, have no gaps, and do not depend on input partitioning.

    Null or empty text produces only `end_id`. All rows are packed, including duplicates and rows with a null id.
    Pieces of equal length are placed in document id order. Other columns are ignored, and empty input returns
    no rows.
    """
    if window < 1:
        raise ValueError("The window must hold at least one token")
    pieces = materialize_with_cleanup(
        _tokenize_and_split(docs, tokenizer_file, end_id, window).withColumn(
            "piece", monotonically_increasing_id()
        )
    )
    ranked = number_rows(
        pieces.drop("ids", "doc_tokens"),
        ["length", *DOCUMENT_KEY, "start", "piece"],
        "rank",
    )
    # Safe to collect and broadcast: the histogram has at most `window` rows, and the plan a few patterns per row.
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = docs.sparkSession.createDataFrame(_slots(plan_sequences(histogram, window)))
    assignments = (
        ranked.join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            "piece",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return pieces.join(assignments, "piece").select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return `(sequence_id, ids, pieces)`: padded token ids and the document boundaries for the attention mask."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = aggregate(
        col("parts.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            rpad(
                concatenated_ids,
                window * ID_TYPE.itemsize,
                lit(np.array(pad_id, ID_TYPE).tobytes()),
            ).alias("ids"),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, window: int
) -> DataFrame:
    """Tokenize each document and split it into full windows plus any remainder."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession,
        build_text_encoder,
        tokenizer_json,
        word_end_ranks(tokenizer_json),
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            doc_index, piece_index = expand_counts(-(-doc_tokens // window))
            lengths = np.minimum(doc_tokens[doc_index] - piece_index * window, window)
            yield pa.record_batch(
                {
                    **{name: batch[name].take(doc_index) for name in DOCUMENT_KEY},
                    "start": piece_index * window,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_index],
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], end_id),
                        lengths_to_offsets(lengths) * ID_TYPE.itemsize,
                    ),
                }
            )

    return docs.select(*document_key(), "text").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def _slots(plan: list[tuple[Pattern, int]]) -> pa.Table:
    """Build a lookup table with one row per run of equal lengths in a pattern and its range of piece ranks."""
    slots, first_sequence = [], 0
    for pattern, count in plan:
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            slots.append(
                (length, first_sequence, offset, per_sequence, per_sequence * count)
            )
            offset += per_sequence * length
        first_sequence += count
    columns = dict(
        zip(
            _SLOT_FIELDS,
            np.array(sorted(slots), np.int64).reshape(-1, len(_SLOT_FIELDS)).T,
        )
    )
    return pa.table(
        columns | {"first_rank": lengths_to_offsets(columns["n_pieces"])[:-1] + 1}
    )
