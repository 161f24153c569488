"""An exact prefilter that lets the suffix sort skip positions already known to be unique or duplicated.

Each window of a text is assigned an anchor: a long substring selected only by the window's content
(mod-minimizers; Groot Koerkamp and Pibiri, 2024). Adjacent windows usually select the same anchor, and together
form a segment. Equal windows have equal anchors, so segments can be classified one anchor at a time:

* if the anchor occurs in only one document, its windows are unique and need no sorting;
* a segment identical to one in an earlier document is a `COPY`, and only the original needs to be considered
  for sorting;
* the rest are `CONTESTED`: they match partially, and a suffix sort is needed to find the extent of the match.

Anchor hash collisions only add contested segments. Segment equality is determined by 96 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from feedmill.llm.batches import (
    GOLDEN_RATIO_64,
    to_list_array,
    sliding_uint64,
    flatten_bytes,
    mix64,
    run_start_mask,
    iter_text_batches,
)
from feedmill.llm.frames import DOCUMENT_KEY

OPEN, COPY, CONTESTED = 0, 1, 2
MIN_WINDOW_BYTES = 16

Segments = dict[str, np.ndarray]

_SEGMENT_FIELDS = {
    "anchor": "int",
    "digest": "bigint",
    "doc_id": "bigint",
    "version": "bigint",
    "start": "int",
    "length": "int",
    "verdict": "tinyint",
}
_RESULT_FIELDS = [*DOCUMENT_KEY, "start", "length", "verdict", "anchor"]
_TEXT_BYTES_PER_BUCKET = 6 << 20
_TEXT_PER_BATCH = 4 << 20
# Positions within a block must fit in 16 bits.
_BLOCK_WINDOWS = 1 << 15


def find_candidate_segments(docs: DataFrame, width: int) -> DataFrame:
    """Return `(doc_id, version, start, length, verdict, anchor)` for each `COPY` or `CONTESTED` segment.

    Each task first classifies its segments map-side, so for a hot anchor it sends only one document's segments
    to that anchor's bucket. Segments are shuffled as one row of arrays per bucket, and the bucket count scales
    with the input to keep bucket size bounded.
    """
    n_buckets = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _TEXT_BYTES_PER_BUCKET
    n_buckets = max(n_buckets, 4 * docs.sparkSession.sparkContext.defaultParallelism)
    packed_schema = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in _SEGMENT_FIELDS.items()
    )
    return (
        docs.mapInArrow(
            partial(_bucket_segments, width, n_buckets),
            f"bucket bigint, {packed_schema}",
        )
        .groupBy("bucket")
        .applyInArrow(
            _classify_bucket,
            ", ".join(f"{name} {_SEGMENT_FIELDS[name]}" for name in _RESULT_FIELDS),
        )
    )


def _bucket_segments(
    width: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches, _TEXT_PER_BATCH):
        for raw_segments in _extract_segments(batch, width):
            segments = _classify_segments(raw_segments, merge=True)
            buckets = (_routing_keys(segments) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(buckets, kind="stable")
            starts = np.flatnonzero(run_start_mask(buckets[order]))
            segments["anchor"] = segments["anchor"].astype(np.int32)
            columns = {
                name: to_list_array(
                    segments[name][order], np.append(starts, len(order))
                )
                for name in _SEGMENT_FIELDS
            }
            yield pa.record_batch(
                {"bucket": buckets[order[starts]].astype(np.int64), **columns}
            )


def _routing_keys(segments: Segments) -> np.ndarray:
    """Return the shuffle key of each segment.

    Open segments and one representative per contested anchor are keyed by anchor, the rest by a hash of `doc_id`.
    """
    by_anchor = segments["verdict"] == OPEN
    contested = np.flatnonzero(segments["verdict"] == CONTESTED)
    by_anchor[
        contested[np.unique(segments["anchor"][contested], return_index=True)[1]]
    ] = True
    return (
        np.where(
            by_anchor,
            segments["anchor"].view(np.uint64),
            segments["doc_id"].view(np.uint64) * GOLDEN_RATIO_64,
        )
        >> 32
    )


def _classify_bucket(rows: pa.Table) -> pa.Table:
    segments = _classify_segments(
        {name: pc.list_flatten(rows[name]).to_numpy() for name in _SEGMENT_FIELDS},
        merge=False,
    )
    classified = np.flatnonzero(segments["verdict"] != OPEN)
    classified = classified[np.argsort(segments["doc_id"][classified])]
    return pa.table({name: segments[name][classified] for name in _RESULT_FIELDS})


def _classify_segments(segments: Segments, merge: bool) -> Segments:
    """Mark segments as `COPY` or `CONTESTED` wherever this can be determined from the given segments alone."""
    repeated = _may_repeat(segments["anchor"]) & (segments["verdict"] != COPY)
    unchanged, rows = _select_segments(
        segments, np.flatnonzero(~repeated)
    ), _select_segments(segments, np.flatnonzero(repeated))
    rows = _select_segments(
        rows, np.lexsort([rows["doc_id"], rows["digest"], rows["anchor"]])
    )
    anchor = rows["anchor"]
    doc_id = rows["doc_id"]
    verdict = rows["verdict"]

    is_group_start = run_start_mask(anchor, rows["digest"])
    is_copy = doc_id > doc_id[is_group_start][np.cumsum(is_group_start) - 1]
    original_anchors = anchor[~is_copy]
    shared_anchors = original_anchors[
        run_start_mask(doc_id[~is_copy]) & ~run_start_mask(original_anchors)
    ]
    verdict[
        np.isin(anchor, np.append(shared_anchors, anchor[verdict == CONTESTED]))
    ] = CONTESTED
    verdict[is_copy], anchor[is_copy], rows["digest"][is_copy] = COPY, 0, 0

    rows = _merge_overlaps(rows) if merge else rows
    return {
        name: np.concatenate([unchanged[name], rows[name]]) for name in _SEGMENT_FIELDS
    }


def _may_repeat(anchors: np.ndarray) -> np.ndarray:
    """Return a mask of the anchors that share their low 32 bits with another anchor.

    Sorting anchors packed with their positions is faster than an argsort.
    """
    sorted_keys = np.sort(anchors.astype(np.int64) << 32 | np.arange(len(anchors)))
    duplicate_indices = np.flatnonzero(~run_start_mask(sorted_keys >> 32))
    is_repeated = np.zeros(len(anchors), bool)
    is_repeated[
        sorted_keys[np.append(duplicate_indices - 1, duplicate_indices)].astype(
            np.uint32
        )
    ] = True
    return is_repeated


def _merge_overlaps(rows: Segments) -> Segments:
    """Merge overlapping segments that must get the same verdict: parts of a long duplicate or of a periodic run."""
    group_keys = [*DOCUMENT_KEY, "anchor", "digest"]
    rows = _select_segments(
        rows, np.lexsort([rows[name] for name in ["start", *group_keys]])
    )
    starts = (
        np.cumsum(run_start_mask(*(rows[name] for name in group_keys))) << 32
    ) + rows["start"]
    max_ends = np.maximum.accumulate(starts + rows["length"])
    is_start = starts > np.append(-1, max_ends)[:-1]
    return _select_segments(rows, is_start) | {
        "length": (max_ends[np.roll(is_start, -1)] - starts[is_start]).astype(np.int32)
    }


def _select_segments(segments: Segments, indexer: np.ndarray) -> Segments:
    return {name: column[indexer] for name, column in segments.items()}


def _extract_segments(batch: pa.RecordBatch, width: int) -> Iterator[Segments]:
    """Yield segments in bounded chunks, skipping windows that cross a document boundary."""
    data, offsets = flatten_bytes(batch["text"])
    words = sliding_uint64(data)
    n_windows = len(data) - width + 1
    boundaries = np.append(offsets, offsets - width + 1)
    for chunk_start in range(0, n_windows, 2 * _TEXT_PER_BATCH):
        blocks = [
            _extract_block_segments(
                words,
                boundaries,
                block_start,
                min(_BLOCK_WINDOWS, n_windows - block_start),
                width,
            )
            for block_start in range(
                chunk_start,
                min(chunk_start + 2 * _TEXT_PER_BATCH, n_windows),
                _BLOCK_WINDOWS,
            )
        ]
        starts, lengths, anchors, digests = map(np.concatenate, zip(*blocks))
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        segments = {
            "anchor": anchors,
            "digest": digests,
            **{name: batch[name].to_numpy()[doc_indices] for name in DOCUMENT_KEY},
            "start": (starts - offsets[doc_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "verdict": np.full(len(starts), OPEN, np.int8),
        }
        yield _select_segments(
            segments, np.flatnonzero(starts + width <= offsets[doc_indices + 1])
        )


def _extract_block_segments(
    words: np.ndarray,
    boundaries: np.ndarray,
    block_start: int,
    n_windows: int,
    width: int,
) -> tuple[np.ndarray, ...]:
    """Return segment starts, lengths, anchors and digests for `n_windows` windows from `block_start`.

    Segments are split at `boundaries`. Each window selects the short n-gram with the minimum hash. The anchor
    starts at that n-gram's position modulo a third of the number of positions, so it changes less often between
    adjacent windows than it would when choosing among whole anchors.
    """
    modulus = (width - 5) // 3
    ngram_bytes = width + 1 - 3 * modulus
    anchor_bytes = width + 1 - modulus
    ngrams = (
        words[block_start : block_start + n_windows + 3 * modulus - 1]
        << (64 - 8 * ngram_bytes)
        >> (64 - 8 * ngram_bytes)
    )
    minimizers = (ngrams * GOLDEN_RATIO_64 >> 48).astype(np.uint32) << 16 | np.arange(
        len(ngrams), dtype=np.uint32
    )
    while len(minimizers) > n_windows:
        step = min(len(ngrams) - len(minimizers) + 1, len(minimizers) - n_windows)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    ngram_pos = minimizers.astype(np.uint16)
    anchor_pos = (
        ngram_pos
        - (ngram_pos - np.arange(n_windows, dtype=np.uint16)) // modulus * modulus
    )

    is_start = run_start_mask(anchor_pos)
    is_start[
        boundaries[(boundaries >= block_start) & (boundaries < block_start + n_windows)]
        - block_start
    ] = True
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=n_windows) + width - 1
    anchors = _hash_spans(
        words[block_start:],
        anchor_pos[starts].astype(np.int64),
        np.array([anchor_bytes]),
    )
    return (
        block_start + starts,
        lengths,
        anchors,
        _hash_spans(words[block_start:], starts, lengths),
    )


def _hash_spans(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span. Spans must be at least eight bytes long."""
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    max_offsets = lengths - 8
    for offset in range(0, lengths.max(), 8):
        hashes = mix64(hashes ^ words[starts + np.minimum(offset, max_offsets)])
    return hashes.view(np.int64)
