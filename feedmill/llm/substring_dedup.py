"""Exact substring deduplication: remove passages that also occur in an earlier document (Lee et al., 2022).

Suffixes are sorted by prefix doubling. A position is dropped as soon as its prefix is unique, and sorting stops
when the prefix length reaches the threshold, so suffixes that still tie start with the same passage. Positions in
text known to be unique, or in exact copies of text included in the sort, are filtered out first (see `anchors`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from feedmill.llm.anchors import (
    CONTESTED,
    COPY,
    MIN_WINDOW_BYTES,
    find_candidate_segments,
)
from feedmill.llm.batches import sliced_udf, iter_text_batches
from feedmill.llm.frames import (
    DOCUMENT_KEY,
    keyed_rows,
    keyed_texts,
    materialize_with_cleanup,
    materialize_result,
    unwrap_rows,
)
from feedmill.llm.prefix_doubling import (
    END_RANK,
    PAIR_COLUMNS,
    pair_ranks,
    rerank,
    rank_pairs,
)
from feedmill.operators.joins import lookup_join

# Prefixes up to this length use a hash as their initial rank, which avoids a sort.
_SEED_BYTES = 13
_WINDOWS_PER_PASSAGE = 4096

_PASSAGE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "part": pa.int32(),
        "start": pa.int32(),
        "data": pa.binary(),
    }
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "kept_bytes": pa.binary(),
        "removed_spans": pa.list_(
            pa.struct({"start": pa.int64(), "length": pa.int64()})
        ),
    }
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, parts: int = 3
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also occurs in a document with a smaller id.

    Adds `removed_spans`, the `(start, length)` of each merged range removed from the UTF-8 text, and `kept_bytes`,
    the exact remaining bytes. `text` is replaced by the remaining text, dropping partially removed characters.
    Matches are found in the original input, may overlap, and never cross document boundaries. Suffixes are sorted
    sequentially in `parts` independent buckets; more buckets use less disk and give the same result.

    Null text is treated as empty and stays null. Rows with the same id are not deduplicated against each other, so
    duplicate rows get the same result. Rows with a null id are excluded from matching and left intact. Empty input
    returns no rows. Other columns pass through unless an output column has the same name.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"Passages must have at least {MIN_WINDOW_BYTES} bytes")
    spans = materialize_result(
        docs.sparkSession,
        partial(_find_repeated_spans, keyed_texts(docs), min_bytes, parts),
    )
    remove_spans_udf = sliced_udf(
        _remove_spans_batch, from_arrow_type(_REMOVAL_RESULT_TYPE).simpleString()
    )
    rows = lookup_join(keyed_rows(docs), spans, DOCUMENT_KEY, "left").select(
        "row", remove_spans_udf("row.text", "spans").alias("cut")
    )
    return unwrap_rows(
        rows, **{name: col("cut")[name] for name in _REMOVAL_RESULT_TYPE.names}
    )


def _find_repeated_spans(texts: DataFrame, min_bytes: int, parts: int) -> DataFrame:
    """Return the spans that also occur in an earlier document, in `_collect_spans` format."""
    candidates = materialize_with_cleanup(find_candidate_segments(texts, min_bytes))
    unresolved = candidates.where(col("verdict") == CONTESTED).withColumn(
        "part", pmod("anchor", parts)
    )
    passages = materialize_with_cleanup(
        lookup_join(texts, _collect_spans(unresolved, "part"), DOCUMENT_KEY)
        .mapInArrow(
            partial(_extract_passages, min_bytes), from_arrow_schema(_PASSAGE_SCHEMA)
        )
        .distinct()
    )
    buckets = (passages.where(col("part") == part) for part in range(parts))
    duplicate_windows = [
        materialize_result(
            texts.sparkSession, partial(_find_duplicate_windows, bucket, min_bytes)
        )
        for bucket in buckets
    ]
    exact_copies = candidates.where(col("verdict") == COPY).select(
        *DOCUMENT_KEY, "start", "length"
    )
    return _collect_spans(reduce(DataFrame.union, duplicate_windows, exact_copies))


def _find_duplicate_windows(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Return `(doc_id, version, start, length)` for windows in `passages` that also occur in an earlier document."""
    widths = [min_bytes]
    while widths[0] > _SEED_BYTES:
        widths.insert(0, -(-widths[0] // 2))
    first_offset, *offsets = (
        next_width - prev_width for prev_width, next_width in pairwise(widths)
    )

    # Rank only the positions that later rounds will read, relative to the start of each window.
    shifts = reduce(
        lambda acc, offset: acc | {total + offset for total in acc}, offsets, {0}
    )
    index, size = col("index"), length("data")
    pairs = (
        passages.withColumn("index", explode(sequence(lit(0), size - widths[1])))
        .where(
            reduce(
                or_, ((index - shift).between(0, size - min_bytes) for shift in shifts)
            )
        )
        .select(
            *DOCUMENT_KEY,
            (col("start") + index).alias("at"),
            xxhash64(substring("data", index + 1, widths[0])).alias("head"),
            xxhash64(substring("data", index + 1 + first_offset, widths[0])).alias(
                "tail"
            ),
        )
    )
    for offset in offsets:
        tied_positions = rerank(pairs, rank_pairs(pairs, drop_unique=True))
        pairs = materialize_with_cleanup(
            pair_ranks(tied_positions, offset).where(col("tail") != END_RANK)
        )

    doc_id_ranges = pairs.groupBy(*PAIR_COLUMNS).agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    duplicates = lookup_join(
        pairs, doc_id_ranges.where("earliest < latest"), PAIR_COLUMNS
    ).where("doc_id > earliest")
    return duplicates.select(
        *DOCUMENT_KEY, col("at").alias("start"), lit(min_bytes).alias("length")
    )


def _collect_spans(spans: DataFrame, *extra_keys: str) -> DataFrame:
    """Collect each document's `spans` into an array, packing each start and length into one 64-bit integer."""
    return spans.groupBy(*DOCUMENT_KEY, *extra_keys).agg(
        expr("collect_set(shiftleft(bigint(start), 32) + length) AS spans")
    )


def _merge_spans(spans: pa.ListScalar, shorten_by: int = 0) -> list[list[int]]:
    """Merge overlapping or adjacent spans from a `_collect_spans` array into `[start, stop]` intervals."""
    merged = []
    for span in sorted(spans.values.to_numpy().tolist()) if spans.is_valid else ():
        start = span >> 32
        stop = start + (span & 0xFFFFFFFF) - shorten_by
        if not merged or start > merged[-1][1]:
            merged.append([start, stop])
        elif stop > merged[-1][1]:
            merged[-1][1] = stop
    return merged


def _extract_passages(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of each run of candidate windows, split into rows of bounded size."""
    for batch in iter_text_batches(batches):
        keys = zip(*(batch[name].to_pylist() for name in [*DOCUMENT_KEY, "part"]))
        rows = [
            (
                *key,
                start,
                text[start : min(start + _WINDOWS_PER_PASSAGE, run_stop) + width - 1],
            )
            for key, text, spans in zip(
                keys, batch["text"].cast(pa.binary()).to_pylist(), batch["spans"]
            )
            for run_start, run_stop in _merge_spans(spans, shorten_by=width - 1)
            for start in range(run_start, run_stop, _WINDOWS_PER_PASSAGE)
        ]
        yield pa.record_batch(list(zip(*rows)), _PASSAGE_SCHEMA)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        list(
            map(
                _remove_spans,
                texts.cast(pa.binary()).to_pylist(),
                map(_merge_spans, spans),
            )
        ),
        _REMOVAL_RESULT_TYPE,
    )


def _remove_spans(text: bytes | None, removed: list[list[int]]) -> tuple:
    if text is None:
        return None, b"", []
    kept_segments = [
        text[start:stop]
        for (_, start), (stop, _) in pairwise([(0, 0), *removed, (len(text), 0)])
    ]
    decoded_text = "".join(segment.decode(errors="ignore") for segment in kept_segments)
    return (
        decoded_text,
        b"".join(kept_segments),
        [(start, stop - start) for start, stop in removed],
    )
