"""DartMinHash signatures for weighted sets (Christiani, 2020), and weighted word shingling.

Each element seeds a deterministic pseudorandom set of points (darts) in the weight-time plane. A dart hits a set
if it falls below the set's weight for that element. Each dart hashes to one signature slot, which keeps its
earliest hit. The probability that two sets match in a slot equals their weighted Jaccard similarity. Only the
earliest darts are generated, so n elements and k slots cost O(n + k log k) rather than O(nk).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmill.llm.batches import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    expand_counts,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
)


def sorted_shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles, sorted within each text, and the per-text offsets.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than `width` words, including an empty
    one, produces a single shingle.
    """
    word_hashes, word_offsets = _hash_words(pc.utf8_lower(texts))
    shingle_counts = np.maximum(np.diff(word_offsets) - width + 1, 1)
    text_idx, shingle_idx = expand_counts(shingle_counts)
    starts = word_offsets[text_idx] + shingle_idx
    text_ends = word_offsets[text_idx + 1]
    word_hashes = np.append(word_hashes, np.zeros(width, np.uint64))
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(width):
        shingles = shingles * GOLDEN_RATIO_64 + word_hashes[starts + step] * (
            starts + step < text_ends
        )
    shingles = mix64(shingles)
    offsets = lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    return shingles, offsets


def dart_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return one row of `n_hashes` dart fingerprints per set.

    Set ids must be consecutive from 0, and each set needs at least one element with a positive weight.
    """
    total_weights = np.bincount(set_ids, weights)
    min_times = np.full(len(total_weights) * n_hashes, np.inf)
    signatures = np.zeros(len(total_weights) * n_hashes, np.uint64)
    # Most sets fill every slot within this time limit. The rest are retried, doubling the limit each round.
    time_limits = n_hashes * (np.log(n_hashes) + 3) / total_weights
    while len(set_ids):
        for hit_set_ids, fingerprints, times in _iter_dart_hits(
            set_ids, elements, weights, time_limits
        ):
            slots = hit_set_ids * n_hashes + (
                (fingerprints & 0xFFFFFFFF) * n_hashes >> 32
            ).astype(np.int64)
            np.minimum.at(min_times, slots, times)
            is_earliest = min_times[slots] == times
            signatures[slots[is_earliest]] = fingerprints[is_earliest]
        is_incomplete = np.isinf(min_times).reshape(-1, n_hashes).any(axis=1)[set_ids]
        set_ids = set_ids[is_incomplete]
        elements = elements[is_incomplete]
        weights = weights[is_incomplete]
        time_limits = time_limits * 2
    return signatures.reshape(-1, n_hashes)


def _iter_dart_hits(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    time_limits: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of `(set_id, fingerprint, time)` for darts that hit a set before its time limit.

    The weight axis is split into regions of width 1, 2, 4 and so on, each with its own Poisson process. Large
    weights therefore need few regions, and for integer weights roughly half or more of the darts are hits.
    """
    element_idx, region = expand_counts(np.ceil(np.log2(weights + 1)).astype(np.int64))
    set_id, width = set_ids[element_idx], np.ldexp(1.0, region)
    coverage = (weights[element_idx] - (width - 1)) / width
    rng_state = mix64(
        elements[element_idx] + region.astype(np.uint64) * GOLDEN_RATIO_64
    )
    time, time_limit = np.zeros(len(rng_state)), time_limits[set_id]
    while len(rng_state):
        rng_state = rng_state + GOLDEN_RATIO_64
        random_bits = mix64(rng_state)
        time = time - np.log(_bits_to_uniform(random_bits)) / width
        active_idx = np.flatnonzero(time < time_limit)
        set_id, width, coverage, rng_state, time, time_limit = (
            column[active_idx]
            for column in (set_id, width, coverage, rng_state, time, time_limit)
        )
        fingerprint = mix64(random_bits[active_idx])
        is_hit = _bits_to_uniform(fingerprint) <= coverage
        yield set_id[is_hit], fingerprint[is_hit], time[is_hit]


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map random 64-bit integers to uniform floats in (0, 1]."""
    return ((bits >> 11) + 1) * 2.0**-53


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    block_counts = (stops - starts + 7) // 8
    word_idx, block_idx = expand_counts(block_counts)
    byte_pos = starts[word_idx] + 8 * block_idx
    unused_bits = (8 * np.maximum(byte_pos + 8 - stops[word_idx], 0)).astype(np.uint64)
    block_hashes = mix64(
        (sliding_uint64(data)[byte_pos] << unused_bits)
        + (block_idx + 1).astype(np.uint64) * GOLDEN_RATIO_64
    )
    return np.add.reduceat(
        block_hashes, lengths_to_offsets(block_counts)[:-1]
    ), np.searchsorted(starts, offsets)
