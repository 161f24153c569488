"""Near-duplicate detection using weighted Jaccard similarity of word shingles.

1. Collapse texts with identical shingles into one node with a DartMinHash signature (see `darts`).
2. Assign nodes that match on an entire signature band to the same locality-sensitive hashing (LSH) bucket.
3. Compute the exact similarity of each bucket member to a pivot, and cluster matches by connected components.
   This resolves a large group of near-duplicates with a linear number of comparisons.
4. Compare bucket members that are still in different clusters, using a prefix filter on their rarest shingles.
   The filter prunes pairs caused by shared boilerplate and cluster outliers without losing true matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    floor,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)

from feedmill.llm.batches import (
    GOLDEN_RATIO_64,
    to_list_array,
    expand_counts,
    mix64,
    run_start_mask,
    sliced_udf,
    iter_text_batches,
)
from feedmill.llm.darts import dart_signatures, sorted_shingle_hashes
from feedmill.llm.frames import (
    DOCUMENT_KEY,
    keyed_rows,
    keyed_texts,
    materialize_with_cleanup,
    materialize_result,
    unwrap_rows,
)
from feedmill.operators.components import connected_components
from feedmill.operators.joins import lookup_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. Texts match at or above `threshold`, with shingles weighted by frequency.

    A pair with similarity s shares no bucket with probability `(1 - s ** band_rows) ** bands`. With the defaults,
    this false negative rate is 6 in 100,000 at 0.8, and 3 in 100 billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6


def with_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, the smallest `doc_id` in each cluster of transitive matches, and `kept`, true for that document.

    Matching ignores case and whitespace differences. A text shorter than one shingle only matches the same
    words, and all null, empty and blank texts form one cluster. Duplicate rows get the same result. Rows with the
    same id but different text are separate documents. Rows with a null id are kept, with a null `class_id`.
    Empty input returns no rows. Other columns pass through unless an output column has the same name.
    """
    labelled = lookup_join(
        keyed_rows(docs), _find_duplicate_classes(docs, config), DOCUMENT_KEY, "left"
    )
    return unwrap_rows(
        labelled, class_id=col("class_id"), kept=expr("kept IS NOT false")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row per cluster (see `with_duplicate_classes`), plus all rows with a null id."""
    rows = keyed_rows(docs)
    tiebreaker = to_json(col("row").dropFields("text"))
    unique_docs = (
        rows.filter("doc_id IS NOT NULL")
        .withColumn(
            "copy",
            row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy(tiebreaker)),
        )
        .filter("copy = 1")
    )
    canonical_docs = unique_docs.join(
        _find_duplicate_classes(docs, config).filter("kept"), DOCUMENT_KEY, "left_semi"
    )
    return unwrap_rows(
        canonical_docs.select("row").union(rows.filter("doc_id IS NULL").select("row"))
    )


def _find_duplicate_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one `(doc_id, version, class_id, kept)` row per document."""
    return materialize_result(
        docs.sparkSession, partial(_cluster_texts, keyed_texts(docs), config)
    )


def _cluster_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    signatures = materialize_with_cleanup(
        texts.mapInArrow(
            partial(_compute_signatures, config),
            "doc_id bigint, version bigint, digest binary, buckets array<bigint>",
        )
    )
    nodes = materialize_with_cleanup(
        signatures.groupBy("digest")
        .agg(
            F.min(struct(*DOCUMENT_KEY)).alias("first"),
            first("buckets").alias("buckets"),
        )
        .select(
            "digest", "first.*", "buckets", monotonically_increasing_id().alias("node")
        )
    )
    labelled_nodes = nodes.drop("buckets").withColumn("class", col("node"))
    for components in _build_merge_mappings(nodes, texts, config):
        labelled_nodes = _remap_to_components(labelled_nodes, "class", components)
    labelled_nodes = materialize_with_cleanup(labelled_nodes)
    canonical_keys = labelled_nodes.groupBy("class").agg(
        F.min(struct(*DOCUMENT_KEY)).alias("leader")
    )
    canonical_by_digest = lookup_join(
        labelled_nodes.select("digest", "class"), canonical_keys, ["class"]
    )
    return lookup_join(
        signatures.select(*DOCUMENT_KEY, "digest").distinct(),
        canonical_by_digest,
        ["digest"],
    ).select(
        *DOCUMENT_KEY,
        col("leader.doc_id").alias("class_id"),
        (col("leader") == struct(*DOCUMENT_KEY)).alias("kept"),
    )


def _build_merge_mappings(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> list[DataFrame]:
    """Return `(node, component)` mappings that resolve each node to its cluster when applied in order."""
    banded = nodes.select("node", explode("buckets").alias("bucket"))
    members = materialize_with_cleanup(
        lookup_join(
            banded, banded.groupBy("bucket").count().filter("count > 1"), ["bucket"]
        )
    )
    # Use the member with the most collisions across its buckets as the pivot, as it is closest to the original text.
    collision_counts = members.groupBy("node").agg(F.sum("count").alias("met"))
    shingle_udf = sliced_udf(
        partial(_numbered_shingles, config.shingle_words), "array<bigint>"
    )
    node_shingles = materialize_with_cleanup(
        lookup_join(
            texts,
            nodes.join(collision_counts, "node").select(*DOCUMENT_KEY, "node", "met"),
            DOCUMENT_KEY,
        )
        .dropDuplicates(["node"])
        .select("node", "met", shingle_udf("text").alias("shingles"))
    )
    by_bucket = members.join(node_shingles.select("node", "met"), "node").groupBy(
        "bucket"
    )
    pivot_pairs = lookup_join(
        members, by_bucket.agg(expr("max(struct(met, node)).node AS pivot")), ["bucket"]
    )
    pivot_pairs = materialize_with_cleanup(
        pivot_pairs.filter("node != pivot").select("bucket", "node", "pivot")
    )

    distinct_pairs = pivot_pairs.selectExpr("node AS a", "pivot AS b").distinct()
    components = connected_components(
        _filter_similar_pairs(distinct_pairs, node_shingles, config.threshold)
    )
    unresolved_nodes = _find_unresolved_nodes(pivot_pairs, components)
    if unresolved_nodes.isEmpty():
        return [components]
    candidates = _find_candidate_pairs(
        unresolved_nodes.join(node_shingles, "node"), config.threshold
    )
    edges = _filter_similar_pairs(
        candidates, node_shingles, config.threshold
    ).selectExpr("class AS a", "class_right AS b")
    return [components, connected_components(edges)]


def _find_unresolved_nodes(pivot_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return `(node, class)` for the non-pivot members of buckets where those members span multiple clusters."""
    labelled = _remap_to_components(
        pivot_pairs.selectExpr("bucket", "node", "node AS class"), "class", components
    )
    members = lookup_join(
        labelled, _filter_multi_class_keys(labelled, "bucket"), ["bucket"], "left_semi"
    )
    return materialize_with_cleanup(members.select("node", "class").distinct())


def _find_candidate_pairs(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return cross-cluster pairs `(a, class, b, class_right)` that pass the prefix filter (Xiao et al., 2008).

    With shingles ordered from rare to common, the overlap of two texts is bounded by the shingles remaining in
    each from their first shared one. This gives the maximum weight (`largest`) a text can still match at each
    shingle, which limits the search to a short prefix. Cluster members with the same shingle, weight and bound
    are tested as one group (`kind`).
    """
    postings = nodes.select(
        "node",
        "class",
        size("shingles").alias("weight"),
        explode("shingles").alias("shingle"),
    )
    n_remaining = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    )
    prefixes = materialize_with_cleanup(
        lookup_join(
            postings, _filter_multi_class_keys(postings, "shingle"), ["shingle"]
        )
        .withColumn(
            "largest", _max_total_weight(n_remaining, threshold) - col("weight")
        )
        .filter(col("largest") >= floor(col("weight") * threshold))
        .withColumn("kind", xxhash64("shingle", "class", "weight", "largest"))
    )
    groups = prefixes.drop("node").distinct()
    members = prefixes.select("kind", "node", "class")
    group_pairs = (
        lookup_join(groups, groups.filter("weight <= largest"), ["shingle"])
        .filter(
            "class != class_right AND weight_right <= largest AND weight <= largest_right"
        )
        .filter(
            "weight_right < weight OR weight_right = weight AND class_right < class"
        )
        .select("kind", "kind_right")
    )
    return (
        lookup_join(
            lookup_join(group_pairs, members, ["kind"]), members, {"kind_right": "kind"}
        )
        .selectExpr("node AS a", "class", "node_right AS b", "class_right")
        .distinct()
    )


def _filter_multi_class_keys(rows: DataFrame, key: str) -> DataFrame:
    key_stats = rows.groupBy(key).agg(
        expr("min(class) != max(class) AS mixed"), expr("count(*) AS holders")
    )
    return key_stats.filter("mixed").drop("mixed")


def _filter_similar_pairs(
    pairs: DataFrame, node_shingles: DataFrame, threshold: float
) -> DataFrame:
    """Keep the pairs `(a, b)` whose exact similarity is at least `threshold`."""
    shingle_sets = node_shingles.select("node", "shingles")
    overlap = size(array_intersect("shingles", "shingles_right"))
    return (
        lookup_join(
            lookup_join(pairs, shingle_sets, {"a": "node"}), shingle_sets, {"b": "node"}
        )
        .filter(
            size("shingles") + size("shingles_right")
            <= _max_total_weight(overlap, threshold)
        )
        .select(pairs.columns)
    )


def _max_total_weight(overlap: Column, threshold: float) -> Column:
    """Return the maximum combined weight of a pair at which `overlap` meets `threshold`, allowing for rounding error."""
    return floor(overlap * (1 + 1 / threshold) + 1e-6)


def _remap_to_components(
    rows: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    joined = lookup_join(rows, components, {column: "node"}, "left")
    return joined.withColumn(column, coalesce("component", column)).drop("component")


def _compute_signatures(
    config: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        shingles, offsets = sorted_shingle_hashes(batch["text"], config.shingle_words)
        text_idx, first_idx, weights = _count_shingles(shingles, offsets)
        signatures = dart_signatures(
            text_idx, shingles[first_idx], weights, config.bands * config.band_rows
        )
        # Each dart maps to exactly one signature slot, so the sum of a band's fingerprints also identifies the band.
        buckets = signatures.reshape(-1, config.band_rows).sum(axis=1).view(np.int64)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOCUMENT_KEY},
                "digest": [
                    xxhash.xxh3_128_digest(text_shingles)
                    for text_shingles in np.split(shingles, offsets[1:-1])
                ],
                "buckets": to_list_array(
                    buckets, np.arange(len(batch) + 1) * config.bands
                ),
            }
        )


def _numbered_shingles(width: int, texts: pa.Array) -> pa.Array:
    """Hash each shingle with its occurrence number, reducing weighted Jaccard similarity to set Jaccard similarity."""
    shingles, offsets = sorted_shingle_hashes(texts, width)
    _, occurrence = expand_counts(_count_shingles(shingles, offsets)[2])
    return to_list_array(
        mix64(shingles + occurrence.astype(np.uint64) * GOLDEN_RATIO_64).view(np.int64),
        offsets,
    )


def _count_shingles(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first index in `shingles` and frequency of each text's distinct shingles."""
    text_idx, _ = expand_counts(np.diff(offsets))
    first_idx = np.flatnonzero(run_start_mask(text_idx, shingles))
    return text_idx[first_idx], first_idx, np.diff(first_idx, append=len(shingles))
