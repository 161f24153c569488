"""An exact edit-distance join that uses blocking to compare only near-identical strings.

Each name is split into five segments. Two edits affect at most two of them, so a text within distance 2 matches
the name on all the others. Each name is therefore assigned to one bucket per choice of excluded segments, keyed
by the retained segments. A text probes every bucket it could match, allowing for the difference in length.

Names that differ only within two segments, such as numbered series, produce a skewed bucket. Instead of being
compared pairwise, such a bucket is split recursively on the excluded segments until it is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, levenshtein, lit, xxhash64

from feedmill.functions.parsing import evaluate_once
from feedmill.operators.joins import lookup_join
from feedmill.operators.reshape import repartition_small_input, union_by_name
from feedmill.storage import materialize

_NUM_PIECES = 5
NAMES_PER_BUCKET = 128


def edit_distance_join(
    texts: DataFrame,
    names: DataFrame,
    max_distance: int = 2,
    split_threshold: int = NAMES_PER_BUCKET,
    within: Sequence[str] = (),
    condition: str = "true",
) -> DataFrame:
    """Return all row pairs whose `text` and `name` have a Levenshtein `distance` of at most `max_distance`.

    `texts` and `names` must have distinct rows without nulls and share only the `within` columns, which act as
    equi-join keys. Pairs must also satisfy `condition`. Both are applied before pairs are formed or shuffled.
    Distances count code points, and `max_distance` must be 1 or 2. `split_threshold` is the number of names
    above which a bucket is split further; it does not affect the result.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    text_gaps = _enumerate_gaps(max_distance)
    name_gaps = [gap for gap in text_gaps if gap[4:] == (0, 0)]
    bucket = xxhash64(lit(0), *within)
    texts = texts.withColumns({"bucket": bucket, "rest": col("text")})
    names = names.withColumns({"bucket": bucket, "rest": col("name")}).drop(*within)

    candidates = []
    while True:
        texts = _assign_buckets(repartition_small_input(texts, "text"), text_gaps)
        names = _assign_buckets(repartition_small_input(names, "name"), name_gaps)
        # Names that differ in at most `max_distance` characters cannot be split any further.
        bucket_sizes = (
            names.filter(f"length(rest) > {max_distance}").groupBy("bucket").count()
        )
        skewed_buckets = bucket_sizes.filter(f"count > {split_threshold:d}").select(
            "bucket"
        )
        if not skewed_buckets.count():
            candidates.append(_match_within_buckets(texts, names, max_distance))
            break
        skewed_buckets = materialize(skewed_buckets)
        candidates.append(
            _match_within_buckets(
                texts,
                lookup_join(names, skewed_buckets, ["bucket"], "left_anti"),
                max_distance,
            )
        )
        texts = materialize(lookup_join(texts, skewed_buckets, ["bucket"], "left_semi"))
        names = materialize(
            lookup_join(
                names, texts.select("bucket").distinct(), ["bucket"], "left_semi"
            )
        )

    distance = evaluate_once(levenshtein("text", "name", max_distance)).alias(
        "distance"
    )
    return (
        union_by_name(*candidates)
        .filter(condition)
        .distinct()
        .select("*", distance)
        .filter("distance >= 0")
    )


def _enumerate_gaps(max_distance: int) -> list[tuple[int, ...]]:
    """List the ways to exclude segments [a, b) and [c, d), with each gap's length delta (text minus name)."""
    length_deltas = range(-max_distance, max_distance + 1)
    one_gap = [
        (start, start + max_distance, _NUM_PIECES, _NUM_PIECES, delta, 0)
        for start, delta in product(
            range(_NUM_PIECES - max_distance + 1), length_deltas
        )
    ]
    two_gaps = [
        (first, first + 1, second, second + 1, *deltas)
        for (first, second), deltas in product(
            combinations(range(_NUM_PIECES), 2), product((-1, 0, 1), repeat=2)
        )
        if second > first + 1
    ]
    return one_gap + two_gaps if max_distance == 2 else one_gap


def _assign_buckets(df: DataFrame, gaps: list[tuple[int, ...]]) -> DataFrame:
    """Emit one row per split of `rest`, hashing retained segments into `bucket` and leaving excluded ones in `rest`."""
    passthrough_cols = [name for name in df.columns if name not in ("bucket", "rest")]
    gap_structs = ", ".join(f"struct{gap}" for gap in gaps)
    return (
        df.selectExpr(
            "*",
            f"inline(array({gap_structs})) AS (a, b, c, d, first_stretch, second_stretch)",
        )
        .selectExpr("*", "length(rest) - first_stretch - second_stretch AS name_length")
        .selectExpr(
            *passthrough_cols,
            "rest",
            "xxhash64(bucket, name_length, a, c) AS bucket",
            "name_length",
            f"int(a * name_length DIV {_NUM_PIECES}) AS a",
            f"int(b * name_length DIV {_NUM_PIECES}) + first_stretch AS b",
            f"int(c * name_length DIV {_NUM_PIECES}) + first_stretch AS c",
            f"int(d * name_length DIV {_NUM_PIECES}) + first_stretch + second_stretch AS d",
        )
        .filter("name_length >= 0 AND a <= b AND c <= d")
        .selectExpr(
            *passthrough_cols,
            "xxhash64(bucket, left(rest, a), substr(rest, b + 1, c - b), substr(rest, d + 1)) AS bucket",
            "substr(rest, a + 1, b - a) || substr(rest, c + 1, d - c) AS rest",
        )
    )


def _match_within_buckets(
    texts: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Return pairs whose retained segments hash to the same bucket and excluded ones are within `max_distance`."""
    # Spark's size estimates ignore the row explosion, so hint a sort-merge join to avoid broadcasting either side.
    pairs = texts.join(
        names.withColumnRenamed("rest", "name_rest").hint("merge"), "bucket"
    )
    return pairs.filter(f"levenshtein(rest, name_rest, {max_distance}) >= 0").drop(
        "bucket", "rest", "name_rest"
    )
