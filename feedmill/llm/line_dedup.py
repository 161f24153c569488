"""Deduplicate runs of lines using a suffix array over line ids, without Python UDFs.

1. Map lines to ids. Unique lines cannot be part of a repeat, so they only delimit segments of repeated lines.
2. Sort the suffixes of those segments by prefix doubling, up to the maximum depth any run needs to qualify.
3. Compute the longest common prefix (LCP) length of adjacent suffixes. An interval with LCP >= n contains all
   occurrences of one run of n lines.
4. Mark all but the earliest occurrence in each interval, and merge overlapping or adjacent ranges into maximal runs.
"""

from __future__ import annotations

from functools import partial
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    greatest,
    isnull,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from feedmill.llm.frames import (
    DOCUMENT_KEY,
    keyed_rows,
    keyed_texts,
    materialize_with_cleanup,
    materialize_result,
    unwrap_rows,
)
from feedmill.llm.prefix_doubling import pair_ranks, rerank, rank_pairs
from feedmill.operators.joins import lookup_join
from feedmill.operators.ranking import number_rows

_POSITION_KEY = [*DOCUMENT_KEY, "at"]
_STRETCH_KEY = [*DOCUMENT_KEY, "stretch"]
_INTERVAL_KEY = ["length", "opens"]
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"
# Runs of only blank lines and punctuation below this character count are treated as formatting, not duplicates.
_LAYOUT_CHARS = 50


def remove_repeated_lines(
    docs: DataFrame, min_chars: int | None = None, min_lines: int = 1
) -> DataFrame:
    """Remove repeated runs of whole lines from `text`, keeping first occurrences and short formatting-only runs.

    A repeated line containing a letter or digit is removed regardless of length. Other lines, such as a blank
    line or `}`, are removed only within a repeated run that has a letter or digit, or at least 50 characters.
    Occurrences are ordered by document id, then line number. Lines are split on `\\n` and compared verbatim using
    a 128-bit hash. Adds `removed_runs` (see `find_repeated_runs`) and `n_removed_lines`.

    If `min_chars` is set, only length matters: a run needs at least that many characters, counting one newline
    per line. In both modes it needs at least `min_lines` lines.

    Null text stays null, and text with all lines removed becomes empty. Duplicate rows count as one document
    and get the same result. Rows with the same id but different text are ordered by text hash. Rows with a null
    id are excluded from deduplication and keep their text. Empty input returns no rows. Other columns pass
    through unless an output column has the same name.
    """
    runs = materialize_result(
        docs.sparkSession, partial(_collect_repeated_runs, docs, min_chars, min_lines)
    )
    docs_with_runs = lookup_join(keyed_rows(docs), runs, DOCUMENT_KEY, "left")
    removed_runs = coalesce(sort_array("runs"), array())
    return unwrap_rows(
        docs_with_runs,
        text=when(isnull("runs"), col("row.text")).otherwise(
            _remove_runs(col("row.text"), removed_runs)
        ),
        removed_runs=removed_runs,
        n_removed_lines=aggregate(
            removed_runs["n_lines"], lit(0), lambda acc, n_lines: acc + n_lines
        ),
    )


def find_repeated_runs(
    docs: DataFrame, min_chars: int | None = None, min_lines: int = 1
) -> DataFrame:
    """Return `(doc_id, version, first_line, n_lines, source_doc_id)` for each maximal run of lines to remove.

    Line numbers are zero-based. `source_doc_id` is the document where the start of the run first occurs.
    """
    positions, levels = _sort_suffixes(_find_repeated_lines(docs, min_chars, min_lines))
    suffixes = positions.groupBy("rank", "shortest", "longest").agg(
        F.min(struct(*_POSITION_KEY)).alias("first")
    )
    suffix_array = number_rows(suffixes, ["rank"], "place")
    members = _lcp_intervals(_with_lcp(suffix_array, levels), suffix_array.count())
    with_source = lookup_join(
        members,
        members.groupBy(*_INTERVAL_KEY).agg(F.min("first").alias("source")),
        _INTERVAL_KEY,
    )
    occurrences = lookup_join(
        positions, with_source.select("rank", "length", "source"), ["rank"]
    )

    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("at")
    start = col("at")
    stop = col("at") + col("length")
    prev_max_stop = F.max(stop).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.filter(struct(*_POSITION_KEY) > col("source"))
        .withColumn("opens", coalesce(start > prev_max_stop, lit(True)))
        .withColumn("first_line", F.max(when(col("opens"), start)).over(doc_window))
        .groupBy(*DOCUMENT_KEY, "first_line")
        .agg(
            (F.max(stop) - F.min(start)).alias("n_lines"),
            expr("min_by(source.doc_id, struct(at, -length)) AS source_doc_id"),
        )
    )


def _collect_repeated_runs(
    docs: DataFrame, min_chars: int | None, min_lines: int
) -> DataFrame:
    run = struct("first_line", "n_lines", "source_doc_id")
    return (
        find_repeated_runs(docs, min_chars, min_lines)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(run).alias("runs"))
    )


def _find_repeated_lines(
    docs: DataFrame, min_chars: int | None, min_lines: int
) -> DataFrame:
    """Return the repeated lines with their line id (`rank`) and segment of consecutive repeated lines (`stretch`).

    `shortest` is the minimum line count of a qualifying run starting at this line, or null if the segment ends
    first. Runs of up to `longest` lines would not qualify without their first line. These runs cover every longer
    repeat. If `min_chars` is unset, a line with a letter or digit meets the character threshold on its own.
    """
    char_threshold = _LAYOUT_CHARS if min_chars is None else max(min_chars, 1)
    line_chars = expr("length(line) + 1L")
    if min_chars is None:
        line_chars = when(
            col("line").rlike(_ALPHANUMERIC_PATTERN), char_threshold
        ).otherwise(line_chars)
    lines = materialize_with_cleanup(
        keyed_texts(docs)
        .select(*DOCUMENT_KEY, posexplode(split("text", "\n")).alias("at", "line"))
        .withColumn("chars", line_chars)
        .selectExpr(
            *_POSITION_KEY,
            "chars",
            "xxhash64(line) AS head",
            "xxhash64(1, line) AS tail",
        )
    )
    repeated_lines = rerank(lines, rank_pairs(lines, drop_unique=True)).distinct()
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("at")
    segment_window = Window.partitionBy(*_STRETCH_KEY).orderBy("before")
    lookahead_window = segment_window.rangeBetween(0, char_threshold - 1)
    min_run_lines = greatest(
        count("*").over(lookahead_window).cast("int"), lit(min_lines)
    )
    meets_thresholds = (col("to_end") >= min_lines) & (
        F.sum("chars").over(lookahead_window) >= char_threshold
    )
    return materialize_with_cleanup(
        repeated_lines.withColumn("stretch", col("at") - row_number().over(doc_window))
        .withColumn("before", F.sum("chars").over(doc_window) - col("chars"))
        .withColumn(
            "to_end",
            F.max("at").over(Window.partitionBy(*_STRETCH_KEY)) - col("at") + 1,
        )
        .withColumn("shortest", when(meets_thresholds, min_run_lines))
        .withColumn(
            "longest",
            greatest(
                "shortest", coalesce(lead("shortest").over(segment_window), "to_end")
            ),
        )
        .select(*_STRETCH_KEY, "at", "shortest", "longest", "rank")
    )


def _sort_suffixes(positions: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return positions ranked by suffix, and one table per doubling round mapping each rank to its two halves."""
    max_depth = positions.agg(F.max("longest")).first()[0] or 1
    levels = []
    while (prefix_len := 2 ** len(levels)) < max_depth:
        pairs = materialize_with_cleanup(
            pair_ranks(positions, prefix_len, _STRETCH_KEY)
        )
        levels.append(materialize_with_cleanup(rank_pairs(pairs, drop_unique=False)))
        positions = rerank(pairs, levels[-1])
    return (
        materialize_with_cleanup(
            positions.filter("shortest IS NOT NULL").drop("stretch")
        ),
        levels,
    )


def _with_lcp(suffix_array: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add `lcp`, the number of leading lines each suffix shares with its predecessor in the suffix array.

    Walks the doubling levels in reverse. If the first halves of two ranks match, their length is added and the
    second halves are compared next. Otherwise the comparison continues within the first halves.
    """
    predecessors = suffix_array.selectExpr("place + 1 AS place", "rank AS other")
    pairs = suffix_array.join(predecessors, "place", "left").withColumns(
        {"own": col("rank"), "lcp": lit(0)}
    )
    for level, halves in reversed(list(enumerate(levels))):
        pairs = lookup_join(
            lookup_join(pairs, halves, {"own": "rank"}, "left"),
            halves,
            {"other": "rank"},
            "left",
        ).selectExpr(
            *suffix_array.columns,
            "if(head = head_right, tail, head) AS own",
            "if(head = head_right, tail_right, head_right) AS other",
            f"lcp + if(head = head_right, {2**level}, 0) AS lcp",
        )
    return pairs.drop("own", "other")


def _lcp_intervals(suffix_array: DataFrame, size: int) -> DataFrame:
    """Return one row per suffix and run `length`, with the start index of its LCP interval in `opens`.

    The interval starts at the last index, at or before the suffix, where the LCP is below `length`. The array is
    scanned in sqrt(size) blocks, and one row per block and length carries open intervals across block boundaries.
    """
    blocked_suffixes = materialize_with_cleanup(
        suffix_array.selectExpr(
            "place",
            "rank",
            "first",
            "lcp",
            "explode(sequence(shortest, longest)) AS length",
        )
        .withColumn("block", expr(f"place DIV {isqrt(size) + 1}"))
        .withColumn("opens", expr("if(lcp < length, place, 0)"))
    )
    carryover = (
        blocked_suffixes.groupBy("length", "block")
        .agg(F.max("opens").alias("opens"))
        .selectExpr(
            "length",
            "block + 1 AS block",
            "max(opens) OVER (PARTITION BY length ORDER BY block) AS carried",
        )
    )
    local_start = F.max("opens").over(
        Window.partitionBy("length", "block").orderBy("place")
    )
    scanned = (
        blocked_suffixes.repartition("block")
        .withColumn("opens", local_start)
        .join(carryover, ["length", "block"], "left")
    )
    return materialize_with_cleanup(
        scanned.selectExpr(
            "rank", "first", "length", "greatest(opens, carried) AS opens"
        )
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    starts = concat(
        array(lit(0)), transform(runs, lambda run: run["first_line"] + run["n_lines"])
    )

    def get_remaining_lines(lines: Column) -> Column:
        stops = concat(runs["first_line"], array(F.size(lines)))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )

    # Wrap the lines in a single-element array so the text is split only once.
    wrapped_lines = array(split(text, "\n"))
    return array_join(flatten(transform(wrapped_lines, get_remaining_lines)), "\n")
