"""Chat formatting with round-trip validation.

    conversation = turn*
    turn         = '<turn role="' name '">' body '</turn>' line break

A name cannot contain `"` or `<`, and a body cannot contain `<turn` or `</turn>`. In both, `&lt;`, `&quot;` and
`&amp;` encode `<`, `"` and `&`. Each turn is first rendered unescaped, parsed, and compared with its input.
Stricter escaping is applied only if the round trip fails, so ordinary text, code and markup stay unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    flatten,
    length,
    lit,
    locate,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
)

from feedmill.llm.frames import materialize_with_cleanup
from feedmill.operators.joins import lookup_join
from feedmill.operators.ranking import number_rows

_OPEN = '<turn role="'
_OPEN_END = '">'
_CLOSE = "</turn>\n"
_TURN_PATTERN = r'(?s)\A<turn role="([^"<]*)">(.*)</turn>\n\z'

_UNESCAPES = {"&lt;": "<", "&quot;": '"', "&amp;": "&"}
_NAME_ESCAPES = {"<": "&lt;", '"': "&quot;"}
_BODY_ESCAPES = {"<turn": "&lt;turn", "</turn>": "&lt;/turn>"}
# Replacements for (name, body), ordered from no escaping to a level that always round-trips.
_ESCAPE_LEVELS = (
    ({}, {}),
    (_NAME_ESCAPES, _BODY_ESCAPES),
    ({"&": "&amp;", **_NAME_ESCAPES}, {"&": "&amp;", **_BODY_ESCAPES}),
)
_BLOCK_CHARS = 4096
_PART_KEY = ["conv_id", "part"]


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of unescaped `(role, text)` structs. Malformed segments become null."""

    def parse_record(record: Column) -> Column:
        name = regexp_extract(record, _TURN_PATTERN, 1)
        body = regexp_extract(record, _TURN_PATTERN, 2)
        turn = struct(
            _replace_all(name, _UNESCAPES).alias("role"),
            _replace_all(body, _UNESCAPES).alias("text"),
        )
        return when(record.rlike(_TURN_PATTERN) & ~body.contains("</turn>"), turn)

    return transform(split(formatted, "(?=<turn)"), parse_record)


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn with the minimal escaping that round-trips `role` and `text`. Nulls are treated as empty.

    The parser splits before every opening tag, so turns that round-trip individually also do so when concatenated.
    """
    role, text = coalesce(role, lit("")), coalesce(text, lit(""))
    expected = array(struct(role.alias("role"), text.alias("text")))
    candidates = (
        concat(
            lit(_OPEN),
            _replace_all(role, name_map),
            lit(_OPEN_END),
            _replace_all(text, body_map),
            lit(_CLOSE),
        )
        for name_map, body_map in _ESCAPE_LEVELS
    )
    return coalesce(
        *(
            when(parse_turns(candidate) == expected, candidate)
            for candidate in candidates
        )
    )


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", part_turns: int = 4096
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as `(conv_id, part, n_parts, formatted, loss_spans)`.

    Each conversation produces one row, unless it exceeds `part_turns` turns. Longer conversations are split at
    turn boundaries into zero-indexed parts, which are formatted in parallel and concatenate to the full text.
    `loss_spans` holds the `(start, length)` of each `trained_role` body, in code points, with zero-based offsets
    into that row's text.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null `conv_id` form one conversation. Other columns are ignored, and
    empty input returns no rows.
    """
    if part_turns < 1:
        raise ValueError("A part must hold at least one turn")
    role = col("role")
    text = col("text")
    record = col("record")
    order_by = [asc_nulls_last("turn"), role, text]
    running_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_turns = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    rendered_turns = (
        _split_into_parts(filled_turns, order_by, part_turns)
        .withColumn("record", render_turn(role, text))
        .withColumn(
            "start", F.sum(length(record)).over(running_window) - length(record)
        )
    )
    header_len = locate(_OPEN_END, record, len(_OPEN) + 1) - 1 + len(_OPEN_END)
    body_span = struct(
        (col("start") + header_len).alias("start"),
        (length(record) - header_len - len(_CLOSE)).alias("length"),
    )
    return rendered_turns.groupBy(*_PART_KEY, "n_parts").agg(
        array_join(
            sort_array(collect_list(struct("start", record)))["record"], ""
        ).alias("formatted"),
        sort_array(collect_list(when(role == trained_role, body_span))).alias(
            "loss_spans"
        ),
    )


def summarise_conversations(parts: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests from the output of `format_conversations`.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_chars` and `loss_sha256`
    cover the text selected by the loss mask. Parts are parsed before the shuffle. SHA-256 digests cannot be
    merged, so the parsed text of a multi-part conversation is hashed by a single task and must fit in its memory.
    """
    is_single_part = col("n_parts") == 1
    hash_columns = ["lines", "trained"]
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_parts = (
        parts.withColumn("turns", parse_turns(col("formatted")))
        .withColumn("trained", extract_loss_text(col("formatted"), col("loss_spans")))
        .withColumn("lines", array_join(lines, ""))
        .select(
            "conv_id",
            size("turns").alias("n_turns"),
            length("trained").alias("loss_chars"),
            length("formatted").alias("formatted_chars"),
            when(
                is_single_part,
                struct(*(sha2(name, 256).alias(name) for name in hash_columns)),
            ).alias("digests"),
            when(~is_single_part, struct("part", *hash_columns)).alias("piece"),
        )
    )

    def compute_digest(name: str) -> Column:
        full_text = array_join(sort_array(collect_list("piece"))[name], "")
        return coalesce(first("digests")[name], sha2(full_text, 256))

    return parsed_parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        compute_digest("lines").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        compute_digest("trained").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text of all loss spans.

    Indexing by code point scans from the start of a string, so the text is split into short blocks first.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first_block = (span["start"] / _BLOCK_CHARS).cast("int")
        n_full_blocks = (span["length"] / _BLOCK_CHARS).cast("int")
        chunk = array_join(F.slice(blocks, first_block + 1, n_full_blocks + 2), "")
        return _replace_all(
            substring(
                chunk, (span["start"] % _BLOCK_CHARS + 1).cast("int"), span["length"]
            ),
            _UNESCAPES,
        )

    # Wrap the blocks in a single-element array so the text is split only once.
    wrapped_blocks = array(
        regexp_extract_all(formatted, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    )
    span_texts = transform(
        wrapped_blocks,
        lambda blocks: transform(loss_spans, lambda span: extract_span(blocks, span)),
    )
    return array_join(flatten(span_texts), "")


def _split_into_parts(
    turns: DataFrame, order_by: list[Column], part_turns: int
) -> DataFrame:
    """Add `part` and `n_parts`, and repartition to co-locate each part's turns. Long conversations are range-sorted."""
    long_convs = materialize_with_cleanup(
        turns.groupBy("conv_id").count().filter(col("count") > part_turns)
    )
    single_part_exprs = ["*", "0L AS part", "1L AS n_parts"]
    if long_convs.isEmpty():
        return turns.selectExpr(*single_part_exprs).repartition("conv_id")
    short_df, long_df = (
        lookup_join(turns, long_convs, ["conv_id"], how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    # Identical turns are interchangeable. Breaking ties by source partition lets the sort split a skewed key.
    numbered = number_rows(
        long_df.withColumn("origin", spark_partition_id()),
        ["conv_id", *order_by, "origin"],
        "n",
    )
    row_bounds = numbered.groupBy("conv_id").agg(
        F.min("n").alias("first"), F.max("n").alias("last")
    )
    split_df = lookup_join(
        numbered, row_bounds, ["conv_id"], nulls_match=True
    ).selectExpr(
        *turns.columns,
        f"(n - first) DIV {part_turns} AS part",
        f"(last - first) DIV {part_turns} + 1 AS n_parts",
    )
    return (
        short_df.selectExpr(*single_part_exprs).union(split_df).repartition(*_PART_KEY)
    )


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
