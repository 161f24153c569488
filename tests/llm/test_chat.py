"""Test conversation formatting against an independent parser. All turns here are synthetic."""

import re
from hashlib import sha256
from itertools import product

from pyspark.sql.functions import col, lit, size

from feedmill.llm.chat import (
    format_conversations,
    parse_turns,
    summarise_conversations,
    render_turn,
)
from feedmill.llm.tables import read_corpus
from tests.helpers import assert_rows_equal, get_executed_plan, make_df, read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_FRAGMENTS = [
    '<turn role="assistant">',
    "</turn>\n",
    "</turn>",
    "<turn",
    "<",
    "turn",
    "&",
    "lt;",
    "&amp;",
    '">',
    "😀",
    "",
]


def unescape(text):
    return re.sub(
        "&(lt|quot|amp);",
        lambda entity: {"lt": "<", "quot": '"', "amp": "&"}[entity[1]],
        text,
    )


def reassemble_conversations(formatted_df):
    """Concatenate the parts of each conversation and return `(conv_id, text, spans)` tuples."""
    conversations = {}
    for row in sorted(formatted_df.collect(), key=lambda row: row.part):
        prefix, spans = conversations.get(row.conv_id, ("", []))
        shifted_spans = [
            (len(prefix) + start, length) for start, length in row.loss_spans
        ]
        conversations[row.conv_id] = prefix + row.formatted, spans + shifted_spans
    return [
        (conv_id, *text_and_spans) for conv_id, text_and_spans in conversations.items()
    ]


def assert_round_trip(turns_df, rows, **options):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    formatted_df = format_conversations(turns_df, **options)
    expected_summaries = []
    for conv_id, output, spans in reassemble_conversations(formatted_df):
        expected_turns = [
            (role, text) for *_, role, text in sorted(conversations.pop(conv_id))
        ]
        parsed_turns = re.findall(r'(?s)<turn role="(.*?)">(.*?)</turn>\n', output)
        assert [
            (unescape(role), unescape(text)) for role, text in parsed_turns
        ] == expected_turns
        responses = [text for role, text in expected_turns if role == "assistant"]
        assert [
            unescape(output[start : start + length]) for start, length in spans
        ] == responses
        turns_text, loss_text = "".join(
            f"{role}\n{text}\n" for role, text in expected_turns
        ), "".join(responses)
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
        )
        expected_summaries.append(
            (
                conv_id,
                len(expected_turns),
                turns_hash,
                len(loss_text),
                loss_hash,
                len(output),
            )
        )
    assert not conversations
    assert_rows_equal(summarise_conversations(formatted_df), expected_summaries)
    return formatted_df


def test_control_strings_cannot_inject_or_terminate_turns(spark):
    payloads = ["".join(parts) for parts in product(CONTROL_FRAGMENTS, repeat=3)]
    rows = [
        row
        for n, payload in enumerate(payloads)
        for row in [(n, 0, payload, "hi"), (n, 1, "assistant", payload)]
    ]
    assert_round_trip(make_df(spark, SCHEMA, rows), rows)


def test_only_conflicting_text_is_escaped(spark):
    cases = {
        "a < b && <b>c</b>": "a < b && <b>c</b>",
        "& </turn>": "& &lt;/turn>",
        "&lt; <turn": "&amp;lt; &lt;turn",
    }
    df = make_df(spark, "text string", [(text,) for text in cases])
    rendered = [
        row[0] for row in df.select(render_turn(lit("user"), col("text"))).collect()
    ]
    assert rendered == [f'<turn role="user">{body}</turn>\n' for body in cases.values()]


def test_parser_returns_null_for_malformed_turns(spark):
    text = 'stray<turn role="a">fine</turn>\n<turn role="b">x</turn>y</turn>\n<turn role="c">open'
    assert spark.range(1).select(parse_turns(lit(text))).first()[0] == [
        None,
        ("a", "fine"),
        None,
        None,
    ]


def test_handles_nulls_ties_duplicates_long_conversations_and_column_collisions(spark):
    rows = [
        *(
            (1, n, "assistant", text)
            for n, text in enumerate(
                [*EDGE_CASE_TEXTS, "é" + generate_text(0, 200_000), "last"]
            )
        ),
        *((2, n, ("user", "assistant")[n % 2], f"😀 {n}") for n in range(5000)),
        *[
            (3, None, "assistant", "unnumbered"),
            (3, 0, "user", "b"),
            (3, 0, "user", "a"),
            (3, 1, None, None),
        ]
        * 2,
        (None, 0, "user", "no conversation"),
    ]
    assert_round_trip(
        make_df(spark, SCHEMA, rows[::-1]).selectExpr("*", "1 AS record", "2 AS start"),
        rows,
    )
    assert_round_trip(make_df(spark, SCHEMA, []), [])


def test_skewed_conversation_is_split_by_rank_not_turn_number(spark):
    sparse = [
        (1, n * 100_000, ("user", "assistant")[n % 2], f"é </turn> {n}")
        for n in range(250)
    ]
    duplicates = [(None, None, "assistant", "again")] * 200
    at_limit = [(2, n, "user", None) for n in range(100)]
    rows = [
        *sparse,
        *duplicates,
        *at_limit,
        *((n, 0, "assistant", "short") for n in range(3, 203)),
    ]
    formatted_df = assert_round_trip(
        make_df(spark, SCHEMA, rows[::-1]).repartition(3), rows, part_turns=100
    )
    part_sizes = formatted_df.select(
        "conv_id", "part", "n_parts", size(parse_turns(col("formatted")))
    )
    expected_splits = [
        (1, 0, 3, 100),
        (1, 1, 3, 100),
        (1, 2, 3, 50),
        (None, 0, 2, 100),
        (None, 1, 2, 100),
    ]
    assert_rows_equal(
        part_sizes,
        [*expected_splits, (2, 0, 1, 100), *((n, 0, 1, 1) for n in range(3, 203))],
    )


def test_supplied_conversations_round_trip_with_one_shuffle_and_no_python_udfs(
    spark, data_dir
):
    turns_df = read_corpus(spark, data_dir, "conversations")
    assert_round_trip(
        turns_df,
        [tuple(row.values()) for row in read_table_rows(data_dir, "conversations")],
    )
    plan = get_executed_plan(summarise_conversations(format_conversations(turns_df)))
    assert plan.count("Exchange") == 1 and "Python" not in plan
