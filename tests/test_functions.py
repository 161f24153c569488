"""Tests for column expressions against hand-computed values and Python's standard parsers."""

import csv
import io
from datetime import date, datetime

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, expr, length, lit, repeat, transform

from feedmill.functions.dates import (
    age_in_years,
    days_between_ceil,
    parse_timestamp,
    format_run_label,
)
from feedmill.functions.money import total_price
from feedmill.functions.parsing import (
    split_csv_fields,
    split_csv_records,
    unquote_csv_field,
)
from feedmill.functions.series import value_at, value_or_zero_at
from feedmill.functions.text import (
    comma_field,
    contains_ignoring_case,
    is_uuid,
    parse_integer,
    tokenize_words,
)
from feedmill.sources.json_documents import parse_json_body
from tests.helpers import make_df, make_uuid


def assert_expression_results(spark, input_type, expression, expected):
    """Assert that `expression` maps each key of `expected`, supplied as column `x`, to its value."""
    result_df = make_df(
        spark, f"x {input_type}", [(value,) for value in expected]
    ).select("x", expression)
    assert dict(result_df.collect()) == expected


def test_age_rounds_partial_days_up_and_uses_average_year_length(spark):
    ages = {
        date(1990, 6, 7): 30,
        date(1990, 6, 8): 30,
        date(1990, 6, 9): 29,
        None: None,
    }
    ages |= {date(1900, 1, 1): 120, date(2020, 12, 1): 0, date(2021, 12, 1): -1}
    assert_expression_results(
        spark, "date", age_in_years("x", datetime(2020, 6, 7, 9)), ages
    )


def test_days_between_ceil_does_not_round_up_at_midnight(spark):
    days = {
        datetime(2020, 1, 3): 2,
        datetime(2020, 1, 3, 0, 0, 0, 1): 3,
        datetime(2019, 12, 31, 12): 0,
    }
    assert_expression_results(
        spark, "timestamp_ntz", days_between_ceil(lit(date(2020, 1, 1)), col("x")), days
    )


def test_total_price_matches_numpy_rounding(spark):
    prices_df = spark.range(-2000, 20000).select((col("id") / 1000).alias("price"))
    actual = prices_df.select(
        "price", total_price(col("price"), lit(3)).alias("total")
    ).toPandas()
    assert np.array_equal(actual.total, np.round(actual.price * 3, 2))
    assert_expression_results(
        spark,
        "double",
        total_price(col("x"), lit(1)),
        {0.125: 0.12, 1.015: 1.01, 8.345: 8.35, None: None},
    )


def test_parse_timestamp_requires_valid_time_in_exact_format(spark):
    invalid = [
        "2020-02-30 00:00:00",
        "2020-03-08",
        "2020-3-8 02:30:00",
        "2020-03-08T02:30:00",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2020-03-08 02:30:60",
        "2020-03-08 02:30:00\n",
        " 2020-03-08 02:30:00",
        None,
    ]
    expected = {
        "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
        **dict.fromkeys(invalid),
    }
    assert_expression_results(spark, "string", parse_timestamp(col("x")), expected)


def test_parse_integer_rejects_malformed_and_out_of_range_values(spark):
    expected = {
        "007": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "+1", "1 ", "1\n", "1.0", "٣", "-"]),
    }
    assert_expression_results(spark, "string", parse_integer(col("x"), "int"), expected)


def test_is_uuid_requires_canonical_format(spark):
    valid = make_uuid(1)
    expected = {
        valid: True,
        **dict.fromkeys(
            [valid.upper(), valid + "\n", " " + valid, valid[:-1], "", None], False
        ),
    }
    assert_expression_results(spark, "string", is_uuid("x"), expected)


def test_text_helpers(spark):
    assert_expression_results(
        spark,
        "string",
        comma_field("x", 1),
        {"a, b, c, d": " b", "a,": "", "a": None, None: None},
    )
    assert_expression_results(
        spark,
        "string",
        contains_ignoring_case("x", "Wi.Fi"),
        {"WI.FI!": True, "wi-fi": False, None: None},
    )
    expected_tokens = {
        " УЛ.\u00a0 Мира ": ["улица", "мира"],
        "ул.Мира": ["ул.мира"],
        " ": [],
    }
    assert_expression_results(
        spark, "string", tokenize_words("x", {"ул.": "улица"}), expected_tokens
    )


def test_series_values_by_position(spark):
    cases = expr("array(struct(5L AS v), struct(bigint(NULL) AS v))")
    empty_deaths = expr("CAST(array() AS array<struct<v: bigint>>)")
    assert_expression_results(
        spark, "int", value_at(cases, col("x")), {-1: None, 0: 5, 1: None, 2: None}
    )
    assert_expression_results(
        spark,
        "int",
        value_or_zero_at(empty_deaths, col("x"), cases),
        {-1: None, 0: 0, 1: 0, 2: None},
    )


def test_parse_json_body_requires_single_complete_value_matching_schema(spark):
    invalid = [
        '[{"a": 1}, {"a"',
        '[{"a": 1}',
        '[{"a": 1}] x',
        "[]]",
        "[], []",
        '{"a": 1}',
        "[{'a': 1}]",
    ]
    invalid += [
        "null",
        "",
        None,
        '[]],"x":[',
        '[],"x":[]',
        '[],"value":[]',
        "[]}}",
        '[]},"entries":{"value":[]',
    ]
    expected = {
        ' [{"a": 1},\n{"b": 2}] ': [1, None],
        "[]": [],
        **dict.fromkeys(invalid),
    }
    parsed_df = parse_json_body(
        make_df(spark, "body string", zip(expected)), "array<struct<a: int>>"
    )
    assert dict(parsed_df.select("body", "document.a").collect()) == expected


def parse_csv(text):
    return transform(
        split_csv_records(text),
        lambda record: transform(split_csv_fields(record), unquote_csv_field),
    )


FIELD_STRATEGY = st.text(alphabet='ab ,"\r\n\\#\0\uffffя😀', max_size=6)


@settings(max_examples=15, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(FIELD_STRATEGY, min_size=1, max_size=4), min_size=10, max_size=30
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trips_with_python_writer(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert_expression_results(
        spark, "string", parse_csv(col("x")), {buffer.getvalue(): records}
    )


def test_parses_csv_field_with_one_million_escaped_quotes(spark):
    text = concat(lit('a,"'), repeat(lit('""x'), 1_000_000), lit('"\nb'))
    lengths = transform(parse_csv(text), lambda fields: transform(fields, length))
    assert spark.range(1).select(lengths).first()[0] == [[1, 2_000_000], [1]]


def test_run_labels_sort_by_time():
    times = [
        datetime(2020, 6, 7, 9),
        datetime(2020, 6, 7, 9, 0, 0, 5),
        datetime(2020, 10, 1),
    ]
    assert [format_run_label(time) for time in times] == [
        "20200607T090000",
        "20200607T090000.000005",
        "20201001T000000",
    ]
