"""Strict JSON and CSV parsing for string columns."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    explode,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENVELOPE_KEY = f"k{token_hex(12)}"

# A CSV field is an optional quoted part followed by anything up to a comma or a line ending. The quantifiers
# are possessive, so matching takes linear time and constant stack space regardless of field length.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD_PATTERN = f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"
# Matches zero or more complete fields followed by an unterminated quoted field.
_ENDS_IN_QUOTES_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
_BYTE_ORDER_MARK = "\ufeff"


def evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` only once per row. Use at the top level of a `select`, at most once per `select`.

    Predicate pushdown inlines a column's expression into every pushed filter, which would parse a document
    several times. Spark does not push filters on a generator's output through the generator.
    """
    return explode(array(expr))


def parse_json_envelope(text: Column | str, schema: str) -> Column:
    """Wrap JSON text in an envelope and parse it. Extract the value with `unwrap_json_envelope`.

    Plain `from_json` accepts trailing garbage, coerces an object to a single-element array, and may partially
    parse a truncated document. The envelope rejects these cases by requiring exactly two entries: the input,
    followed by a random key that the input cannot predict or forge.
    """
    wrapped = concat(
        lit(f'{{"{_ENVELOPE_KEY}":{{"value":'),
        text,
        lit(f',"{_ENVELOPE_KEY}":null}}}}'),
    )
    return from_json(
        wrapped, f"struct<{_ENVELOPE_KEY}: map<string, {schema}>>", _STRICT_JSON_OPTIONS
    )[_ENVELOPE_KEY]


def unwrap_json_envelope(col_name: str) -> Column:
    """Return an envelope column's value, or null unless it is exactly one well-formed value matching the schema."""
    return F.expr(
        f"if(map_keys({col_name}) = array('value', '{_ENVELOPE_KEY}'), {col_name}['value'], NULL)"
    )


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, dropping the byte-order mark and empty lines but preserving quoted line breaks."""
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return array_remove(
        regexp_extract_all(without_bom, lit(_CSV_RECORD_PATTERN), 0), ""
    )


def csv_ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a CSV line ends inside a quoted field, meaning the record continues on the next line."""
    from_field_start = concat(lit('"'), line) if starts_in_quotes else line
    return when(
        line.contains('"'), from_field_start.rlike(_ENDS_IN_QUOTES_PATTERN)
    ).otherwise(starts_in_quotes)


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into raw fields, preserving their quotes.

    `from_csv` does not report the field count, and a U+FFFF in one row corrupts the next row it parses.
    """
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a CSV field without trimming whitespace."""
    return when(
        field.startswith('"'), regexp_replace(field, r'\A"|"("?)', "$1")
    ).otherwise(field)
