"""CSV parsing against a declared layout, with exact header validation, typed fields and rejection reasons.

Spark's CSV reader compares headers case-insensitively, prunes the columns that a query does not use,
and does not expose a row's record number within its file. Files are therefore split into records and fields
with column expressions. Both readers return one row per record, including the header:

* `record` is the raw text, `record_no` is its index in the file, and `is_header` is true for index 0.
* `problem` is `empty` or `bad_header` on a header row, `wrong_width`, `wrong_type` or `unclosed_quote` on
  a data row, or null if the row is valid. A rejected file yields only its header row.
* The layout's fields follow, cast to their declared types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    get,
    inline,
    lag,
    last,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from feedmill.functions.dates import parse_timestamp
from feedmill.functions.parsing import (
    csv_ends_in_quotes,
    split_csv_fields,
    split_csv_records,
    unquote_csv_field,
    evaluate_once,
)
from feedmill.functions.text import parse_integer
from feedmill.operators.reshape import union_by_name
from feedmill.sources.landing import read_lines
from feedmill.storage import materialize

# A text segment can start either outside or inside a quoted field.
_QUOTE_START_STATES = ("outside", "inside")


@dataclass(frozen=True)
class CsvField:
    """A CSV column: its `heading` in the file, and its output `name` and `type`."""

    heading: str
    name: str
    type: str = "string"

    def parse(self, text: Column) -> Column:
        """Cast `text` to the field's type, returning null if it is invalid."""
        if self.type in ("int", "bigint"):
            return parse_integer(text, self.type)
        if self.type == "timestamp_ntz":
            return parse_timestamp(text)
        return text.try_cast(self.type)


@dataclass(frozen=True)
class CsvLayout:
    """The ordered fields of a CSV file and the tokens that are read as null."""

    fields: tuple[CsvField, ...]
    null_tokens: tuple[str, ...] = ("", "NA", "N/A", "NaN", "NULL", "null")

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def header_problem(self, header: Column) -> Column:
        """Return `empty` if the header is missing, `bad_header` if it is not an exact match, otherwise null."""
        expected = lit([field.heading for field in self.fields])
        actual = transform(split_csv_fields(header), unquote_csv_field)
        return when(header.isNull(), "empty").when(actual != expected, "bad_header")


def parse_csv_files(files_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each file's `body` into typed records without a shuffle. Other columns are passed through."""
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    records_df = (
        files_df.select(
            *passthrough_cols,
            evaluate_once(split_csv_records(col("body"))).alias("records"),
        )
        .withColumn("problem", layout.header_problem(get("records", 0)))
        .selectExpr(
            *passthrough_cols,
            "problem",
            "posexplode(if(problem IS NULL, records, array(get(records, 0)))) AS (record_no, record)",
        )
        .selectExpr(
            *passthrough_cols,
            "bigint(record_no) AS record_no",
            "record",
            "record_no = 0 AS is_header",
            "problem",
        )
    )
    return _cast_and_validate_records(records_df, layout)


def scan_csv(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read each `file` at `path` in parallel splits. Supports any file size and quoted line breaks anywhere.

    A split may start inside a quoted field, so it is parsed under both start states. A cumulative scan over
    one summary row per split then resolves each split's actual start state and record offset. If a quote is
    never closed, every line from that point on is rejected individually.
    """
    lines_df = read_lines(spark, path).withColumns(
        {
            f"open_{start}": csv_ends_in_quotes(col("line"), start == "inside")
            for start in _QUOTE_START_STATES
        }
    )
    split_window = Window.partitionBy("file", "split").orderBy("stamp")
    has_text = ~col("line").isin("", "\r")
    continuation_flags = {
        f"went_on_{start}": lag(f"open_{start}", 1, start == "inside").over(
            split_window
        )
        for start in _QUOTE_START_STATES
    }
    record_counts = {
        f"records_{start}": count_if(has_text & ~col(f"went_on_{start}")).over(
            split_window
        )
        for start in _QUOTE_START_STATES
    }
    lines_df = materialize(
        _accumulate_quote_states(lines_df, split_window)
        .withColumns(continuation_flags)
        .withColumns(record_counts)
    )

    numbered_df = lines_df.join(
        _compute_split_start_states(lines_df), ["file", "split"]
    ).selectExpr(
        "file",
        "records_before + if(starts_inside, records_inside, records_outside) - 1 AS record_no",
        "if(starts_inside, open_inside, open_outside) AS goes_on",
        "if(starts_inside, went_on_inside, went_on_outside) AS went_on",
        "struct(split, stamp, if(endswith(line, '\\r') AND NOT goes_on, left(line, len(line) - 1), line) AS line) part",
        "unclosed_no",
    )
    is_single_line = expr("NOT (goes_on OR went_on) OR record_no <=> unclosed_no")
    single_line_df = numbered_df.filter(
        is_single_line & (col("part.line") != "")
    ).selectExpr(
        "file",
        "record_no",
        "part.line AS record",
        "if(goes_on, 'unclosed_quote', NULL) AS problem",
    )
    multiline_df = (
        numbered_df.filter(~is_single_line)
        .groupBy("file", "record_no")
        .agg(expr("array_join(sort_array(collect_list(part)).line, '\\n') AS record"))
    )
    records_df = union_by_name(single_line_df, multiline_df).withColumn(
        "is_header", expr("record_no = 0")
    )
    headers_df = materialize(
        records_df.filter("is_header").withColumn(
            "problem", layout.header_problem(col("record"))
        )
    )
    accepted_df = records_df.filter("NOT is_header").join(
        headers_df.filter("problem IS NULL"), "file", "left_semi"
    )
    return _cast_and_validate_records(union_by_name(accepted_df, headers_df), layout)


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return records_df.filter("NOT is_header AND problem IS NULL").drop(
        "record", "is_header", "problem"
    )


def get_rejected_records(records_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the header rows of rejected files and all invalid records, as raw text with a `reason`."""
    rejected_df = records_df.filter("problem IS NOT NULL")
    return rejected_df.drop("is_header", *layout.names).withColumnRenamed(
        "problem", "reason"
    )


def _accumulate_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert `open_outside` and `open_inside` from per-row states to cumulative states over `window`.

    They indicate whether a quote is open after a segment that starts outside or inside one. A segment preserves,
    toggles or resets that state, so the cumulative state depends only on the last reset and the toggles since.
    """
    outside = col("open_outside")
    inside = col("open_inside")
    flipped = col("flipped")
    return (
        df.withColumn("flipped", count_if(outside & ~inside).over(window) % 2 == 1)
        .withColumn(
            "settled",
            last(when(outside == inside, outside != flipped), True).over(window),
        )
        .withColumns(
            {
                f"open_{start}": coalesce("settled", lit(start == "inside")) != flipped
                for start in _QUOTE_START_STATES
            }
        )
        .drop("flipped", "settled")
    )


def _compute_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Return each split's quote state (`starts_inside`), offset (`records_before`) and its file's `unclosed_no`."""
    file_window = Window.partitionBy("file").orderBy("split")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summary_cols = [
        f"{prefix}_{start}"
        for prefix in ("open", "records")
        for start in _QUOTE_START_STATES
    ]
    splits_df = lines_df.groupBy("file", "split").agg(
        *(max_by(name, "stamp").alias(name) for name in summary_cols)
    )
    record_count = expr("if(starts_inside, records_inside, records_outside)")
    return materialize(
        _accumulate_quote_states(splits_df, file_window)
        .withColumn("starts_inside", lag("open_outside", 1, False).over(file_window))
        .select(
            "file",
            "split",
            "starts_inside",
            (F.sum(record_count).over(file_window) - record_count).alias(
                "records_before"
            ),
            when(
                last("open_outside").over(full_file_window),
                F.sum(record_count).over(full_file_window) - 1,
            ).alias("unclosed_no"),
        )
    )


def _cast_and_validate_records(records_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add the layout's typed fields and set `problem`. Each step uses a generator; see `evaluate_once` for why."""
    null_tokens_sql = ", ".join(f"'{token}'" for token in layout.null_tokens)
    text_cols = []
    typed_cols = []
    cast_failure_conditions = ["false"]
    for i, field in enumerate(layout.fields):
        text_cols.append(
            unquote_csv_field(expr(f"get(_fields, {i})")).alias(f"_text{i}")
        )
        typed_cols.append(
            field.parse(
                expr(f"if(_text{i} IN ({null_tokens_sql}), NULL, _text{i})")
            ).alias(field.name)
        )
        if field.type != "string":
            cast_failure_conditions.append(
                f"`{field.name}` IS NULL AND _text{i} NOT IN ({null_tokens_sql})"
            )
    return (
        records_df.select(
            "*", evaluate_once(split_csv_fields(col("record"))).alias("_fields")
        )
        .select("*", inline(array(struct(*text_cols))))
        .select("*", inline(array(struct(*typed_cols))))
        .selectExpr(
            *(name for name in records_df.columns if name != "problem"),
            f"""CASE WHEN is_header OR problem IS NOT NULL THEN problem
                     WHEN size(_fields) != {len(layout.fields)} THEN 'wrong_width'
                     WHEN {' OR '.join(cast_failure_conditions)} THEN 'wrong_type' END AS problem""",
            *layout.names,
        )
    )
