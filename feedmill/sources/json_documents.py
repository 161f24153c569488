"""JSON document parsing against a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmill.functions.parsing import (
    parse_json_envelope,
    unwrap_json_envelope,
    evaluate_once,
)


def parse_json_body(raw_df: DataFrame, schema: str) -> DataFrame:
    """Parse `body` into a `document` column, which is null if the body is null, malformed or does not match `schema`.

    Each body is parsed only once, regardless of downstream use. Maps preserve duplicate keys in order.
    """
    parsed_df = raw_df.select(
        "*", evaluate_once(parse_json_envelope("body", schema)).alias("document")
    )
    return parsed_df.withColumn("document", unwrap_json_envelope("document"))
