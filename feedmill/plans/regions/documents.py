"""Decode and validate statistics documents. Each holds the full history of one feed's regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators.dedup import keep_last
from feedmill.operators.reshape import repartition_small_input, estimate_num_partitions
from feedmill.plans.regions.series import (
    MAX_REGION_POPULATION,
    SERIES_COLUMNS,
    explode_by_date,
)
from feedmill.sources.json_documents import parse_json_body
from feedmill.sources.tables import REGION_INFO_SCHEMA, SERIES_SCHEMA, read_table

# Schema of a statistics document, using the source field names.
ROOT_FIELD = "russia_stat_struct"
REGION_ENTRY_SCHEMA = f"struct<info: {REGION_INFO_SCHEMA}, cases: {SERIES_SCHEMA}, cured: {SERIES_SCHEMA}, deaths: {SERIES_SCHEMA}>"
DOCUMENT_SCHEMA = f"struct<{ROOT_FIELD}: struct<dates: array<string>, data: map<string, {REGION_ENTRY_SCHEMA}>>>"

RECENCY_COLUMNS = ("fetched_at", "doc_id")
INVALID_SCHEMA = "doc_id bigint, feed_id bigint, fetched_at timestamp_ntz, verdict string, bad_regions bigint"

# Target bytes of raw JSON per task. The data grows severalfold when decoded, and again when flattened.
_TASK_BYTES = 16 * 2**20


def decode_documents(docs: DataFrame) -> DataFrame:
    """Parse `body` into `dates` and `entries`, and add the validation `verdict` and `bad_regions` count.

    The verdict is the first failed check of `unreadable`, `no_root`, `no_dates`, `no_data`, `no_info` (an
    entry has no name or population) and `no_series` (a region has no `cases` or `cured`), otherwise `ok`.
    """
    return _decode(repartition_small_input(docs, "doc_id"))


def _decode(docs: DataFrame) -> DataFrame:
    passthrough_cols = [name for name in docs.columns if name != "body"]
    missing_info = "entry.info.name IS NULL OR entry.info.population IS NULL"
    has_series = "array_size(entry.cases) > 0 AND array_size(entry.cured) > 0"
    missing_series = f"entry.info.population <= {MAX_REGION_POPULATION} AND ({has_series}) IS NOT TRUE"
    return (
        parse_json_body(docs, DOCUMENT_SCHEMA)
        .selectExpr(
            "*",
            f"document.{ROOT_FIELD}.dates",
            f"map_values(document.{ROOT_FIELD}.data) AS entries",
        )
        .selectExpr(
            "*",
            f"array_size(filter(entries, entry -> {missing_info})) AS without_info",
            f"array_size(filter(entries, entry -> {missing_series})) AS without_series",
        )
        .selectExpr(
            *passthrough_cols,
            f"""CASE WHEN document IS NULL THEN 'unreadable'
                     WHEN document.{ROOT_FIELD} IS NULL THEN 'no_root'
                     WHEN dates IS NULL THEN 'no_dates'
                     WHEN entries IS NULL THEN 'no_data'
                     WHEN without_info > 0 THEN 'no_info'
                     WHEN without_series > 0 THEN 'no_series'
                     ELSE 'ok' END AS verdict""",
            "bigint(if(dates IS NULL, NULL, if(without_info > 0, without_info, without_series))) AS bad_regions",
            "dates",
            "entries",
        )
    )


def get_invalid_documents(decoded: DataFrame) -> DataFrame:
    """Return the documents that failed validation, with the reason."""
    return decoded.filter("verdict != 'ok'").select(
        "doc_id", "feed_id", "fetched_at", "verdict", "bad_regions"
    )


def get_valid_documents(decoded: DataFrame) -> DataFrame:
    """Return the documents that passed validation and can be flattened."""
    return decoded.filter("verdict = 'ok'")


def drop_superseded(
    decoded: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Keep the latest valid document per `keys`, plus all invalid ones, which never supersede another document.

    Jobs materialize this result to write both the data and the validation report from a single parse.
    """
    keyed_docs = decoded.selectExpr(
        "*", "if(verdict = 'ok', NULL, doc_id) AS invalid_id"
    )
    keyed_docs = (
        keyed_docs.repartition(tasks, *keys, "invalid_id") if tasks else keyed_docs
    )
    return keep_last(keyed_docs, [*keys, "invalid_id"], RECENCY_COLUMNS).drop(
        "invalid_id"
    )


def estimate_task_count(docs: DataFrame) -> int:
    """Estimate the number of tasks needed to bound the amount of raw JSON per task."""
    return estimate_num_partitions(docs, "octet_length(body)", _TASK_BYTES)


def decode_latest(docs: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Decode documents and apply `drop_superseded`, using `tasks` partitions (default: `estimate_task_count`).

    Documents are first deduplicated within salted partitions, so a frequently fetched feed does not cause skew.
    """
    tasks = tasks or estimate_task_count(docs)
    salted = docs.selectExpr(
        "*", f"pmod(xxhash64(doc_id), {tasks:d}) AS share"
    ).repartition(tasks, *keys, "share")
    candidates = drop_superseded(_decode(salted), *keys, "share").drop("share")
    return drop_superseded(candidates, *keys, tasks=tasks)


def flatten_documents(decoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` and the series columns per document, region and date, excluding country totals."""
    entries = decoded.selectExpr(*passthrough_cols, "dates", "inline(entries)")
    regions = entries.filter(f"info.population <= {MAX_REGION_POPULATION}")
    return explode_by_date(regions).select(*passthrough_cols, *SERIES_COLUMNS)


def region_docs_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each statistics document for the fields the export requires, and report any failure reason."""
    decoded = decode_documents(read_table(spark, data_dir, "region_docs"))
    return decoded.select("doc_id", "verdict", "bad_regions")
