"""Helpers for building small test tables and comparing results against DuckDB or plain Python."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.crosscheck import build_duckdb_sql
from feedmill.sources.tables import SCHEMAS
from feedmill.storage import Folder

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def make_uuid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012x}"


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of `table_name`. Missing columns are filled with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to `folder` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def query_duckdb(data_dir: str, statement_name: str, query: str) -> list[tuple]:
    """Run `query` in DuckDB and return its rows. The named statement is available as the view `result`."""
    with connect_duckdb(data_dir) as connection:
        connection.execute(f"CREATE VIEW result AS {build_duckdb_sql(statement_name)}")
        return connection.sql(query).fetchall()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Doubles only break ties, since they may differ by rounding."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if value is None else (1, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as sorted tuples, optionally selecting only `columns`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that the rows match in any order. Doubles get a tolerance, since summation order affects rounding."""

    def is_equal(left: object, right: object) -> bool:
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_doubles
            else left == right
        )

    actual = collect_sorted(df)
    expected = sort_rows(expected_rows)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(is_equal, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_matches_sql(df: DataFrame, statement_name: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the named DuckDB statement."""
    with connect_duckdb(data_dir) as connection:
        duckdb_schema = connection.sql(
            f"DESCRIBE {build_duckdb_sql(statement_name)}"
        ).fetchall()
        assert df.dtypes == [
            (column, SPARK_TYPES[duckdb_type])
            for column, duckdb_type, *_ in duckdb_schema
        ]
        assert_rows_equal(
            df, connection.sql(build_duckdb_sql(statement_name)).fetchall()
        )


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


class Stopped(Exception):
    """Simulates a job being killed."""


@contextmanager
def inject_failure(
    target_cls: type, method_name: str, at_call: int = 1, after: bool = False
) -> Iterator[None]:
    """Raise `Stopped` on call number `at_call` of a method. If `after` is set, let that call complete first."""
    original = getattr(target_cls, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != at_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    with patch.object(target_cls, method_name, wrapper):
        yield


@contextmanager
def use_scratch_dir(folder: Folder) -> Iterator[None]:
    """Redirect the tables written by `materialize` to `folder`, so that a test can count them."""
    counter = count()
    with patch(
        "feedmill.storage.scratch_folder", lambda *_: folder / str(next(counter))
    ):
        yield


@contextmanager
def run_cases_in_parallel(
    request, prepare: Callable[..., Callable[[], None]]
) -> Iterator[dict[object, Future]]:
    """Run `prepare(**parameters)()` in a thread pool for each selected test that uses the requesting fixture.

    A single small query leaves most cores idle, so several run concurrently and each test waits on its own future.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {test: pool.submit(prepare(**test.callspec.params)) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
