"""Tests for every query against its DuckDB reference SQL, using the supplied, edge-case and empty tables."""

from functools import partial

import pytest

from feedmill import queries
from feedmill.crosscheck import list_statement_names
from tests.helpers import assert_matches_sql, run_cases_in_parallel

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# Queries without reference SQL are checked on the supplied tables in their domain-specific test modules.
CASES = [
    (name, tables)
    for tables in ("odd_dir", "empty_dir", "data_dir")
    for name in queries.__all__
    if tables != "data_dir" or name in list_statement_names()
]


def check_query(spark, name, data_dir):
    result_df = getattr(queries, name)(spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    if name in list_statement_names():
        assert_matches_sql(result_df, name, data_dir)
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def checked(request, spark):
    def prepare_case(name, tables):
        return partial(check_query, spark, name, request.getfixturevalue(tables))

    with run_cases_in_parallel(request, prepare_case) as futures:
        yield futures


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query(request, checked, name, tables):
    checked[request.node].result()
