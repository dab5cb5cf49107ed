"""Check that each query with a SQL definition returns the same result as running that SQL in DuckDB."""

import re

import pytest

from grantmill.catalog import all_queries
from grantmill.definitions import sql_definitions
from tests.support import assert_rows, connect_duckdb, get_physical_plan

SQL_DEFINITIONS = sql_definitions()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, data_dir, name):
    actual = all_queries()[name](spark, data_dir)
    expected = connect_duckdb(data_dir).sql(SQL_DEFINITIONS[name])
    assert actual.columns == expected.columns
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(actual)
    )
    expected_rows = expected.fetchall()
    assert expected_rows, "the tables give this query nothing to do"
    assert_rows(actual, expected_rows)
