"""Test every named query against its reference SQL, if it has any, and on empty tables."""

import pytest

from postloom.queries.catalog import QUERIES, get_query_sql
from tests.support import assert_matches_sql

WITH_SQL = [name for name in QUERIES if get_query_sql(name)]
WITHOUT_SQL = [name for name in QUERIES if not get_query_sql(name)]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_returns_no_rows_on_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
