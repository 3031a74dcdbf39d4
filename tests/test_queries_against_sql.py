"""Test each built-in query against its reference SQL on edge-case, empty and sample tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from stayline.catalog import discover_queries
from stayline.plain_sql import has_plain_sql
from tests.comparison import assert_query_matches_sql, sql_name_for

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(sql_name_for(name))]


@pytest.fixture(scope="module", params=["awkward_dir", "empty_dir", "sample_dir"])
def comparisons(request, spark):
    """Yield futures for the selected comparisons on one dataset, run concurrently to save time."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = {item.name for item in request.session.items}

    def compare(name):
        assert_query_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(compare, name)
        for name in QUERIES_WITH_SQL
        if f"test_query_matches_sql[{request.param}-{name}]" in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
