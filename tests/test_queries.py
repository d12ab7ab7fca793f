"""Compare every query that has an exact result with its DuckDB reference SQL."""

import pytest

from tests.comparison import assert_same_rows, get_expected_sql, run_sql
from wordtide.registry import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_expected_sql(query)]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> int:
    expected = run_sql(get_expected_sql(QUERIES[name]), data_dir)
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables(spark, sample_dir, name):
    assert assert_query_matches_sql(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_case_tables_on_large_scale_code_paths(spark, at_scale, awkward_dir, name):
    assert assert_query_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    if name in QUERIES_WITH_SQL:
        assert_query_matches_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).isEmpty()
