"""Check each query's results against its reference SQL statement, where one is defined."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from moodtide.cli import get_available_queries
from tests.comparing import assert_matches_sql, connect

QUERIES = get_available_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_typical_edge_case_and_empty_tables(
    spark, small_dir, odd_dir, empty_dir, name
):
    def compare_results(data_dir):
        try:
            assert_matches_sql(
                QUERIES[name](spark, data_dir), connect(data_dir), SQL_STATEMENTS[name]
            )
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(compare_results, [small_dir, odd_dir, empty_dir]))
