"""Compare every query that has an exact result with its reference DuckDB SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardloom.queries import all_queries
from cardloom.statements import load_statement, statement_path
from tests.support import assert_same_rows, run_duckdb_query

QUERIES_WITH_SQL = {
    name: query
    for name, query in all_queries().items()
    if statement_path(query).exists()
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name, data_dir, awkward_dir, empty_dir):
    def compare(input_dir: str) -> None:
        assert_same_rows(
            QUERIES_WITH_SQL[name](spark, input_dir),
            run_duckdb_query(input_dir, load_statement(QUERIES_WITH_SQL[name])),
        )

    # Small jobs leave most cores idle, so check the three datasets concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(compare, [data_dir, awkward_dir, empty_dir]))
