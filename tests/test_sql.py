"""Tests that query results match their reference SQL.

The handwritten tables are covered by `test_queries.py` instead: they contain a `NaN`, which DuckDB
accepts as valid JSON.
"""

import duckdb
import pytest

from sheetwarden.queries.sql import has_sql, get_sql
from sheetwarden.sources.schemas import TABLE_SCHEMAS
from tests.comparing import QUERIES, assert_same_rows, to_comparable_rows


def run_sql(statement, folder):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize("query", [name for name in QUERIES if has_sql(name)])
@pytest.mark.parametrize("folder", ["sample"])
def test_query_matches_reference_sql(result_of, folders, query, folder):
    actual = result_of(query, folder)
    expected = run_sql(get_sql(query), folders[folder])
    assert actual.column_names == expected.column_names
    assert_same_rows(
        to_comparable_rows(query, actual), to_comparable_rows(query, expected)
    )
