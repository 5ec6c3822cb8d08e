"""Tests that reports expressible in plain SQL match their reference queries run in DuckDB."""

import duckdb
import pytest

from tests.compare import assert_tables_equal
from tiffin.llm import queries
from tiffin.queries.statements import load_statements

SQL = load_statements(queries.SQL_DIR)


@pytest.mark.parametrize("name", SQL)
def test_report_matches_reference_sql(spark, small, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{small}/{table}.parquet").create_view(table)
        assert_tables_equal(
            getattr(queries, name)(spark, small),
            connection.sql(SQL[name]).to_arrow_table(),
        )
