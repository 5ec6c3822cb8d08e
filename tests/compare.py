"""Compare Spark results against reference SQL run in DuckDB over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import INPUT_SCHEMAS
from tiffin.queries.statements import SQL_DIR, load_statements

SQL = load_statements(SQL_DIR)


def run_sql(input_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def query_statement(input_dir: str, name: str, query: str) -> list[dict]:
    """Run ``query`` with the reference statement ``name`` available as a CTE."""
    return run_sql(input_dir, f"WITH {name} AS ({SQL[name]}) {query}").to_pylist()


def assert_matches_sql(actual: DataFrame, input_dir: str, name: str) -> None:
    """Assert that ``actual`` matches the result of the reference statement ``name`` on ``input_dir``."""
    assert_tables_equal(actual, run_sql(input_dir, SQL[name]))


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    found = _strip_timezones(actual.toArrow())
    expected = _strip_timezones(expected)
    assert list(zip(found.schema.names, found.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert found.num_rows == expected.num_rows
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_is_close, found_row, expected_row)
        ), f"{found_row} != {expected_row}"


def _strip_timezones(table: pa.Table) -> pa.Table:
    columns = [
        col.cast(pa.timestamp("us")) if pa.types.is_timestamp(col.type) else col
        for col in table.columns
    ]
    return pa.table(columns, names=table.schema.names)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [0.0 if isinstance(value, float) else value for value in row]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
