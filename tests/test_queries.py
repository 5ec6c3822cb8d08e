"""Tests comparing each query with its reference SQL."""

import pytest

from tests.builders import to_records
from tests.compare import SQL, assert_matches_sql, assert_tables_equal, run_sql
from tiffin.queries.index import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in SQL]


@pytest.mark.parametrize("folder", ["small", "empty"], indirect=True)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folder, name):
    assert_matches_sql(QUERIES[name](spark, folder), folder, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases(spark, awkward, name):
    expected = run_sql(awkward, SQL[name])
    assert expected.num_rows > 0
    assert_tables_equal(QUERIES[name](spark, awkward), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITHOUT_SQL if name != "layer_catalog"]
)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert QUERIES[name](spark, empty).count() == 0


def _nulls_first_key(*values: object) -> list[tuple]:
    return [(value is not None, value) for value in values]


@pytest.mark.parametrize(
    ("name", "sort_key"),
    [
        ("orders_by_hour", lambda row: _nulls_first_key(row["order_hour"])),
        ("customer_order_patterns", lambda row: -row["total_orders"]),
        ("revenue_ranked", lambda row: row["revenue_rank"]),
        ("top_customers", lambda row: row["position"]),
        (
            "sentiment_by_restaurant",
            lambda row: _nulls_first_key(row["restaurant_id"], row["sentiment"]),
        ),
    ],
)
def test_reports_are_sorted(spark, awkward, name, sort_key):
    keys = [sort_key(row) for row in to_records(QUERIES[name](spark, awkward))]
    assert keys == sorted(keys)


def test_preview_returns_ten_complete_order_lines(spark, awkward):
    all_lines = run_sql(awkward, SQL["silver_flatten"]).to_pylist()
    preview_lines = to_records(QUERIES["silver_preview"](spark, awkward))
    assert len(preview_lines) == 10
    assert all(
        preview_lines.count(line) <= all_lines.count(line) for line in preview_lines
    )


def test_catalog_describes_input_tables(spark, small):
    columns = to_records(QUERIES["layer_catalog"](spark, small))
    assert {(row["layer"], row["table_name"]) for row in columns} == {
        ("bronze", "orders_raw"),
        ("bronze", "reviews"),
        ("silver", "dim_customers"),
        ("silver", "dim_restaurants"),
        ("silver", "dim_menu_items"),
    }
    assert [
        tuple(row.values())[2:] for row in columns if row["table_name"] == "orders_raw"
    ] == [
        (1, "key", "binary"),
        (2, "value", "binary"),
        (3, "topic", "string"),
        (4, "partition", "int"),
        (5, "offset", "bigint"),
        (6, "timestamp", "timestamp"),
        (7, "timestamptype", "int"),
    ]
