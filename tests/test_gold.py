"""Tests for enrichment and the gold tables, using inputs small enough to verify by hand."""

import pytest

from tests.builders import make_item, make_order, to_sorted_tuples
from tiffin.operators import gold
from tiffin.operators.enrichment import enrich, deduplicate_dimensions


@pytest.fixture
def data(inbox):
    inbox.deliver(
        dim_customers=[
            {"customer_id": "C1", "name": "Ana", "city": "Alder"},
            {"customer_id": None, "name": "Nobody"},
        ],
        dim_restaurants=[
            {"restaurant_id": "R1", "name": "Corner", "city": "Birch", "country": "X"}
        ],
        dim_menu_items=[
            {
                "restaurant_id": "R1",
                "item_id": "I2",
                "is_vegetarian": None,
                "spice_level": 0,
            },
            {
                "restaurant_id": "R1",
                "item_id": "I2",
                "is_vegetarian": True,
                "spice_level": 3,
            },
        ],
    )
    return inbox.send(
        make_order(
            "O1",
            "2024-02-05T23:30:00Z",
            items=[make_item("I1", subtotal=4.0), make_item("I2", subtotal=10.0)],
        ),
        make_order(
            "O2",
            "soon",
            restaurant_id="r1",
            customer_id=None,
            items=[make_item("I2", subtotal=None)],
        ),
    ).data


def test_enrich_keeps_unmatched_lines_and_fans_out_on_duplicate_join_keys(data):
    enriched_df = enrich(data.lines(), data.dimensions())
    assert to_sorted_tuples(
        enriched_df,
        "order_id",
        "item_id",
        "customer_name",
        "restaurant_name",
        "spice_level",
    ) == [
        ("O1", "I1", "Ana", "Corner", None),
        ("O1", "I2", "Ana", "Corner", 0),
        ("O1", "I2", "Ana", "Corner", 3),
        ("O2", "I2", None, None, None),
    ]


def test_deduplicate_dimensions_takes_all_attributes_from_first_row(data):
    enriched_df = enrich(data.lines(), deduplicate_dimensions(data.dimensions()))
    assert to_sorted_tuples(enriched_df, "is_vegetarian", "spice_level") == [
        (None, None),
        (None, None),
        (True, 3),
    ]


def test_revenue_sums_all_enriched_lines_and_counts_distinct_orders(data):
    enriched_df = data.enriched_lines("order_id", "subtotal")
    assert to_sorted_tuples(gold.revenue_by_restaurant(enriched_df)) == [
        ("R1", "Corner", "Birch", "X", 1, 24.0, 8.0),
        ("r1", None, None, None, 1, None, None),
    ]
    patterns_df = gold.customer_order_patterns(enriched_df)
    assert to_sorted_tuples(patterns_df) == [
        (None, None, None, 1, None),
        ("C1", "Ana", "Alder", 1, 24.0),
    ]


def test_orders_by_hour_supports_custom_time_zone(data):
    assert to_sorted_tuples(gold.orders_by_hour(data.lines())) == [(None, 1), (23, 1)]
    assert to_sorted_tuples(gold.orders_by_hour(data.lines(), "Asia/Kolkata")) == [
        (None, 1),
        (5, 1),
    ]


def test_revenues_equal_to_the_cent_share_a_rank(spark):
    revenues = [
        ("A", 9.999),
        ("B", 10.001),
        ("C", 10.01),
        ("D", None),
        ("E", -3.0),
        ("F", 0.001),
        ("G", -0.001),
    ]
    ranked_df = gold.rank_by_revenue(
        spark.createDataFrame(revenues, "name STRING, total_revenue DOUBLE")
    )
    assert dict(to_sorted_tuples(ranked_df, "name", "revenue_rank")) == {
        "C": 1,
        "A": 2,
        "B": 2,
        "F": 4,
        "G": 4,
        "E": 6,
        "D": 7,
    }
