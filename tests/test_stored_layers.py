"""Tests that lakehouse reports read stored tables and never silently use stale data."""

import pytest

from tests.builders import reset_catalog, make_order, to_sorted_tuples
from tests.compare import assert_matches_sql
from tiffin.plans import inspection, jobs, stages
from tiffin.queries.index import QUERIES
from tiffin.sources.dataset import Dataset
from tiffin.storage.lakehouse import Lakehouse
from tiffin.streaming.current import merge_current_orders


@pytest.fixture(scope="module")
def loaded(spark, awkward):
    data = Dataset(spark, awkward)
    with Lakehouse.temporary(spark) as lake:
        stages.ingest(lake, data.message_feed())
        jobs.refresh_layers(lake, data.dimensions())
        merge_current_orders(lake, Dataset(spark, lake).message_feed())
        yield lake


@pytest.mark.parametrize(
    "name",
    [
        "top_customers",
        "revenue_ranked",
        "line_validation",
        "net_revenue_by_restaurant",
        "daily_restaurant_revenue",
        "order_total_mismatches",
        "top_items_per_restaurant",
        "customer_favourites",
    ],
)
def test_report_matches_reference_sql_without_reparsing_messages(
    spark, awkward, loaded, monkeypatch, name
):
    monkeypatch.delattr("pyspark.sql.functions.from_json")
    assert_matches_sql(QUERIES[name](spark, loaded), awkward, name)


@pytest.mark.parametrize("route", ["rebuilt", "merged"])
def test_stale_table_is_flagged_or_bypassed(spark, inbox, lake, caplog, route):
    def refresh() -> None:
        if route == "rebuilt":
            jobs.refresh_layers(lake, inbox.data.dimensions())
        else:
            jobs.update_gold(
                lake, Dataset(spark, lake).message_feed(), inbox.data.dimensions()
            )

    def get_report_counts() -> list[tuple]:
        return to_sorted_tuples(
            inspection.stored_reports(lake), "total_orders", "pending_messages"
        )

    stages.ingest(lake, inbox.send(make_order("O1")).data.message_feed())
    refresh()
    merge_current_orders(lake, Dataset(spark, lake).message_feed())
    stages.ingest(lake, inbox.send(make_order("O2"), b"broken").data.message_feed())

    assert get_report_counts() == [(1, 2)] * 3
    assert Dataset(spark, lake).orders().count() == 2
    assert "is 2 messages behind" in caplog.text
    lake = reset_catalog(lake)
    refresh()
    assert get_report_counts() == [(2, 0)] * 3
