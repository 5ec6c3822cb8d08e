"""Tests for the medallion pipeline: reruns, expired messages, failure recovery and backfills."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    simulate_crash_before_commit,
    reset_catalog,
    local_path,
    make_message,
    make_order,
    to_sorted_tuples,
)
from tests.compare import SQL, assert_tables_equal, run_sql
from tiffin import schemas
from tiffin.plans import backfill, inspection, jobs, stages
from tiffin.sources.feeds import Feed, file_feed, table_feed
from tiffin.storage import tables

STATEMENT_BY_TABLE = {
    tables.ORDERS_RAW: "bronze_ingest",
    tables.ORDERS_SILVER: "silver_flatten",
    tables.ORDERS_ENRICHED: "orders_enriched",
    tables.REVENUE_BY_RESTAURANT: "revenue_by_restaurant",
    tables.ORDERS_BY_HOUR: "orders_by_hour",
    tables.CUSTOMER_ORDER_PATTERNS: "customer_order_patterns",
    tables.REVIEWS_WITH_SENTIMENT: "reviews_with_sentiment",
    tables.SENTIMENT_BY_RESTAURANT: "sentiment_by_restaurant",
}


def test_incremental_runs_match_full_load(inbox, lake):
    input_tables = generate_edge_case_tables()
    dataset = inbox.data
    messages = input_tables.pop("order_messages")
    inbox.deliver(**input_tables)
    for batch in (messages[:400], messages[400:]):
        inbox.deliver(order_messages=batch)
        lake = reset_catalog(lake)
        row_counts = jobs.run_layers(
            lake,
            dataset.message_feed(),
            dataset.dimensions(),
            dataset.reviews(),
            dataset.labeller(),
        )

    for table, statement_name in STATEMENT_BY_TABLE.items():
        expected = run_sql(inbox.folder, SQL[statement_name])
        assert_tables_equal(lake.read(table), expected)
        assert row_counts[table.name] == expected.num_rows
    assert (
        dict(to_sorted_tuples(inspection.row_counts(lake), "table_name", "row_count"))
        == row_counts
    )


def test_rerun_adds_no_rows_and_applies_current_dimensions(inbox, lake):
    dataset = inbox.send(make_order()).data
    first_run_counts = jobs.topic_to_gold(
        lake, dataset.message_feed(), dataset.dimensions()
    )
    inbox.deliver(dim_restaurants=[{"restaurant_id": "R1", "name": "Corner"}])
    assert (
        jobs.topic_to_gold(lake, dataset.message_feed(), dataset.dimensions())
        == first_run_counts
    )
    assert to_sorted_tuples(
        lake.read(tables.REVENUE_BY_RESTAURANT), "restaurant_name", "total_revenue"
    ) == [("Corner", 5.0)]


def test_raw_table_retains_messages_expired_from_topic(inbox, lake):
    inbox.deliver(
        order_messages=[
            make_message(make_order(), offset=1),
            make_message(None, offset=2),
        ]
    )
    assert to_sorted_tuples(
        jobs.ingest_and_report(lake, inbox.data.message_feed())
    ) == [(0, 2, 2, 1, 2)]

    for file in inbox.data.messages().inputFiles():
        local_path(file).unlink()
    inbox.deliver(order_messages=[make_message(make_order(), partition=1, offset=9)])
    assert to_sorted_tuples(
        jobs.ingest_and_report(lake, inbox.data.message_feed())
    ) == [(0, 0, 2, 1, 2), (1, 1, 1, 9, 9)]
    assert to_sorted_tuples(
        jobs.ingest_and_report(lake, inbox.data.message_feed()), "rows_added"
    ) == [(0,), (0,)]


def test_failed_load_exposes_no_partial_batch_and_resumes(inbox, lake):
    for offset in (1, 2, 3):
        inbox.deliver(order_messages=[make_message(make_order(), offset=offset)])
    feed = file_feed(
        lake.spark,
        "topic",
        inbox.path("order_messages"),
        schemas.ENVELOPE_SCHEMA,
        files_per_batch=2,
    )

    def make_failing_feed(failing_offset: int) -> Feed:
        offset_or_error = when(
            col("offset") == failing_offset, raise_error("staged failure")
        ).otherwise(col("offset"))
        return Feed(feed.source, feed.rows.withColumn("offset", offset_or_error))

    # The first micro-batch holds the inbox's initial empty file and offset 1; the second holds offsets 2 and 3.
    with pytest.raises(StreamingQueryException, match="staged failure"):
        stages.clean(lake, make_failing_feed(3))
    assert to_sorted_tuples(lake.read(tables.ORDERS_SILVER), "offset") == [(1,)]

    stages.clean(lake, make_failing_feed(1))
    assert to_sorted_tuples(lake.read(tables.ORDERS_SILVER), "offset") == [
        (1,),
        (2,),
        (3,),
    ]


def test_load_reports_row_count_without_rescanning_table(inbox, lake, monkeypatch):
    def load_and_get_row_count(*payloads: dict) -> int:
        return stages.clean(lake, inbox.send(*payloads).data.message_feed())[
            "orders_silver"
        ]

    with monkeypatch.context() as patch:
        patch.setattr(type(inbox.data.messages()), "count", None)
        assert [
            load_and_get_row_count(make_order(), b""),
            load_and_get_row_count(make_order(), make_order()),
        ] == [1, 3]
        lake = simulate_crash_before_commit(lake)
        assert load_and_get_row_count(make_order()) == 4
    with monkeypatch.context() as patch:
        patch.setattr("tiffin.streaming.runner.tally", lambda *_: None)
        assert load_and_get_row_count(make_order()) == 5
    assert load_and_get_row_count(make_order()) == 6


def test_table_rejects_load_from_different_source(inbox, lake):
    jobs.topic_to_enriched(
        lake, inbox.send(make_order()).data.message_feed(), inbox.data.dimensions()
    )
    with pytest.raises(ValueError, match="did not come from"):
        stages.clean(lake, table_feed(lake, tables.ORDERS_RAW))


def test_backfill_overwrites_only_partitions_in_date_range(inbox, lake):
    timestamps = ["2024-01-31T23:59:59Z", "2024-02-01", "2024-03-01", None]
    backfill.load_by_date(
        lake, inbox.send(*(make_order(timestamp=ts) for ts in timestamps)).data.lines()
    )
    files_before = set(
        lake.read(tables.ORDERS_BY_DATE).select("_metadata.file_path").collect()
    )

    messages_df = inbox.send(
        *(make_order(timestamp=ts) for ts in [*timestamps, "2024-02-29"])
    ).data.messages()
    date_range = date(2024, 2, 1), date(2024, 2, 29)
    assert to_sorted_tuples(backfill.backfill(lake, messages_df, *date_range)) == [
        (None, 1, 1, 5.0),
        (date(2024, 1, 31), 1, 1, 5.0),
        (date(2024, 2, 1), 1, 2, 10.0),
        (date(2024, 2, 29), 0, 1, 5.0),
        (date(2024, 3, 1), 1, 1, 5.0),
    ]
    rerun_report_df = backfill.backfill(reset_catalog(lake), messages_df, *date_range)
    assert to_sorted_tuples(rerun_report_df, "lines_before", "lines_after") == [
        (1, 1)
    ] * 4 + [(2, 2)]
    assert (
        len(
            files_before
            & set(
                lake.read(tables.ORDERS_BY_DATE).select("_metadata.file_path").collect()
            )
        )
        == 3
    )


def test_backfill_clears_partition_with_no_source_rows(inbox, lake):
    lines_df = inbox.send(make_order(timestamp="2024-02-11")).data.lines()
    backfill.load_by_date(
        lake, lines_df.withColumn("order_timestamp", lit(at("2024-02-10")))
    )
    backfill.backfill(lake, inbox.data.messages(), date(2024, 2, 1), date(2024, 2, 29))
    assert to_sorted_tuples(lake.read(tables.ORDERS_BY_DATE), "order_date") == [
        (date(2024, 2, 11),)
    ]
    assert to_sorted_tuples(
        reset_catalog(lake).read(tables.ORDERS_BY_DATE), "order_date"
    ) == [(date(2024, 2, 11),)]


def test_backfill_propagates_to_gold_and_persists_across_runs(inbox, lake):
    def load_and_get_revenue(*payloads: dict) -> list[tuple]:
        stages.ingest(lake, inbox.send(*payloads).data.message_feed())
        jobs.refresh_layers(lake, inbox.data.dimensions())
        return to_sorted_tuples(
            lake.read(tables.REVENUE_BY_RESTAURANT), "total_revenue"
        )

    stages.ingest(
        lake, inbox.send(make_order("O1"), make_order("O2", None)).data.message_feed()
    )
    stages.clean_by_date(lake, table_feed(lake, tables.ORDERS_RAW))
    backfill.load_by_date(
        lake,
        inbox.data.lines().filter("order_id = 'O1'").withColumn("subtotal", lit(100.0)),
    )
    assert load_and_get_revenue(make_order("O3", None)) == [(110.0,)]

    jobs.rebuild_dates(
        lake, inbox.data.dimensions(), date(2024, 2, 5), date(2024, 2, 5)
    )
    assert to_sorted_tuples(
        lake.read(tables.REVENUE_BY_RESTAURANT), "total_revenue"
    ) == [(15.0,)]
    assert load_and_get_revenue(make_order("O4")) == [(20.0,)]
    lake = simulate_crash_before_commit(lake)
    assert load_and_get_revenue() == [(20.0,)]


def test_backfill_rejects_reversed_date_range(inbox, lake):
    with pytest.raises(ValueError, match="before it begins"):
        backfill.backfill(
            lake, inbox.data.messages(), date(2024, 2, 2), date(2024, 2, 1)
        )
