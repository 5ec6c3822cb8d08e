"""Tests that incremental jobs match batch results after every run, regardless of arrival order."""

from itertools import islice, product
from string import ascii_lowercase

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    simulate_crash_before_commit,
    lexicon,
    make_message,
    make_order,
    make_review,
    to_sorted_tuples,
)
from tests.compare import assert_matches_sql
from tiffin.learning.language_model import make_model_labeller
from tiffin.plans import jobs
from tiffin.storage.lakehouse import Lakehouse
from tiffin.streaming import alerts, current, lines, sessions, totals

# Jobs keyed by the name of the reference SQL statement that defines their expected output.
JOBS = {
    "order_current_state": lambda lake, data: current.merge_current_orders(
        lake, data.message_feed()
    ),
    "sentiment_incremental": lambda lake, data: current.merge_current_reviews(
        lake, data.review_feed(), data.labeller()
    ),
    "distinct_message_lines": lambda lake, data: lines.append_distinct_lines(
        lake, data.message_feed()
    ).drop("offset"),
    "stream_enrich": lambda lake, data: lines.append_enriched_lines(
        lake, data.message_feed(), data.dimensions()
    ),
    "stream_hourly_sales": lambda lake, data: totals.merge_hourly_sales(
        lake, data.message_feed()
    ),
    "stream_order_surges": lambda lake, data: alerts.merge_order_surges(
        lake, data.message_feed()
    ),
    "stream_customer_sessions": lambda lake, data: sessions.merge_customer_sessions(
        lake, data.message_feed()
    ),
    "stream_stalled_orders": lambda lake, data: alerts.merge_stalled_orders(
        lake, data.message_feed()
    ),
    "stream_negative_review_alerts": lambda lake, data: alerts.append_negative_review_alerts(
        lake, data.message_feed(), data.review_feed(), data.labeller()
    ),
}


def simulate_restarts(inbox, lake: Lakehouse):
    """Yield the lakehouse for an initial run, a run after a crash, and a run after a clean shutdown.

    Three quarters of the messages arrive in broker timestamp order; the rest are spread across runs out of order.
    """
    tables = generate_edge_case_tables(seed=1)
    messages = tables.pop("order_messages")
    reviews = tables.pop("reviews")
    inbox.deliver(**tables)
    quarter = len(messages) // 4
    out_of_order = messages[3 * quarter :]
    in_order = sorted(messages[: 3 * quarter], key=lambda row: row["timestamp"])
    for run in range(3):
        inbox.deliver(
            order_messages=in_order[run * quarter :][:quarter] + out_of_order[run::3],
            reviews=reviews[run::3],
        )
        yield simulate_crash_before_commit(lake) if run == 1 else lake


@pytest.mark.parametrize("name", JOBS)
def test_table_matches_reference_sql_after_every_run(inbox, lake, name):
    for restarted_lake in simulate_restarts(inbox, lake):
        assert_matches_sql(JOBS[name](restarted_lake, inbox.data), inbox.folder, name)


def test_gold_tables_match_reference_sql_after_every_run(inbox, lake):
    for restarted_lake in simulate_restarts(inbox, lake):
        updated_tables = jobs.update_gold(
            restarted_lake, inbox.data.message_feed(), inbox.data.dimensions()
        )
        assert len(updated_tables) == 3
        for table in updated_tables:
            assert_matches_sql(restarted_lake.read(table), inbox.folder, table.name)


def test_dimension_updates_do_not_change_stored_lines(inbox, lake):
    JOBS["stream_enrich"](lake, inbox.send(make_order("early")).data)
    inbox.deliver(dim_customers=[{"customer_id": "C1", "name": "Ana"}]).send(
        make_order("late")
    )
    enriched_df = JOBS["stream_enrich"](lake, inbox.data)
    assert to_sorted_tuples(enriched_df, "order_id", "customer_name") == [
        ("early", None),
        ("late", "Ana"),
    ]


def test_stored_reviews_are_not_relabelled(inbox, lake):
    JOBS["sentiment_incremental"](
        lake, inbox.deliver(reviews=[make_review("V1", "good")]).data
    )
    inbox.deliver(lexicon=lexicon(good=1), reviews=[make_review("V2", "good")])
    labelled_df = JOBS["sentiment_incremental"](lake, inbox.data)
    assert to_sorted_tuples(labelled_df, "review_id", "sentiment") == [
        ("V1", "neutral"),
        ("V2", "positive"),
    ]


@pytest.mark.parametrize("wrong_clocks", [0, 80])
def test_late_order_merges_two_sessions(inbox, lake, wrong_clocks):
    inbox.send(
        make_order("O1", "2024-02-05 12:00:00"),
        make_order("O2", "2024-02-05 13:00:00", restaurant_id="R2"),
    )
    assert JOBS["stream_customer_sessions"](lake, inbox.data).count() == 2
    misdated_orders = (
        make_order("O3", f"{1900 + year}-01-01", customer_id="C2")
        for year in range(wrong_clocks)
    )
    inbox.send(make_order("O1", "2024-02-05 12:30:00"), *misdated_orders)
    merged_df = JOBS["stream_customer_sessions"](lake, inbox.data).filter(
        "customer_id = 'C1'"
    )
    assert to_sorted_tuples(merged_df) == [
        ("C1", at("2024-02-05 12:00"), at("2024-02-05 13:00"), 2, 2)
    ]


def test_session_batch_reads_only_affected_date_partitions(inbox, lake, monkeypatch):
    inbox.send(make_order("O1", "1970-01-02"), make_order("O2", "1970-01-09 23:50:00"))
    JOBS["stream_customer_sessions"](lake, inbox.data)
    scanned_files = []
    original_on_days_of = sessions._on_days_of

    def record_input_files(*args):
        scanned_files.extend((df := original_on_days_of(*args)).inputFiles())
        return df

    monkeypatch.setattr(sessions, "_on_days_of", record_input_files)
    sessions_df = JOBS["stream_customer_sessions"](
        lake, inbox.send(make_order("O3", "1970-01-10 00:10:00")).data
    )
    assert to_sorted_tuples(sessions_df, "total_orders") == [(1,), (2,)]
    assert len(scanned_files) == 2 and all(
        "section=8_8" in file for file in scanned_files
    )


def test_review_alerts_support_large_lexicon(inbox, lake):
    terms = map("".join, islice(product(ascii_lowercase, repeat=4), 50_000))
    inbox.deliver(
        lexicon=lexicon(**dict.fromkeys(terms, -1)),
        reviews=[make_review("V1", "cold"), make_review("V2", "warm")],
    )
    assert to_sorted_tuples(
        JOBS["stream_negative_review_alerts"](lake, inbox.send(make_order()).data),
        "review_id",
    ) == [("V1",)]


def test_review_alerts_support_model_labeller(inbox, lake):
    data = (
        inbox.deliver(
            reviews=[make_review("V1", "negative"), make_review("V2", "neutral")]
        )
        .send(make_order())
        .data
    )
    echo_labeller = make_model_labeller(lake, "echo", lambda: list)
    alerts_df = alerts.append_negative_review_alerts(
        lake, data.message_feed(), data.review_feed(), echo_labeller
    )
    assert to_sorted_tuples(alerts_df, "review_id") == [("V1",)]


def test_stalled_order_is_flagged_on_timeout_and_updated_on_close(inbox, lake):
    def send_and_get_outcomes(payload: dict | bytes, received_at: str) -> list[tuple]:
        inbox.deliver(order_messages=[make_message(payload, received_at)])
        return to_sorted_tuples(
            JOBS["stream_stalled_orders"](lake, inbox.data), "outcome"
        )

    assert (
        send_and_get_outcomes(make_order(order_status="pending"), "2024-02-05 12:00")
        == []
    )
    assert send_and_get_outcomes(b"not an order", "2024-02-05 14:00") == []
    assert send_and_get_outcomes(b"not an order", "2024-02-05 14:01") == [("open",)]
    assert send_and_get_outcomes(
        make_order(order_status=" Delivered"), "2024-02-05 15:00"
    ) == [("closed_late",)]
    assert (
        send_and_get_outcomes(make_order(order_status="cancelled"), "2024-02-05 14:00")
        == []
    )
