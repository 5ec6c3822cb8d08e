"""Tests that erased customers never reach the successor lakehouse and no other data is lost or duplicated."""

import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    simulate_crash_before_commit,
    lexicon,
    local_path,
    make_message,
    make_order,
    to_records,
    make_review,
    to_sorted_tuples,
)
from tiffin.operators.erasure import (
    hash_customer_ids,
    compute_offset_ranges,
    without_stored_messages_of,
)
from tiffin.plans import jobs, stages
from tiffin.plans.erasure import erase_customers
from tiffin.sources.dataset import Dataset
from tiffin.sources.topic import FileTopic
from tiffin.storage import tables
from tiffin.storage.lakehouse import Lakehouse
from tiffin.streaming.current import merge_current_reviews

ERASED_CUSTOMER_ID = "ERASED-1"
MESSAGES = [
    make_message(make_order("O1", customer_id=ERASED_CUSTOMER_ID), offset=0),
    make_message(make_order("O2"), offset=1),
    make_message(make_order("O2"), offset=1),
    make_message(b"unreadable", offset=2),
    make_message(make_order("O3", customer_id=None), offset=4),
    make_message({"customer_id": ERASED_CUSTOMER_ID}, offset=5),
]


@pytest.fixture
def topic(inbox) -> FileTopic:
    return FileTopic(inbox.path("order_messages"))


@pytest.fixture
def successor(spark, inbox):
    with Lakehouse.temporary(spark) as empty_lake:
        yield load_inputs(empty_lake, inbox)


@pytest.fixture
def erase(spark, inbox, lake, topic):
    inbox.deliver(
        order_messages=MESSAGES,
        dim_customers=[
            {"customer_id": ERASED_CUSTOMER_ID, "name": "Ada"},
            {"customer_id": "C1", "name": "Bo"},
        ],
        reviews=[
            make_review("V1", "bad", customer_id=ERASED_CUSTOMER_ID),
            make_review("V2", "fine"),
        ],
        lexicon=lexicon(bad=-1),
    )
    stages.ingest(load_inputs(lake, inbox), topic.open(lake))
    lake.replace(tables.DIM_CUSTOMERS, inbox.data.customers())

    def run_erasure(
        source_lake: Lakehouse, target_lake: Lakehouse, *customer_ids: str | None
    ) -> None:
        customers_df = spark.createDataFrame(
            [(customer_id,) for customer_id in customer_ids], "customer_id STRING"
        )
        erase_customers(
            source_lake, target_lake, customers_df, topic.open, inbox.data.labeller()
        )

    return run_erasure


def load_inputs(lake: Lakehouse, inbox) -> Lakehouse:
    for table in tables.INPUT_TABLES:
        lake.register(table, inbox.path(table.name))
    return lake


def find_files_with_customer(lake: Lakehouse, customer_id: str) -> list:
    files = local_path(lake.root.uri).rglob("*.parquet")
    return [
        file for file in files if customer_id in repr(pq.read_table(file).to_pylist())
    ]


def offsets(lake: Lakehouse) -> list[int]:
    return [
        offset for (offset,) in to_sorted_tuples(lake.read(tables.ORDERS_RAW), "offset")
    ]


def test_successor_runs_independently_and_never_stores_erased_customer(
    spark, inbox, lake, topic, successor, erase
):
    erase(lake, successor, ERASED_CUSTOMER_ID, None)
    assert (
        to_records(successor.read(tables.ORDERS_RAW).orderBy("offset")) == MESSAGES[1:5]
    )
    assert find_files_with_customer(lake, ERASED_CUSTOMER_ID) and offsets(lake) == [
        0,
        1,
        1,
        2,
        4,
        5,
    ]

    shutil.rmtree(local_path(lake.folder(tables.ORDERS_RAW).uri))
    late_message = make_message(make_order("O4"), offset=3)
    resent_message = make_message(
        make_order("O1", customer_id=ERASED_CUSTOMER_ID), offset=6
    )
    inbox.deliver(
        order_messages=[
            late_message,
            resent_message,
            make_message(make_order("O5"), offset=7),
        ]
    )
    data = Dataset(spark, successor)
    jobs.run_layers(
        successor,
        topic.open(successor),
        data.dimensions(),
        data.reviews(),
        data.labeller(),
    )

    assert offsets(successor) == [1, 1, 2, 3, 4, 7]
    patterns_df = successor.read(tables.CUSTOMER_ORDER_PATTERNS)
    assert to_sorted_tuples(
        patterns_df, "customer_name", "total_orders", "total_spend"
    ) == [(None, 1, 5.0), ("Bo", 3, 20.0)]
    assert to_sorted_tuples(successor.read(tables.SENTIMENT_BY_RESTAURANT)) == [
        ("R1", "neutral", 1, 3.0)
    ]
    assert to_sorted_tuples(
        merge_current_reviews(successor, data.review_feed(), data.labeller()),
        "review_id",
    ) == [("V2",)]
    assert find_files_with_customer(successor, ERASED_CUSTOMER_ID) == []


def test_interrupted_erasure_resumes_after_source_ingests_new_data(
    inbox, lake, topic, successor, erase
):
    erase(lake, successor, ERASED_CUSTOMER_ID)
    inbox.deliver(order_messages=[make_message(make_order("O4"), offset=6)])
    stages.ingest(lake, topic.open(lake))
    erase(
        lake,
        load_inputs(simulate_crash_before_commit(successor), inbox),
        ERASED_CUSTOMER_ID,
    )
    assert offsets(successor) == [1, 1, 2, 4, 6]
    assert to_sorted_tuples(
        successor.read(tables.REVENUE_BY_RESTAURANT), "total_orders", "total_revenue"
    ) == [(3, 20.0)]
    with pytest.raises(ValueError, match="other customers"):
        erase(lake, successor, ERASED_CUSTOMER_ID, "C1")


def test_erasures_are_cumulative_and_preserve_incremental_gold_updates(
    spark, inbox, lake, successor, erase
):
    update_gold = partial(jobs.update_gold, dimensions=inbox.data.dimensions())
    update_gold(lake, Dataset(spark, lake).message_feed())
    erase(lake, successor, ERASED_CUSTOMER_ID)
    with Lakehouse.temporary(spark) as third_lake:
        erase(successor, load_inputs(third_lake, inbox), "C1")
        gold_tables = update_gold(third_lake, Dataset(spark, third_lake).message_feed())
        assert (
            offsets(third_lake) == [2, 4]
            and find_files_with_customer(third_lake, ERASED_CUSTOMER_ID) == []
        )
        assert to_sorted_tuples(
            gold_tables[tables.CUSTOMER_ORDER_PATTERNS], "customer_id", "total_spend"
        ) == [(None, 5.0)]


def test_successor_must_be_separate_and_empty(lake, topic, successor, erase):
    with pytest.raises(ValueError, match="of its own"):
        erase(lake, lake, ERASED_CUSTOMER_ID)
    stages.ingest(successor, topic.open(successor))
    with pytest.raises(ValueError, match="begin empty"):
        erase(lake, successor, ERASED_CUSTOMER_ID)


def test_offset_ranges_split_at_gaps_and_block_boundaries(inbox):
    partition_offsets = [
        (0, 1),
        (0, 2),
        (0, 2),
        (0, 4),
        (1, 3),
        (1, 2**40 - 1),
        (1, 2**40),
    ]
    inbox.deliver(
        order_messages=[
            make_message(None, partition=partition, offset=offset)
            for partition, offset in partition_offsets
        ]
    )
    assert to_sorted_tuples(
        compute_offset_ranges(inbox.data.messages()), "partition", "first", "last"
    ) == [
        (0, 1, 2),
        (0, 4, 4),
        (1, 3, 3),
        (1, 2**40 - 1, 2**40 - 1),
        (1, 2**40, 2**40),
    ]


@pytest.mark.parametrize("filter_words", [1, 16, 2**20])
def test_stored_messages_are_filtered_exactly_without_shuffle(
    spark, inbox, monkeypatch, capsys, filter_words
):
    monkeypatch.setattr("tiffin.operators.erasure._FILTER_WORDS", filter_words)
    customer_messages = [
        make_message(make_order(customer_id=f"C{i}"), offset=10 + i) for i in range(300)
    ]
    messages_df = inbox.deliver(
        order_messages=MESSAGES + customer_messages
    ).data.messages()
    erased_customers_df = spark.range(0, 300, 2).selectExpr(
        "concat('C', id) AS customer_id"
    )

    filtered_df = without_stored_messages_of(
        messages_df, messages_df, hash_customer_ids(erased_customers_df).hint("merge")
    )
    assert (
        to_records(filtered_df.orderBy("offset")) == MESSAGES + customer_messages[1::2]
    )
    filtered_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
