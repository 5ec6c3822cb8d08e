"""Tests for Kafka and file topic sources. The broker address and credentials are dummy values."""

import os
import time
from pathlib import Path

import pytest

from tests.builders import make_order, to_sorted_tuples
from tiffin.sources.topic import FileTopic, KafkaTopic
from tiffin.storage.tables import ORDERS_RAW
from tiffin.streaming.runner import append, for_each_batch


def test_kafka_defaults_to_earliest_offsets_and_limited_batch_size():
    assert KafkaTopic("broker.example.com:9093").options() == {
        "kafka.bootstrap.servers": "broker.example.com:9093",
        "subscribe": "orders",
        "kafka.request.timeout.ms": "60000",
        "kafka.session.timeout.ms": "30000",
        "maxOffsetsPerTrigger": "50000",
        "failOnDataLoss": "false",
        "startingOffsets": "earliest",
    }


def test_secret_is_read_from_env_and_appears_only_in_jaas_config(monkeypatch):
    monkeypatch.setenv("TIFFIN_TOPIC_SECRET", 'made"up')
    topic = KafkaTopic("broker.example.com:9093", username="reader")
    options = topic.options()
    assert options.pop("kafka.sasl.jaas.config").endswith(
        r'required username="reader" password="made\"up";'
    )
    assert (options["kafka.security.protocol"], options["kafka.sasl.mechanism"]) == (
        "SASL_SSL",
        "PLAIN",
    )
    assert "made" not in f"{topic} {options}"


def test_missing_secret_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TIFFIN_TOPIC_SECRET", raising=False)
    with pytest.raises(ValueError, match="TIFFIN_TOPIC_SECRET"):
        KafkaTopic("broker.example.com:9093", username="reader").options()


def test_file_topic_respects_batch_limit(inbox, lake):
    for _ in range(5):
        inbox.send(make_order(), make_order())
    feed = FileTopic(inbox.path("order_messages"), messages_per_batch=5).open(lake)
    batch_sizes = []
    for_each_batch(
        lake, feed, ORDERS_RAW, lambda batch, _: batch_sizes.append(batch.count())
    )
    assert sum(batch_sizes) == 10
    assert max(batch_sizes) == 4


def test_file_exceeding_batch_limit_is_split(inbox, lake):
    inbox.send(*(make_order(f"O{i}") for i in range(50)))
    feed = FileTopic(inbox.path("order_messages"), messages_per_batch=20).open(lake)
    batch_sizes = []
    for_each_batch(
        lake, feed, ORDERS_RAW, lambda batch, _: batch_sizes.append(batch.count())
    )
    assert batch_sizes == [20, 20, 10]


@pytest.mark.parametrize("messages_per_batch", [None, 100])
def test_file_with_old_mtime_is_ingested_exactly_once(inbox, lake, messages_per_batch):
    topic = FileTopic(
        inbox.send(make_order("new")).path("order_messages"),
        messages_per_batch=messages_per_batch,
    )
    append(lake, topic.open(lake), ORDERS_RAW)
    old_mtime = time.time() - 30 * 86_400
    os.utime(
        max(Path(inbox.send(make_order("restored")).path("order_messages")).iterdir()),
        (old_mtime, old_mtime),
    )
    for _ in range(2):
        assert to_sorted_tuples(
            append(lake, topic.open(lake), ORDERS_RAW)
        ) == to_sorted_tuples(inbox.data.messages())
