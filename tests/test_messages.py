"""Tests for message parsing. The corrupt messages are synthetic."""

import json
from decimal import Decimal

from tests.builders import (
    ABSENT,
    at,
    make_item,
    make_message,
    make_order,
    to_records,
    to_sorted_tuples,
)
from tiffin.operators.messages import current_orders, parsed_messages, rejected_messages
from tiffin.operators.quality import find_total_mismatches
from tiffin.operators.topic_health import detect_schema_drift


def test_order_explodes_to_one_line_per_item(inbox):
    inbox.deliver(
        order_messages=[
            make_message(
                make_order(items=[make_item("I1"), make_item("I2", subtotal=1.5)]),
                offset=7,
            )
        ]
    )
    first_line, second_line = to_records(inbox.data.lines())
    assert first_line == {
        "order_id": "O1",
        "order_timestamp": at("2024-02-05 12:00"),
        "restaurant_id": "R1",
        "customer_id": "C1",
        "order_type": "delivery",
        "item_id": "I1",
        "item_name": "Soup",
        "item_category": "Starter",
        "quantity": 2,
        "unit_price": 2.5,
        "subtotal": 5.0,
        "total_amount": 5.0,
        "payment_method": "card",
        "order_status": "completed",
        "created_at": at("2024-02-05 12:00"),
        "offset": 7,
    }
    assert second_line == first_line | {"item_id": "I2", "subtotal": 1.5}


def test_type_mismatch_does_not_affect_other_fields(inbox):
    inbox.send(
        make_order("fraction", items=[make_item(quantity=1.5)]),
        make_order("nested", items=[make_item(quantity={"value": [2]})]),
        make_order("null item", items=[None]),
        make_order("quoted", total_amount="5.0", tip=1),
        make_order(5),
    )
    assert to_sorted_tuples(
        inbox.data.lines(),
        "order_id",
        "quantity",
        "subtotal",
        "total_amount",
        "order_status",
    ) == [
        ("5", 2, 5.0, 5.0, "completed"),
        ("fraction", None, 5.0, 5.0, "completed"),
        ("nested", None, 5.0, 5.0, "completed"),
        ("null item", None, None, 5.0, "completed"),
        ("quoted", 2, 5.0, None, "completed"),
    ]


def test_non_object_item_does_not_affect_other_items(inbox):
    inbox.send(
        make_order(
            items=[
                make_item("I1"),
                1,
                "x",
                [make_item()],
                make_item(7, quantity=1.5, subtotal="5"),
                make_item("I3", subtotal=2),
            ]
        )
    )
    expected = [(None, None, None)] * 3 + [
        ("7", None, None),
        ("I1", 2, 5.0),
        ("I3", 2, 2.0),
    ]
    assert (
        to_sorted_tuples(inbox.data.lines(), "item_id", "quantity", "subtotal")
        == expected
    )
    assert to_sorted_tuples(inbox.data.orders("line_count", "amount")) == [
        ("O1", 6, Decimal(7))
    ]
    assert rejected_messages(inbox.data.messages()).count() == 0


def test_amount_includes_large_subtotal_or_is_null_on_overflow(inbox):
    for order_id, large_subtotal in (("O1", 1e16), ("O2", 1e300)):
        inbox.send(
            make_order(
                order_id,
                total_amount=2.0,
                items=[make_item(subtotal=large_subtotal), make_item(subtotal=2.0)],
            )
        )
    mismatches_df = find_total_mismatches(inbox.data.orders())
    assert to_sorted_tuples(mismatches_df, "order_id", "amount", "difference") == [
        ("O1", 1e16 + 2, -1e16),
        ("O2", None, None),
    ]


def test_truncated_message_parses_to_all_nulls(inbox):
    payload = json.dumps(
        make_order(items=[make_item(quantity="x"), make_item()])
    ).encode()
    inbox.send(*(payload[:length] for length in range(1, len(payload))))
    parsed_df = parsed_messages(inbox.data.messages()).drop("offset", "kafka_timestamp")
    assert to_sorted_tuples(parsed_df.distinct()) == [(None,) * 10]
    assert inbox.data.lines("order_id").count() == 0
    assert detect_schema_drift(inbox.data.messages()).count() == 0
    assert to_sorted_tuples(rejected_messages(inbox.data.messages()), "reason") == [
        ("malformed",)
    ] * (len(payload) - 1)
    assert inbox.data.orders("restaurant_id").count() == 0


def test_messages_without_lines_are_rejected_with_reason(inbox):
    cases = [
        (None, "empty"),
        (b"", "empty"),
        (b" ", "malformed"),
        (b"\xff\xfe", "malformed"),
        (json.dumps([make_order()]).encode(), "malformed"),
        (b"{}", "no_order_id"),
        (make_order(None), "no_order_id"),
        (make_order(items=ABSENT), "no_items"),
        (make_order(items=[]), "no_items"),
        (make_order(items=make_item()), "no_items"),
    ]
    inbox.send(
        *(payload for payload, _ in cases),
        make_order(timestamp="soon"),
        make_order(items=[None])
    )
    rejected_df = rejected_messages(inbox.data.messages())
    assert [
        reason for _, reason in to_sorted_tuples(rejected_df, "offset", "reason")
    ] == [reason for _, reason in cases]
    assert inbox.data.lines().count() == 2


def test_current_orders_take_all_fields_from_latest_version(inbox):
    def make_order_version(
        order_id: str,
        status: str | None,
        created_at: str | None,
        received_at: str,
        **envelope
    ) -> dict:
        return make_message(
            make_order(order_id, order_status=status, created_at=created_at),
            received_at,
            **envelope
        )

    messages = [
        make_order_version("by creation", None, "2024-02-02", "2024-02-02"),
        make_order_version("by creation", "old", "2024-02-01", "2024-02-09"),
        make_order_version("by creation", "old", None, "2024-02-09"),
        make_order_version("by arrival", "new", None, "2024-02-03"),
        make_order_version("by arrival", "old", None, "2024-02-02", partition=1),
        make_order_version(
            "by partition", "new", "2024-02-01", "2024-02-02", partition=1, offset=1
        ),
        make_order_version(
            "by partition", "old", "2024-02-01", "2024-02-02", partition=0, offset=2
        ),
    ]
    inbox.deliver(order_messages=messages)
    assert to_sorted_tuples(
        current_orders(inbox.data.messages()), "order_id", "order_status", "amount"
    ) == [
        ("by arrival", "new", Decimal(5)),
        ("by creation", None, Decimal(5)),
        ("by partition", "new", Decimal(5)),
    ]
