"""Tests for reports on small synthetic inputs with hand-calculated expected results."""

from datetime import date, timedelta

from tests.builders import at, make_item, make_order, to_sorted_tuples
from tiffin.operators import history
from tiffin.operators.enrichment import CUSTOMERS
from tiffin.queries.index import QUERIES


def customer_version(
    version_id: int, name: str, start: str, end: str | None, customer_id: str = "C1"
) -> dict:
    validity = {
        "valid_from": at(f"2024-{start}"),
        "valid_to": end and at(f"2024-{end}"),
    }
    return {
        "version_id": version_id,
        "customer_id": customer_id,
        "name": name,
        **validity,
    }


def test_days_without_orders_count_as_zero_in_baseline(spark, inbox):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(7)]
    counts = zip(mondays, [100, 100, 100, 100, 0, 0, 1000])
    inbox.send(
        *(
            make_order(f"{day}/{i}", str(day))
            for day, count in counts
            for i in range(count)
        )
    )
    anomalies_df = QUERIES["unusual_order_days"](
        spark, inbox.folder, before=mondays[-1] + timedelta(days=1)
    )
    assert to_sorted_tuples(
        anomalies_df, "order_date", "total_orders", "usual_orders"
    ) == [
        (mondays[4], 0, 100.0),
        (mondays[5], 0, 75.0),
        (mondays[6], 1000, 50.0),
    ]


def test_activation_includes_every_weekly_signup_cohort(spark, inbox):
    join_dates = {
        "C0": date(2020, 1, 1),
        "C1": date(2024, 1, 30),
        "C2": date(2024, 2, 1),
    }
    join_dates |= {"C3": date(2024, 2, 4), "C4": None}
    inbox.deliver(
        dim_customers=[
            {"customer_id": key, "join_date": day} for key, day in join_dates.items()
        ]
    )
    inbox.send(
        make_order("O1", "2024-02-01"),
        make_order("O2", "2024-03-01"),
        make_order("O3", "2024-02-11", customer_id="C2"),
    )
    assert to_sorted_tuples(QUERIES["customer_activation"](spark, inbox.folder)) == [
        (date(2019, 12, 30), 1, 0, 0, 0, None, True),
        (date(2024, 1, 29), 3, 0, 2, 1, 6.0, False),
    ]


def test_missing_menu_item_yields_one_row_with_canonical_keys(spark, inbox):
    inbox.deliver(dim_menu_items=[{"restaurant_id": "R1", "item_id": "I1"}])
    inbox.send(
        make_order(
            "O1",
            "2024-02-01",
            restaurant_id="r1",
            items=[make_item("i1"), make_item("I2"), make_item("I2")],
        ),
        make_order(
            "O2",
            "2024-02-02",
            restaurant_id=" R1",
            items=[make_item("i2", name=None, unit_price=3.0)],
        ),
    )
    expected = [("R1", "I2", "Soup", "Starter", 3.0, 3, at("2024-02-01"))]
    assert (
        to_sorted_tuples(QUERIES["missing_menu_entries"](spark, inbox.folder))
        == expected
    )


def test_only_unambiguous_keys_are_repaired(spark, inbox):
    inbox.deliver(dim_customers=[{"customer_id": key} for key in ("C1", "Cx", "cX")])
    inbox.send(
        make_order("O1", customer_id=" c1", items=[make_item(), make_item()]),
        make_order("O2", customer_id="CX"),
        make_order("O3"),
    )
    repairs_df = QUERIES["dimension_key_repairs"](spark, inbox.folder)
    columns = ("key_id", "meant_key_id", "line_count", "total_orders", "total_subtotal")
    assert to_sorted_tuples(repairs_df, *columns) == [(" c1", "C1", 2, 1, 10.0)]


def test_prices_are_checked_against_menu_price_range(spark, inbox):
    menu = [("I1", 2.0), ("I1", 3.0), ("I2", 1.0)]
    inbox.deliver(
        dim_menu_items=[
            {"restaurant_id": "R1", "item_id": key, "price": price}
            for key, price in menu
        ]
    )
    inbox.send(
        make_order(
            items=[
                *(make_item(unit_price=price) for price in (2.5, 3.5, 1.75)),
                make_item("I2", unit_price=1e300),
            ]
        )
    )
    assert to_sorted_tuples(QUERIES["menu_price_audit"](spark, inbox.folder)) == [
        ("R1", "I1", 2.0, 3.0, 3, 1, 1.0, 1, 0.5),
        ("R1", "I2", 1.0, 1.0, 1, 1, None, 0, None),
    ]


def test_profile_counts_nulls_and_empty_or_untrimmed_strings(spark, inbox):
    inbox.send(
        make_order(
            items=[
                make_item("I1 ", quantity=-1),
                make_item(None, quantity=4),
                make_item("", quantity=None),
            ]
        )
    )
    profile_df = QUERIES["silver_column_profile"](spark, inbox.folder).filter(
        "column_name IN ('item_id', 'quantity')"
    )
    assert to_sorted_tuples(profile_df.drop("min_time", "max_time")) == [
        ("item_id", 3, 1, 2, 3, None, None),
        ("quantity", 3, 1, 0, None, -1.0, 4.0),
    ]


def test_as_of_join_falls_back_to_older_version_after_newer_expires(spark, inbox):
    versions = [
        (1, "old", "01-01", "03-01"),
        (2, "brief", "02-01", "02-10"),
        (3, "new", "03-05", None),
    ]
    inbox.deliver(
        dim_customers_history=[customer_version(*version) for version in versions]
    )
    days = ["01-31", "02-01", "02-10", "03-01", "03-05"]
    inbox.send(
        *(make_order(day, f"2024-{day}") for day in days), make_order("never", None)
    )
    enriched_df = QUERIES["orders_enriched_as_of"](spark, inbox.folder)
    names = [
        name for _, name in to_sorted_tuples(enriched_df, "order_id", "customer_name")
    ]
    assert names == ["old", "brief", "old", None, "new", None]
    assert to_sorted_tuples(
        QUERIES["dimension_history_faults"](spark, inbox.folder)
    ) == [
        ("dim_customers", "C1", None, at("2024-02-01"), at("2024-02-10"), "overlap", 1),
        ("dim_customers", "C1", None, at("2024-03-01"), at("2024-03-05"), "gap", 1),
    ]


def test_snapshot_merge_closes_and_opens_scd2_versions_idempotently(inbox):
    keys = ["same", "changed", "gone"]
    versions = [
        customer_version(version_id, "Ana", "01-01", None, key)
        for version_id, key in enumerate(keys)
    ]
    names = {"same": "Ana", "changed": "Bo", "added": "Cy", None: "Di"}
    snapshot = [{"customer_id": key, "name": name} for key, name in names.items()]
    data = inbox.deliver(dim_customers_history=versions, dim_customers=snapshot).data
    now = at("2024-04-01")
    merged_df = history.merge_snapshot(
        CUSTOMERS, data.histories().customers, data.customers(), now
    )
    assert to_sorted_tuples(
        merged_df, "customer_id", "name", "valid_from", "valid_to"
    ) == [
        ("added", "Cy", now, None),
        ("changed", "Ana", at("2024-01-01"), now),
        ("changed", "Bo", now, None),
        ("gone", "Ana", at("2024-01-01"), now),
        ("same", "Ana", at("2024-01-01"), None),
    ]
    assert len(set(to_sorted_tuples(merged_df, "version_id"))) == 5
    assert to_sorted_tuples(
        history.merge_snapshot(CUSTOMERS, merged_df, data.customers(), now)
    ) == to_sorted_tuples(merged_df)
