"""Tests that approximate results stay within their error bounds."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.builders import make_item, make_order, to_records, to_sorted_tuples
from tests.compare import query_statement
from tiffin.operators import sketches
from tiffin.queries import customers, restaurants, streams
from tiffin.streaming.best_sellers import track_best_sellers

parametrize_sample_and_edge_cases = pytest.mark.parametrize(
    "folder", ["medium", "awkward"], indirect=True
)


@parametrize_sample_and_edge_cases
def test_reach_is_within_five_percent(spark, folder):
    exact = query_statement(
        folder,
        "silver_flatten",
        "SELECT restaurant_id, count(*) AS lines, count(DISTINCT order_id) AS orders, "
        "count(DISTINCT customer_id) AS customers FROM silver_flatten GROUP BY restaurant_id",
    )
    estimates = {
        row.pop("restaurant_id"): row
        for row in to_records(restaurants.approx_restaurant_reach(spark, folder))
    }
    assert estimates == {
        row["restaurant_id"]: {
            "line_count": row["lines"],
            "approx_orders": pytest.approx(row["orders"], rel=0.05),
            "approx_customers": pytest.approx(row["customers"], rel=0.05),
        }
        for row in exact
    }


@parametrize_sample_and_edge_cases
def test_active_customers_are_within_five_percent(spark, folder):
    daily_rows = query_statement(
        folder,
        "silver_flatten",
        "SELECT order_timestamp::DATE AS day, count(*) AS lines, list(DISTINCT customer_id) AS customers "
        "FROM silver_flatten WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY day",
    )

    def expected_active_count(end_date, window_days: int):
        window_rows = [
            row
            for row in daily_rows
            if end_date - timedelta(days=window_days) < row["day"] <= end_date
        ]
        return pytest.approx(
            len({customer for row in window_rows for customer in row["customers"]}),
            rel=0.05,
        )

    estimates = {
        row.pop("order_date"): row
        for row in to_records(customers.approx_active_customers(spark, folder))
    }
    assert estimates == {
        row["day"]: {
            "line_count": row["lines"],
            **{
                f"active_{days}d": expected_active_count(row["day"], days)
                for days in (1, 7, 28)
            },
        }
        for row in daily_rows
    }


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    def compute_estimates(ids_df) -> list[tuple]:
        id_columns = {
            name: col("id").cast("string") for name in ("order_id", "customer_id")
        }
        order_timestamp = timestamp_seconds(col("id") % 20 * 86_400)
        lines = ids_df.withColumns(
            {
                **id_columns,
                "restaurant_id": lit("R1"),
                "order_timestamp": order_timestamp,
            }
        )
        active = sketches.estimate_active_customers(
            sketches.build_daily_customer_sketches(lines)
        )
        return to_sorted_tuples(
            sketches.estimate_restaurant_reach(lines).drop("line_count")
        ) + to_sorted_tuples(active.drop("line_count"))

    baseline = compute_estimates(spark.range(20_000, numPartitions=1))
    assert baseline[0][1] == pytest.approx(20_000, rel=0.05)
    assert (
        compute_estimates(
            spark.range(19_999, -1, -1, numPartitions=20).union(spark.range(500))
        )
        == baseline
    )


@parametrize_sample_and_edge_cases
def test_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    exact = query_statement(
        folder,
        "order_current_state",
        "SELECT restaurant_id, list(amount ORDER BY amount) AS amounts FROM order_current_state GROUP BY ALL",
    )
    amounts_by_restaurant = {row["restaurant_id"]: row["amounts"] for row in exact}
    estimates = to_records(restaurants.approx_order_value_quantiles(spark, folder))
    assert len(estimates) == len(amounts_by_restaurant)
    for row in estimates:
        amounts = amounts_by_restaurant[row["restaurant_id"]]
        count = len(amounts)
        assert (row["total_orders"], row["min_amount"], row["max_amount"]) == (
            count,
            amounts[0],
            amounts[-1],
        )
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            candidates = [
                amount
                for rank, amount in enumerate(amounts, 1)
                if abs(rank - quantile * count) <= count / 100 + 1
            ]
            assert row[name] in candidates


def assert_heavy_hitters(
    records: list[dict], exact_counts: Counter, share: float
) -> None:
    total = exact_counts.total()
    estimates = {
        (row["restaurant_id"], row["item_id"]): row["approx_lines"] for row in records
    }
    assert len(estimates) == len(records)
    assert {row["total_lines"] for row in records} == {total}
    assert {
        key for key, count in exact_counts.items() if count >= share * total
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[key]) <= share / 2 * total <= exact_counts[key]
        )


@parametrize_sample_and_edge_cases
def test_best_sellers_are_within_error_bounds(spark, folder):
    lines = query_statement(
        folder, "silver_flatten", "SELECT restaurant_id, item_id FROM silver_flatten"
    )
    exact_counts = Counter(
        tuple(line.values()) for line in lines if None not in line.values()
    )
    assert_heavy_hitters(
        to_records(streams.approx_best_sellers(spark, folder)),
        exact_counts,
        share=0.002,
    )


def test_best_sellers_handle_restarts_and_more_keys_than_counters(inbox, lake):
    exact_counts = Counter()
    for run, top_item in enumerate(["early", "late", "late"]):
        item_ids = (
            [top_item] * 900
            + [f"rare {run} {i}" for i in range(2000)]
            + ["steady"] * 350
        )
        exact_counts.update(("R1", item_id) for item_id in item_ids)
        inbox.send(*(make_order(items=[make_item(item_id)]) for item_id in item_ids))
        assert_heavy_hitters(
            to_records(track_best_sellers(lake, inbox.data.message_feed(), share=0.1)),
            exact_counts,
            share=0.1,
        )
