"""Tests for the code paths and physical plans used on large or skewed data."""

import math
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.builders import (
    at,
    make_item,
    lexicon,
    make_order,
    make_review,
    to_sorted_tuples,
)
from tests.compare import assert_matches_sql
from tiffin.operators import baskets
from tiffin.operators.history import enrich_as_of
from tiffin.operators.keys import lookup
from tiffin.operators.ordered import HOT_KEY_SETTING
from tiffin.operators.revenue import revenue_rollup
from tiffin.queries.index import QUERIES
from tiffin.storage import scratch

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("hot_key_rows", ["1", "15"])
@pytest.mark.parametrize(
    "name",
    ["customer_reorder_gaps", "order_status_transitions", "reorder_after_review"],
)
def test_hot_key_handling_preserves_results(
    spark, awkward, configure, name, hot_key_rows
):
    configure({HOT_KEY_SETTING: hot_key_rows, **NO_BROADCAST})
    assert_matches_sql(QUERIES[name](spark, awkward), awkward, name)


@pytest.mark.parametrize(
    "name",
    [
        "orders_enriched",
        "stream_enrich",
        "unmatched_dimension_keys",
        "frequent_item_sets",
    ],
)
def test_disabling_broadcast_joins_preserves_results(spark, awkward, configure, name):
    configure(NO_BROADCAST)
    assert_matches_sql(QUERIES[name](spark, awkward), awkward, name)


def test_skew_join_applies_when_result_is_grouped_by_join_key(
    spark, configure, plan_of
):
    configure(
        NO_BROADCAST
        | {
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    fact_df = spark.range(40_000, numPartitions=8).select(
        skewed_key.alias("key"), xxhash64("id").alias("payload")
    )
    dimension_df = spark.range(1000).select(
        col("id").alias("key"), col("id").alias("attribute")
    )
    aggregated_df = (
        lookup(fact_df, dimension_df, ["key"])
        .groupBy("key")
        .agg(F.max("payload"), F.max("attribute"))
    )
    assert len(aggregated_df.collect()) == 501
    assert "skew=true" in plan_of(aggregated_df)


@pytest.mark.parametrize(
    "name",
    [
        "parsed_messages",
        "enriched_without_fanout",
        "top_customers",
        "revenue_rollup",
        "restaurant_peak_load",
        "customer_favourites",
        "dimension_key_report",
        "dimension_key_repairs",
        "repeated_orders",
        "restaurant_scorecard",
    ],
)
def test_plan_parses_json_once_without_python_udfs_cross_joins_or_broadcasts(
    spark, small, configure, plan_of, name
):
    configure(NO_BROADCAST)
    plan = plan_of(QUERIES[name](spark, small))
    assert plan.count("from_json(") == 1
    assert not re.search("CartesianProduct|Broadcast|EvalPython|InPandas", plan)


@pytest.mark.parametrize("name", ["net_revenue_by_restaurant", "layer_reconciliation"])
def test_multi_step_report_parses_json_once(
    spark, small, configure, plan_of, monkeypatch, name
):
    configure(NO_BROADCAST)
    plans, original_write = [], scratch._write

    def write_spy(df, folder):
        plans.append(plan_of(df))
        return original_write(df, folder)

    monkeypatch.setattr(scratch, "_write", write_spy)
    plans.append(plan_of(QUERIES[name](spark, small)))
    assert "".join(plans).count("from_json(") == 1
    assert not re.search(
        "CartesianProduct|Broadcast|EvalPython|InPandas", "".join(plans)
    )


def test_order_line_join_stage_has_no_aggregation(spark, small, plan_of):
    plan = plan_of(QUERIES["diet_spice_preferences"](spark, small))
    join_stage = plan[plan.rindex("Exchange hashpartitioning") :]
    assert "Join" in join_stage and "Aggregate" not in join_stage
    assert "_lookup_item_id" in re.findall("Join .*", join_stage)[-1]


def test_as_of_join_shuffles_lines_at_most_once_per_dimension(inbox, plan_of):
    days = [at("2024-01-01") + timedelta(days=i) for i in range(100)]
    versions = [{"version_id": i, "valid_from": day} for i, day in enumerate(days)]
    inbox.deliver(
        dim_customers_history=[
            version | {"customer_id": "C1"} for version in versions[:10]
        ],
        dim_restaurants_history=[
            version | {"restaurant_id": "R1"} for version in versions
        ],
        dim_menu_items_history=[
            version | {"restaurant_id": "R1", "item_id": "I1"}
            for version in versions[:33]
        ],
    )
    inbox.send(*(make_order(timestamp=day.isoformat()) for day in days))

    enriched_df = enrich_as_of(inbox.data.lines(), inbox.data.histories())
    lines_plan = plan_of(enriched_df).partition("from_json(")[0]
    assert lines_plan.count("Exchange hashpartitioning") <= 3
    assert to_sorted_tuples(
        enriched_df, "restaurant_version", "customer_version", "menu_version"
    ) == [(i, min(i, 9), min(i, 32)) for i in range(100)]


@pytest.mark.parametrize("long_time_line", [0, 2])
def test_as_of_join_is_independent_of_long_history_threshold(
    spark, awkward, monkeypatch, long_time_line
):
    monkeypatch.setattr("tiffin.operators.history._LONG_TIME_LINE", long_time_line)
    assert_matches_sql(
        QUERIES["orders_enriched_as_of"](spark, awkward),
        awkward,
        "orders_enriched_as_of",
    )


def test_rollup_computes_exact_distinct_counts_without_expanding_orders(spark, plan_of):
    lines = [
        ("A", "X", "R1", "O1", "C1", 1.0),
        ("A", "X", "R1", "O1", "C2", 2.0),
        ("A", "X", "R2", "O1", "C1", 4.0),
        ("A", None, "R3", "O2", "C1", 8.0),
        ("B", "X", "R1", "O1", None, 16.0),
        (None, None, None, None, "C2", None),
    ]
    key_schema = "country STRING, restaurant_city STRING, restaurant_id STRING, order_id STRING, customer_id STRING"
    rollup_df = revenue_rollup(
        spark.createDataFrame(lines, f"{key_schema}, subtotal DOUBLE")
    )
    assert not re.search("Expand .*(order_id|customer_id)#", plan_of(rollup_df))
    assert to_sorted_tuples(rollup_df) == [
        ("all", None, None, None, 2, 2, 31.0),
        ("city", None, None, None, 0, 1, None),
        ("city", "A", None, None, 1, 1, 8.0),
        ("city", "A", "X", None, 1, 2, 7.0),
        ("city", "B", "X", None, 1, 0, 16.0),
        ("country", None, None, None, 0, 1, None),
        ("country", "A", None, None, 2, 2, 15.0),
        ("country", "B", None, None, 1, 0, 16.0),
        ("restaurant", None, None, None, 0, 1, None),
        ("restaurant", "A", None, "R3", 1, 1, 8.0),
        ("restaurant", "A", "X", "R1", 1, 2, 3.0),
        ("restaurant", "A", "X", "R2", 1, 1, 4.0),
        ("restaurant", "B", "X", "R1", 1, 0, 16.0),
    ]


def test_unused_columns_are_pruned_from_scan_and_json_parsing(inbox, plan_of):
    plan = plan_of(inbox.data.lines("restaurant_id", "subtotal"))
    assert "ReadSchema: struct<value:binary>" in plan
    assert not re.search("customer_id|unit_price|created_at", plan)


@pytest.mark.parametrize("name", ["item_pair_affinity", "frequent_item_sets"])
def test_basket_pruning_preserves_results(spark, awkward, monkeypatch, name):
    monkeypatch.setattr("tiffin.operators.baskets.SMALL_BASKET", 2)
    assert_matches_sql(QUERIES[name](spark, awkward), awkward, name)


def test_large_basket_counts_towards_support_without_pairing_infrequent_items(
    spark, inbox
):
    large_order = make_order(
        "banquet", items=[make_item(f"I{i:05d}") for i in range(20_000)]
    )
    small_orders = [
        make_order(f"O{i}", items=[make_item("I00007"), make_item("I19999")])
        for i in range(4)
    ]
    inbox.send(large_order, *small_orders)
    assert to_sorted_tuples(QUERIES["frequent_item_sets"](spark, inbox.folder)) == [
        ("R1", "I00007,I19999", 2, 5, 1.0)
    ]
    assert to_sorted_tuples(QUERIES["item_pair_affinity"](spark, inbox.folder)) == [
        ("R1", "I00007", "I19999", 5, 1.0, 1.0, 1.0)
    ]


def test_itemset_generation_avoids_skew_on_identical_large_baskets(
    spark, inbox, monkeypatch
):
    partition_loads = []
    original_count_extensions = baskets._count_extensions

    def count_extensions_spy(df):
        loads_df = df.groupBy(spark_partition_id()).agg(F.sum(F.size("remaining")))
        partition_loads.append([load for _, load in loads_df.collect()])
        return original_count_extensions(df)

    monkeypatch.setattr(baskets, "_count_extensions", count_extensions_spy)
    inbox.send(
        *(
            make_order(
                f"O{order_index}",
                items=[make_item(f"I{item_index}") for item_index in range(30)],
            )
            for order_index in range(5)
        )
    )
    assert QUERIES["frequent_item_sets"](spark, inbox.folder).count() == sum(
        math.comb(30, size) for size in (2, 3, 4)
    )
    assert sum(partition_loads[-1]) == math.comb(30, 4) and max(
        partition_loads[-1]
    ) < 0.35 * sum(partition_loads[-1])


def test_alerts_for_hot_order_id_are_distributed_across_tasks(spark, inbox):
    inbox.deliver(lexicon=lexicon(cold=-1), reviews=[make_review("V1", "cold")])
    inbox.send(*(make_order(customer_id=f"C{i}") for i in range(600)))
    alerts_df = QUERIES["stream_negative_review_alerts"](spark, inbox.folder)
    rows_per_file = [
        count
        for (count,) in to_sorted_tuples(
            alerts_df.groupBy(input_file_name()).count(), "count"
        )
    ]
    assert (
        sum(rows_per_file) == 600
        and len(rows_per_file) == 3
        and max(rows_per_file) < 0.6 * 600
    )
