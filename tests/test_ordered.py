"""Tests comparing bucketed running aggregates, ranks and medians with brute-force implementations."""

import statistics
from random import Random

import pytest
from pyspark.sql.functions import col, floor

from tests.builders import to_sorted_tuples
from tiffin.operators import ordered

KEYS = ("hot", "cold", None)


@pytest.fixture(scope="module")
def values() -> list[tuple[str | None, int, int | None]]:
    """Return (key, position, value) tuples with duplicate values, mixed signs and widely varying magnitudes."""
    rng = Random(1)
    value_pool = [None, 0, 0, -3, 7, 7, 10**12, 10**12 + 1, 10**12 + 2, -(10**9)]
    return [
        (rng.choice(KEYS + ("hot",) * 4), position, rng.choice(value_pool))
        for position in range(200)
    ]


@pytest.fixture
def rows(spark, values):
    return spark.createDataFrame(values, "key STRING, position INT, value BIGINT")


def values_for_key(values: list[tuple], key: str | None) -> list[int]:
    return [
        value for row_key, _, value in values if row_key == key and value is not None
    ]


@pytest.mark.parametrize("widths", [(), (10,), (50, 5)])
@pytest.mark.parametrize(
    ("fold", "brute_force"),
    [(ordered.SUM, sum), (ordered.LEAST, min), (ordered.GREATEST, max)],
)
def test_bucketing_does_not_change_running_aggregate(
    rows, values, fold, brute_force, widths
):
    bucket_exprs = [floor(col("position") / width) for width in widths]
    aggregated_df = ordered.with_preceding_aggregate(
        rows, "folded", fold, col("value"), ["key"], ["position"], bucket_exprs
    )
    preceding_values = [
        values_for_key(values[:position], key) for key, position, _ in values
    ]
    expected = [
        brute_force(window_values) if window_values else None
        for window_values in preceding_values
    ]
    assert to_sorted_tuples(aggregated_df, "position", "folded") == list(
        enumerate(expected)
    )


def test_count_rows_below_counts_strictly_smaller_values(rows, values):
    expected = {
        (key, value, sum(other < value for other in values_for_key(values, key)))
        for key in KEYS
        for value in values_for_key(values, key)
    }
    assert (
        set(
            to_sorted_tuples(
                ordered.count_rows_below(rows, ["key"], "value"),
                "key",
                "value",
                "below",
            )
        )
        == expected
    )


@pytest.mark.parametrize("count", [2, 7, 40, 41, 200])
def test_median_is_exact(rows, values, count):
    medians_df = ordered.exact_median(
        rows.filter(col("position") < count), ["key"], "value"
    )
    expected = {
        key: statistics.median(group_values)
        for key in KEYS
        if (group_values := values_for_key(values[:count], key))
    }
    assert dict(to_sorted_tuples(medians_df)) == expected


def test_median_treats_weights_as_frequencies(spark):
    weighted_df = spark.createDataFrame(
        [("a", 1, 3), ("a", 5, 1), ("a", 9, 2)], "key STRING, value INT, weight INT"
    )
    assert to_sorted_tuples(
        ordered.exact_median(weighted_df, ["key"], "value", col("weight"))
    ) == [("a", 3.0)]


def test_split_hot_keys_keeps_rows_with_same_key_together(rows, values, configure):
    assert ordered.split_hot_keys(rows, ["key"])[1] is None
    configure({ordered.HOT_KEY_SETTING: "50"})
    regular_df, hot_df = ordered.split_hot_keys(rows, ["key"])
    assert set(to_sorted_tuples(hot_df)) == {row for row in values if row[0] == "hot"}
    assert set(to_sorted_tuples(regular_df)) == {
        row for row in values if row[0] != "hot"
    }
