"""Tests for the time, money and text column expressions."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from tests.builders import at, to_records
from tiffin.functions import times
from tiffin.functions.money import items_amount, to_cents
from tiffin.functions.text import tidy_label, tokens


def evaluate(spark, column_fn, data_type: str, values) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in to_records(df.select(column_fn(col("value")).alias("result")))
    ]


def test_iso_timestamps_parse_as_utc_unless_offset_is_given(spark):
    expected = {
        "2024-02-05": at("2024-02-05"),
        "2024-02-05Z": at("2024-02-05"),
        "2024-02-05+02:00": at("2024-02-04 22:00"),
        "2024-02-05T10:30": at("2024-02-05 10:30"),
        "2024-02-05 10:30-01:00": at("2024-02-05 11:30"),
        "2024-02-05T10:30:15": at("2024-02-05 10:30:15"),
        "2024-02-05 10:30:15.250": at("2024-02-05 10:30:15.250"),
        "2024-02-05T10:30:15Z": at("2024-02-05 10:30:15"),
        "2024-02-05T10:30:15.5-03:30": at("2024-02-05 14:00:15.500"),
    }
    assert evaluate(spark, times.parse_instant, "STRING", expected) == list(
        expected.values()
    )


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "now",
        "2024",
        "10:30:15",
        "05/02/2024",
        "2024-02-30",
        "2024-02-05T25:00:00",
        "1707134400",
    ]
    assert evaluate(spark, times.parse_instant, "STRING", texts) == [None] * len(texts)


def test_date_parts_use_utc_including_before_epoch(spark):
    instants = [
        at("2024-03-04 00:00"),
        at("2024-03-03 23:59:59.999"),
        at("1969-12-31 23:59:59.500"),
    ]
    assert evaluate(spark, times.utc_date, "TIMESTAMP", instants) == [
        instant.date() for instant in instants
    ]
    assert evaluate(spark, times.hour_of_day, "TIMESTAMP", instants) == [0, 23, 23]
    assert evaluate(spark, times.weekday, "TIMESTAMP", instants) == [1, 7, 3]
    mondays = [date(2024, 3, 4), date(2024, 2, 26), date(1969, 12, 29)]
    assert evaluate(spark, times.week_start, "TIMESTAMP", instants) == mondays


def test_local_hours_follow_daylight_saving(spark):
    dst_boundary_instants = [at("2024-03-10 06:59"), at("2024-03-10 07:00")]
    hours = evaluate(
        spark,
        lambda ts: times.hour_of_day(ts, "America/New_York"),
        "TIMESTAMP",
        dst_boundary_instants,
    )
    assert hours == [1, 3]


def test_is_zone_name_accepts_only_iana_names(spark):
    expected = {
        "Europe/Berlin": True,
        "UTC": True,
        "europe/berlin": False,
        "+05:30": False,
        "IST": False,
        "": False,
    }
    assert evaluate(spark, times.is_zone_name, "STRING", expected) == list(
        expected.values()
    )


def test_to_cents_rounds_decimal_representation_half_up(spark):
    cents = evaluate(
        spark, to_cents, "DOUBLE", [1.005, 2.675, -2.675, 0.004, 1e300, None]
    )
    assert cents == [
        Decimal("1.01"),
        Decimal("2.68"),
        Decimal("-2.68"),
        Decimal(0),
        None,
        None,
    ]


def test_items_amount_is_exact_and_defaults_to_zero(spark):
    baskets = [[(0.1,), (0.2,), (0.005,), (0.005,)], [None, (None,)], [], None]
    assert evaluate(spark, items_amount, "ARRAY<STRUCT<subtotal DOUBLE>>", baskets) == [
        Decimal("0.32"),
        0,
        0,
        0,
    ]


def test_tokens_are_lowercased_runs_of_ascii_letters(spark):
    texts = [" Don't ORDER the café's 2nd-rate soup!", "", "42 🍛", None]
    words = ["don", "t", "order", "the", "caf", "s", "nd", "rate", "soup"]
    assert evaluate(spark, tokens, "STRING", texts) == [words, [], [], None]


def test_labels_are_lowercased_and_trimmed(spark):
    assert evaluate(spark, tidy_label, "STRING", [" Dine In ", " ", None]) == [
        "dine in",
        "",
        None,
    ]
