"""Tests for models trained on orders, evaluated on a temporal holdout or by cluster quality."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import at, make_order, to_records, to_sorted_tuples
from tests.compare import SQL, run_sql
from tiffin.learning import forecast, recommendations, returns, segments
from tiffin.operators.ordered import HOT_KEY_SETTING
from tiffin.queries import customers
from tiffin.sources.dataset import Dataset


def load_current_orders(folder: str, *required_columns: str) -> pd.DataFrame:
    return (
        run_sql(folder, SQL["order_current_state"])
        .to_pandas()
        .dropna(subset=list(required_columns))
    )


def test_segmentation_produces_five_compact_clusters(spark, lake, medium):
    segments_pdf = (
        segments.segment_customers(lake, Dataset(spark, medium).orders())
        .toPandas()
        .set_index("customer_id")
    )
    feature_aggs = {
        "total_orders": ("amount", "size"),
        "avg_amount": ("amount", "mean"),
        "avg_lines": ("line_count", "mean"),
    }
    expected_pdf = (
        load_current_orders(medium, "customer_id")
        .groupby("customer_id")
        .agg(**feature_aggs)
    )
    pd.testing.assert_frame_equal(
        segments_pdf.drop(columns="segment").sort_index(), expected_pdf
    )

    log_features = np.log1p(segments_pdf.drop(columns="segment").clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(segments_pdf["segment"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(squared_distances.argmin(axis=1) == segments_pdf["segment"]) >= 0.97
    assert (
        squared_distances[np.arange(len(segments_pdf)), segments_pdf["segment"]].sum()
        <= 0.38 * (scaled_features**2).to_numpy().sum()
    )
    assert dict(
        to_sorted_tuples(lake.read(segments.SEGMENT_PROFILES), "segment", "customers")
    ) == Counter(segments_pdf["segment"])


def test_customers_with_identical_features_share_segment(spark, inbox):
    inbox.send(
        make_order("O1", customer_id="C1", items=None),
        make_order("O2", customer_id="C2", items=[]),
    )
    assert to_sorted_tuples(customers.customer_segments(spark, inbox.folder)) == [
        ("C1", 1, 0, 0, 0),
        ("C2", 1, 0, 0, 0),
    ]


def validate_and_count_hits(
    recommendation_rows: list[tuple], folder: str, as_of
) -> tuple[int, int, int]:
    """Validate the recommendation lists and count test customers, model hits and popularity baseline hits."""
    orders_pdf = load_current_orders(
        folder, "customer_id", "restaurant_id", "order_timestamp"
    )
    is_train = orders_pdf["order_timestamp"] < as_of
    train_restaurants, test_restaurants = (
        orders_pdf[mask].groupby("customer_id")["restaurant_id"].agg(set)
        for mask in (is_train, ~is_train)
    )
    customer_counts = Counter(
        restaurant for restaurants in train_restaurants for restaurant in restaurants
    )
    popularity_ranking = sorted(
        customer_counts,
        key=lambda restaurant: (-customer_counts[restaurant], restaurant),
    )

    recs_by_customer = defaultdict(list)
    for customer, *entry in recommendation_rows:
        recs_by_customer[customer].append(entry)
    assert set(recs_by_customer) <= set(train_restaurants.index)

    outcomes = []
    for customer, seen_restaurants in train_restaurants.items():
        candidates = [
            restaurant
            for restaurant in popularity_ranking
            if restaurant not in seen_restaurants
        ]
        ranks, recommended, scores = (
            zip(*recs_by_customer[customer])
            if recs_by_customer[customer]
            else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(5, len(candidates)) + 1))
        assert len(set(recommended) & set(candidates)) == len(recommended)
        assert list(scores) == sorted(scores, reverse=True)
        if relevant := test_restaurants.get(customer, set()).intersection(candidates):
            outcomes.append(
                (
                    1,
                    bool(relevant & set(recommended)),
                    bool(relevant & set(candidates[:5])),
                )
            )
    return tuple(map(sum, zip(*outcomes)))


@pytest.mark.parametrize("folder", ["medium", "large"], indirect=True)
def test_recommendations_outperform_popularity_baseline(spark, lake, folder):
    recommendations_df = recommendations.recommend_restaurants(
        lake, Dataset(spark, folder).orders(), at("2024-03-25")
    )
    test_customers, hits, baseline_hits = validate_and_count_hits(
        to_sorted_tuples(recommendations_df), folder, at("2024-03-25")
    )
    assert hits >= 1.2 * baseline_hits
    reported_metrics = to_sorted_tuples(
        lake.read(recommendations.RECOMMENDATION_QUALITY),
        "test_customers",
        "hits",
        "popular_hits",
    )
    assert reported_metrics == [(test_customers, hits, baseline_hits)]


def test_recommendations_are_independent_of_future_orders_and_hot_key_threshold(
    spark, lake, awkward, configure
):
    orders_df = Dataset(spark, awkward).orders()
    as_of = at("2024-03-11")
    recommendation_rows = to_sorted_tuples(
        recommendations.recommend_restaurants(lake, orders_df, as_of)
    )
    validate_and_count_hits(recommendation_rows, awkward, as_of)
    configure({HOT_KEY_SETTING: "3"})
    past_orders_df = orders_df.where(col("order_timestamp") < as_of)
    assert (
        to_sorted_tuples(
            recommendations.recommend_restaurants(lake, past_orders_df, as_of)
        )
        == recommendation_rows
    )


def test_candidate_generation_avoids_skew_when_customers_share_ranking(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "20",
        }
    )
    joined_dfs = []
    original_lookup = recommendations.lookup

    def lookup_spy(*args, **kwargs):
        joined_dfs.append(original_lookup(*args, **kwargs))
        return joined_dfs[-1]

    def count_rows_per_partition(df):
        return Counter(
            partition_id
            for (partition_id,) in df.select(spark_partition_id()).collect()
        ).values()

    monkeypatch.setattr(recommendations, "lookup", lookup_spy)
    monkeypatch.setattr(recommendations, "_ENTRIES_PER_TASK", 200, raising=False)
    customers_df = spark.range(1000).selectExpr(
        "string(id) AS customer_id", "'R1' AS circle", "2L AS tried"
    )
    ranking_exprs = (
        "id AS rank",
        "concat('R', id) AS restaurant_id",
        "1 / id AS score",
        "50 - id AS patrons",
    )
    rankings_df = spark.range(1, 50).selectExpr(
        "explode(array('R1', NULL)) AS circle", *ranking_exprs
    )

    candidates_df = recommendations._generate_candidates(customers_df, rankings_df, 5)
    assert to_sorted_tuples(candidates_df.groupBy("restaurant_id").count()) == [
        (f"R{rank}", 1000) for rank in range(1, 8)
    ]
    assert max(count_rows_per_partition(joined_dfs[-1])) < 0.15 * 14_000
    assert max(count_rows_per_partition(candidates_df)) <= 200


def test_forecast_outperforms_seasonal_naive_baseline(spark, lake, medium):
    dataset = Dataset(spark, medium)
    forecast_pdf = pd.DataFrame(
        to_records(
            forecast.forecast_demand(
                lake, dataset.orders(), dataset.restaurants(), at("2024-04-01")
            )
        )
    )
    errors = [
        forecast_pdf[column] - forecast_pdf["actual_orders"]
        for column in ("forecast_orders", "last_week_orders")
    ]
    rmse_values = [np.sqrt(np.mean(error**2)) for error in errors]
    assert rmse_values[0] <= 0.9 * rmse_values[1]
    assert to_sorted_tuples(lake.read(forecast.FORECAST_QUALITY)) == [
        pytest.approx(rmse_values)
    ]


def test_forecast_covers_every_hour_and_ignores_future_orders(spark, lake, awkward):
    dataset = Dataset(spark, awkward)
    start = at("2024-03-11")
    week = pd.Timedelta(weeks=1)
    city_by_restaurant = (
        dataset.restaurants()
        .toPandas()
        .dropna(subset="city")
        .groupby("restaurant_id")["city"]
        .min()
    )
    orders_pdf = load_current_orders(awkward, "order_timestamp").join(
        city_by_restaurant, on="restaurant_id", how="inner"
    )
    order_counts = Counter(
        zip(orders_pdf["city"], orders_pdf["order_timestamp"].dt.floor("h"))
    )
    known_cities = sorted(
        {city for city, hour in order_counts if start - 11 * week <= hour < start}
    )

    forecast_df = forecast.forecast_demand(
        lake, dataset.orders(), dataset.restaurants(), start
    )
    assert to_sorted_tuples(forecast_df.drop("forecast_orders")) == [
        (city, hour, order_counts[city, hour], order_counts[city, hour - week])
        for city in known_cities
        for hour in pd.date_range(start, periods=168, freq="h")
    ]
    predictions = to_sorted_tuples(forecast_df.drop("actual_orders"))
    past_orders_df = dataset.orders().where(col("order_timestamp") < start)
    assert (
        to_sorted_tuples(
            forecast.forecast_demand(
                lake, past_orders_df, dataset.restaurants(), start
            ).drop("actual_orders")
        )
        == predictions
    )
    assert all(0 <= row[-1] < np.inf for row in predictions)


def test_return_model_meets_auc_threshold(spark, lake, medium):
    scores_pdf = returns.score_returns(
        lake, Dataset(spark, medium).orders(), at("2024-03-11")
    ).toPandas()
    positive_scores, negative_scores = (
        scores_pdf["return_probability"][scores_pdf["returned"] == label].to_numpy()
        for label in (True, False)
    )
    auc = np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert auc >= 0.72
    assert to_sorted_tuples(lake.read(returns.RETURN_MODEL_QUALITY)) == [
        (len(scores_pdf), len(positive_scores), pytest.approx(auc))
    ]
    assert (lake.root / "models" / "customer_return").children()


def test_return_scores_ignore_future_orders(spark, lake, awkward):
    orders_df = Dataset(spark, awkward).orders()
    as_of = at("2024-03-11")
    timestamps_by_customer = load_current_orders(
        awkward, "customer_id", "order_timestamp"
    ).groupby("customer_id")["order_timestamp"]
    scores_df = returns.score_returns(lake, orders_df, as_of, days=7)
    assert to_sorted_tuples(scores_df.drop("return_probability")) == [
        (
            customer,
            sum(timestamps < as_of),
            any(timestamps.between(as_of, at("2024-03-18"), inclusive="left")),
        )
        for customer, timestamps in timestamps_by_customer
        if any(timestamps < as_of)
    ]
    predictions = to_sorted_tuples(scores_df.drop("returned"))
    past_only_scores_df = returns.score_returns(
        lake, orders_df.where(col("order_timestamp") < as_of), as_of, days=7
    )
    assert to_sorted_tuples(past_only_scores_df.drop("returned")) == predictions
    assert all(0 <= probability <= 1 for _, _, probability in predictions)
