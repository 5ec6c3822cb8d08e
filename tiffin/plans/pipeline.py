"""A persistent lakehouse with its topic and inputs, and the jobs a scheduler can run on it."""

from collections.abc import Callable
from datetime import UTC, datetime, time
from typing import NamedTuple

from pyspark.sql import SparkSession

from tiffin.config import PipelineConfig
from tiffin.learning import (
    classifier,
    forecast,
    language_model,
    recommendations,
    returns,
    segments,
    topics,
)
from tiffin.operators.sentiment import Labeller
from tiffin.plans import jobs, stages
from tiffin.sources.dataset import Dataset
from tiffin.sources.feeds import Feed
from tiffin.storage import tables
from tiffin.storage.files import Location
from tiffin.storage.keyed import KeyedTable
from tiffin.storage.lakehouse import Lakehouse
from tiffin.streaming import alerts, best_sellers, current, lines, sessions, totals

MERGE_RULES = (
    current.CURRENT_ORDERS,
    current.CURRENT_REVIEWS,
    *totals.STREAMING_GOLD_RULES,
    totals.HOURLY_SALES,
    alerts.ORDER_SURGES,
    alerts.STALLED_ORDERS,
    sessions.CUSTOMER_SESSIONS,
    sessions.SESSION_VISITS,
    language_model.MODEL_ANSWERS,
)


class Pipeline(Dataset):
    """A dataset backed by the configured lakehouse that also provides the other job inputs.

    ``as_of`` is the exclusive cutoff for orders used in model training and the effective time of snapshots
    merged into the dimension histories. It defaults to the start of the current UTC day.
    """

    def __init__(
        self, spark: SparkSession, config: PipelineConfig, as_of: datetime | None = None
    ):
        self.config = config
        self.lake = Lakehouse(spark, config.lakehouse)
        self._as_of = as_of or datetime.combine(datetime.now(UTC), time(), UTC)
        super().__init__(spark, self.lake)

    def set_up(self) -> "Pipeline":
        """Create the layers and register the inputs and all stored tables in the catalog."""
        self.lake.set_up()
        for table in tables.INPUT_TABLES:
            if table.name in self.config.inputs:
                self.lake.register(table, self.config.inputs[table.name])
        for table in self.lake.stored_tables():
            self.lake.attach(table)
        for keyed_table in self._merged_tables():
            keyed_table.attach()
        return self

    def run(self, job_name: str) -> None:
        """Run the named job from ``JOBS`` until it has processed all new input."""
        job = JOBS[job_name]
        job.function(self.lake, *(provider(self) for provider in job.inputs))

    def superseded_folders(self) -> list[Location]:
        """List folders of superseded table versions. The library never deletes them; a retention job may."""
        replaced_folders = [
            folder
            for table in self.lake.stored_tables()
            for folder in self.lake.superseded(table)
        ]
        return replaced_folders + [
            folder
            for keyed_table in self._merged_tables()
            for folder in keyed_table.superseded()
        ]

    def topic(self) -> Feed:
        return self.config.topic.open(self.lake)

    def labeller(self) -> Labeller:
        """Return the configured model's review labeller, falling back to the lexicon if no model is set."""
        model = self.config.review_model
        return model.labeller(self.lake) if model else super().labeller()

    def as_of(self) -> datetime:
        return self._as_of

    def time_zone(self) -> str:
        return self.config.time_zone

    def _merged_tables(self) -> list[KeyedTable]:
        return [
            KeyedTable(self.lake, rule)
            for rule in MERGE_RULES
            if KeyedTable.exists(self.lake, rule)
        ]


class Job(NamedTuple):
    """A job function that takes the lakehouse first, and the providers of its remaining arguments."""

    function: Callable[..., object]
    inputs: list[Callable[[Pipeline], object]]


JOBS = {
    # End-to-end jobs.
    "layers": Job(
        jobs.run_layers,
        [
            Pipeline.topic,
            Pipeline.dimensions,
            Pipeline.reviews,
            Pipeline.labeller,
            Pipeline.time_zone,
        ],
    ),
    "topic-to-enriched": Job(
        jobs.topic_to_enriched, [Pipeline.topic, Pipeline.dimensions]
    ),
    "topic-to-gold": Job(
        jobs.topic_to_gold, [Pipeline.topic, Pipeline.dimensions, Pipeline.time_zone]
    ),
    # Individual stages.
    "ingest": Job(stages.ingest, [Pipeline.topic]),
    "clean": Job(stages.clean, [Pipeline.message_feed]),
    "clean-by-date": Job(stages.clean_by_date, [Pipeline.message_feed]),
    "quarantine": Job(stages.quarantine, [Pipeline.message_feed]),
    "enrich": Job(stages.refresh_enriched, [Pipeline.dimensions]),
    "merge-histories": Job(
        stages.merge_histories,
        [Pipeline.histories, Pipeline.dimensions, Pipeline.as_of],
    ),
    "enrich-as-of": Job(stages.refresh_enriched_as_of, [Pipeline.histories]),
    "gold": Job(stages.refresh_gold, [Pipeline.time_zone]),
    "reviews": Job(jobs.run_reviews, [Pipeline.reviews, Pipeline.labeller]),
    # Tables and alerts updated incrementally from the raw layer.
    "update-gold": Job(
        jobs.update_gold,
        [Pipeline.message_feed, Pipeline.dimensions, Pipeline.time_zone],
    ),
    "deduplicate": Job(lines.append_distinct_lines, [Pipeline.message_feed]),
    "current-orders": Job(current.merge_current_orders, [Pipeline.message_feed]),
    "current-reviews": Job(
        current.merge_current_reviews, [Pipeline.review_feed, Pipeline.labeller]
    ),
    "hourly-sales": Job(totals.merge_hourly_sales, [Pipeline.message_feed]),
    "sessions": Job(sessions.merge_customer_sessions, [Pipeline.message_feed]),
    "best-sellers": Job(best_sellers.track_best_sellers, [Pipeline.message_feed]),
    "surge-alerts": Job(alerts.merge_order_surges, [Pipeline.message_feed]),
    "stall-alerts": Job(alerts.merge_stalled_orders, [Pipeline.message_feed]),
    "review-alerts": Job(
        alerts.append_negative_review_alerts,
        [Pipeline.message_feed, Pipeline.review_feed, Pipeline.labeller],
    ),
    # ML output tables, stored with their models and evaluation metrics.
    "classify-reviews": Job(
        classifier.classify_reviews, [Pipeline.current_reviews, Pipeline.review_labels]
    ),
    "review-topics": Job(
        topics.summarise_topics, [Pipeline.current_reviews, Pipeline.lexicon]
    ),
    "segments": Job(segments.segment_customers, [Pipeline.orders]),
    "recommendations": Job(
        recommendations.recommend_restaurants, [Pipeline.orders, Pipeline.as_of]
    ),
    "return-scores": Job(returns.score_returns, [Pipeline.orders, Pipeline.as_of]),
    "forecast": Job(
        forecast.forecast_demand,
        [Pipeline.orders, Pipeline.restaurants, Pipeline.as_of],
    ),
}
