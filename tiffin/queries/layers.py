"""Queries that load and read the raw, silver and gold layers."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import gold, history, messages
from tiffin.operators.enrichment import DIMENSION_KEYS, enrich, deduplicate_dimensions
from tiffin.operators.erasure import find_inactive_customers
from tiffin.plans import inspection, jobs, stages
from tiffin.plans.erasure import erase_customers
from tiffin.sources.dataset import Dataset, Source, input_path
from tiffin.sources.topic import FileTopic
from tiffin.storage import tables
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.scratch import materialize


def bronze_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest all available order messages into the raw table, unchanged and exactly once."""
    with Lakehouse.temporary(spark) as lake:
        if isinstance(source, Lakehouse):
            stages.ingest(lake, Dataset(spark, source).message_feed())
        else:
            stages.ingest(
                lake, FileTopic(input_path(source, tables.ORDERS_RAW)).open(lake)
            )
        return lake.read(tables.ORDERS_RAW)


def parsed_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each message into typed, nested order fields, keeping its offset and broker timestamp."""
    return messages.parsed_messages(Dataset(spark, source).messages())


def silver_flatten(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the raw messages into the silver table, one row per order line."""
    with Lakehouse.temporary(spark) as lake:
        stages.clean(lake, Dataset(spark, source).message_feed())
        return lake.read(tables.ORDERS_SILVER)


def silver_preview(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary silver order lines as a preview."""
    return Dataset(spark, source).lines().limit(count)


def orders_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Load the silver table, then build the enriched table with customer, restaurant and menu attributes."""
    dataset = Dataset(spark, source)
    with Lakehouse.temporary(spark) as lake:
        stages.clean(lake, dataset.message_feed())
        stages.refresh_enriched(lake, dataset.dimensions())
        return lake.read(tables.ORDERS_ENRICHED)


def orders_enriched_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Load the silver table, then build the point-in-time enriched table with attributes valid at order time."""
    dataset = Dataset(spark, source)
    with Lakehouse.temporary(spark) as lake:
        stages.clean(lake, dataset.message_feed())
        stages.refresh_enriched_as_of(lake, dataset.histories())
        return lake.read(tables.ORDERS_ENRICHED_AS_OF)


def dimension_history_merge(
    spark: SparkSession, source: Source, at: datetime = datetime(2024, 4, 8, tzinfo=UTC)
) -> DataFrame:
    """Merge each dimension snapshot into a copy of its SCD Type 2 history and flag the versions closed and opened."""
    dataset = Dataset(spark, source)
    with Lakehouse.temporary(spark) as lake:
        stages.merge_histories(lake, dataset.histories(), dataset.dimensions(), at)
        return history.classify_merge_actions(
            dataset.histories(), Dataset(spark, lake).histories()
        )


def enriched_without_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich order lines with deduplicated dimensions so join fan-out cannot inflate row counts or revenue."""
    dataset = Dataset(spark, source)
    return enrich(dataset.lines(), deduplicate_dimensions(dataset.dimensions()))


def revenue_by_restaurant(spark: SparkSession, source: Source) -> DataFrame:
    """Build the gold table of orders and revenue per restaurant."""
    return _build_gold_table(Dataset(spark, source), tables.REVENUE_BY_RESTAURANT)


def orders_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Build the gold table of orders per UTC hour of day, sorted by hour. No dimension joins are needed."""
    hourly_orders = gold.orders_by_hour(
        Dataset(spark, source).lines("order_id", "order_timestamp")
    )
    with Lakehouse.temporary(spark) as lake:
        return lake.replace(tables.ORDERS_BY_HOUR, hourly_orders).orderBy("order_hour")


def customer_order_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Build the gold table of orders and spend per customer, sorted by descending order count."""
    return _build_gold_table(
        Dataset(spark, source), tables.CUSTOMER_ORDER_PATTERNS
    ).orderBy("total_orders", ascending=False)


def revenue_ranked(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all restaurants by revenue."""
    return gold.rank_by_revenue(materialize(Dataset(spark, source).restaurant_totals()))


def top_customers(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return the customers with the most orders."""
    return gold.top_customers(Dataset(spark, source).customer_totals(), count)


def topic_to_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Run the topic-to-enriched job and return totals for the three tables it loads."""
    dataset = Dataset(spark, source)
    with Lakehouse.temporary(spark) as lake:
        jobs.topic_to_enriched(lake, dataset.message_feed(), dataset.dimensions())
        return inspection.summarise_load(lake)


def topic_to_gold(spark: SparkSession, source: Source) -> DataFrame:
    """Run the topic-to-gold job and return the rows of the three gold tables."""
    dataset = Dataset(spark, source)
    with Lakehouse.temporary(spark) as lake:
        jobs.topic_to_gold(lake, dataset.message_feed(), dataset.dimensions())
        return inspection.gold_overview(lake)


def layer_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Describe every column in the layers. For a folder source, create the layers and register its tables first."""
    if isinstance(source, Lakehouse):
        return inspection.describe_tables(source)
    with Lakehouse.temporary(spark) as lake:
        for table in (tables.ORDERS_RAW, tables.REVIEWS, *tables.DIMENSION_TABLES):
            lake.register(table, input_path(source, table))
        return inspection.describe_tables(lake)


def customer_erasure(
    spark: SparkSession,
    source: Source,
    active_since: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Erase customers past the retention cutoff from a copy of the layers and report row counts before and after."""
    dataset = Dataset(spark, source)
    pii_tables = {
        tables.REVIEWS: dataset.reviews(),
        tables.DIM_CUSTOMERS: dataset.customers(),
        tables.DIM_CUSTOMERS_HISTORY: dataset.histories().customers,
    }
    non_pii_tables = {
        tables.DIM_RESTAURANTS: dataset.restaurants(),
        tables.DIM_MENU_ITEMS: dataset.menu_items(),
    }
    topic = dataset.message_feed()
    labeller = dataset.labeller()

    def run_layers(lake: Lakehouse) -> None:
        lake_dataset = Dataset(spark, lake)
        jobs.run_layers(
            lake, topic, lake_dataset.dimensions(), lake_dataset.reviews(), labeller
        )

    with Lakehouse.temporary(spark) as target_lake:
        with Lakehouse.temporary(spark, keep_files=False) as lake:
            for table, df in (pii_tables | non_pii_tables).items():
                lake.replace(table, df)
            run_layers(lake)
            audited_tables = [
                table for table in lake.stored_tables() if table not in non_pii_tables
            ]
            stats_before = materialize(
                inspection.summarise_tables(lake, audited_tables).drop("total_value")
            )
            inactive_customers = find_inactive_customers(
                lake.read(tables.ORDERS_RAW), map(lake.read, pii_tables), active_since
            )
            erase_customers(
                lake, target_lake, inactive_customers, lambda _: topic, labeller
            )
        run_layers(target_lake)
        stats_after = inspection.summarise_tables(target_lake, audited_tables).toDF(
            "table_name", "rows_after", "value_after"
        )
        return stats_before.toDF("table_name", "rows_before").join(
            stats_after, "table_name"
        )


def _build_gold_table(dataset: Dataset, table: tables.Table) -> DataFrame:
    """Build one gold table from an enriched table pruned to the required order line columns."""
    with Lakehouse.temporary(dataset.spark) as lake:
        lines = dataset.lines(*DIMENSION_KEYS, "order_id", "subtotal")
        lake.replace(tables.ORDERS_ENRICHED, enrich(lines, dataset.dimensions()))
        stages.refresh_gold(lake, only=[table])
        return lake.read(table)
