"""Inspection of a lakehouse's catalog metadata and table contents."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tiffin.functions.times import utc_date
from tiffin.operators import gold
from tiffin.operators.keys import union_by_name
from tiffin.operators.quality import reconcile
from tiffin.storage import tables
from tiffin.storage.freshness import pending_messages
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import LAYERS, Table

_COMMON_COLUMN_NAMES = {
    **dict.fromkeys(("restaurant_id", "order_hour", "customer_id"), "group_id"),
    **dict.fromkeys(("restaurant_name", "customer_name"), "name"),
    **dict.fromkeys(("restaurant_city", "customer_city"), "city"),
    **dict.fromkeys(("total_revenue", "total_spend"), "total_value"),
}
_MONETARY_COLUMNS = ("subtotal", "total_revenue", "total_spend")


def list_tables(lake: Lakehouse, layers: Iterable[str] = LAYERS) -> list[Table]:
    """List the tables registered in the catalog for the given layers."""
    return [
        Table(layer, entry.tableName)
        for layer in layers
        for entry in lake.spark.sql(f"SHOW TABLES IN {lake.database(layer)}").collect()
        if not entry.isTemporary
    ]


def describe_tables(lake: Lakehouse, layers: Iterable[str] = LAYERS) -> DataFrame:
    """Return the catalog schema of every table in the given layers, with one row per column."""
    columns = [
        (
            table.layer,
            table.name.lower(),
            position,
            field.name.lower(),
            field.dataType.simpleString(),
        )
        for table in list_tables(lake, layers)
        for position, field in enumerate(
            lake.spark.table(lake.name(table)).schema, start=1
        )
    ]
    schema = "layer STRING, table_name STRING, position INT, column_name STRING, data_type STRING"
    return lake.spark.createDataFrame(columns, schema)


def row_counts(lake: Lakehouse, layers: Iterable[str] = LAYERS) -> DataFrame:
    """Return the row count of every table in the given layers."""
    empty_counts = lake.spark.sql(
        "SELECT '' AS layer, '' AS table_name, 0L AS row_count"
    ).limit(0)
    counts = (
        lake.read(table).select(
            lit(table.layer).alias("layer"),
            _table_name_column(table),
            F.count("*").alias("row_count"),
        )
        for table in list_tables(lake, layers)
    )
    return union_by_name([empty_counts, *counts])


def summarise_load(lake: Lakehouse) -> DataFrame:
    """Return the raw table's row count, and the row count, order count and revenue of the silver and enriched tables."""
    raw_summary = lake.read(tables.ORDERS_RAW).select(
        _table_name_column(tables.ORDERS_RAW), F.count("*").alias("row_count")
    )
    line_summaries = (
        lake.read(table).select(
            _table_name_column(table), *_line_aggregates("row_count")
        )
        for table in (tables.ORDERS_SILVER, tables.ORDERS_ENRICHED)
    )
    return union_by_name([raw_summary, *line_summaries])


def summarise_tables(lake: Lakehouse, selected_tables: Iterable[Table]) -> DataFrame:
    """Return ``row_count`` and ``total_value`` per table; ``total_value`` is null if there is no monetary column."""

    def summarise_table(table: Table) -> DataFrame:
        rows = lake.read(table)
        monetary_col = next(
            (col(name) for name in _MONETARY_COLUMNS if name in rows.columns),
            lit(None).cast("double"),
        )
        return rows.select(
            _table_name_column(table),
            F.count("*").alias("row_count"),
            F.sum(monetary_col).alias("total_value"),
        )

    return union_by_name(map(summarise_table, selected_tables))


def daily_totals(lake: Lakehouse) -> DataFrame:
    """Return the silver table's line count, order count and revenue per UTC order date."""
    order_date = utc_date("order_timestamp").alias("order_date")
    return (
        lake.read(tables.ORDERS_SILVER)
        .groupBy(order_date)
        .agg(*_line_aggregates("line_count"))
    )


def gold_overview(lake: Lakehouse) -> DataFrame:
    """Union the three stored gold tables using common column names."""
    return union_by_name(
        _with_common_names(lake.read(table).select(_table_name_column(table), "*"))
        for table in tables.GOLD_TABLES
    )


def stored_reports(lake: Lakehouse) -> DataFrame:
    """Build the revenue ranking, orders by hour and top customers reports from the stored gold tables.

    No messages are parsed and no tables are modified. The ``pending_messages`` column counts the raw
    messages not yet reflected in the reports.
    """
    revenue, hourly_orders, customers = map(lake.read, tables.GOLD_TABLES)
    reports = {
        "revenue_ranked": gold.rank_by_revenue(revenue).withColumnRenamed(
            "revenue_rank", "position"
        ),
        "orders_by_hour": hourly_orders,
        "top_customers": gold.top_customers(customers),
    }
    rows = union_by_name(
        _with_common_names(report).withColumn("report", lit(name))
        for name, report in reports.items()
    )
    pending_count = (
        lit(pending_messages(lake, *tables.GOLD_TABLES))
        .cast("bigint")
        .alias("pending_messages")
    )
    group_cols = ("group_id", "name", "city", "country")
    return rows.select(
        "report", *group_cols, "position", "total_orders", "total_value", pending_count
    )


def preview_lines(lake: Lakehouse, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary order lines from the silver table."""
    return lake.read(tables.ORDERS_SILVER).limit(count)


def reconcile_layers(lake: Lakehouse) -> DataFrame:
    """Reconcile the stored tables from the raw layer through to gold."""
    return reconcile(
        messages=lake.read(tables.ORDERS_RAW),
        rejected=lake.read(tables.ORDERS_QUARANTINE),
        lines=lake.read(tables.ORDERS_SILVER),
        enriched=lake.read(tables.ORDERS_ENRICHED),
        restaurants=lake.read(tables.REVENUE_BY_RESTAURANT),
        customers=lake.read(tables.CUSTOMER_ORDER_PATTERNS),
        hours=lake.read(tables.ORDERS_BY_HOUR),
    )


def _with_common_names(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(_COMMON_COLUMN_NAMES).withColumn(
        "group_id", col("group_id").cast("string")
    )


def _table_name_column(table: Table) -> Column:
    return lit(table.name).alias("table_name")


def _line_aggregates(count_alias: str) -> list[Column]:
    return [
        F.count("*").alias(count_alias),
        count_distinct("order_id").alias("distinct_orders"),
        F.sum("subtotal").alias("total_subtotal"),
    ]
