"""Test data builders and helpers. All orders, people and reviews are synthetic."""

import itertools
import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin import schemas
from tiffin.sources.dataset import Dataset
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import LAYERS

INPUT_SCHEMAS = {
    "order_messages": schemas.ENVELOPE_SCHEMA,
    "dim_customers": schemas.CUSTOMERS_SCHEMA,
    "dim_restaurants": schemas.RESTAURANTS_SCHEMA,
    "dim_menu_items": schemas.MENU_ITEMS_SCHEMA,
    "dim_customers_history": schemas.CUSTOMERS_HISTORY,
    "dim_restaurants_history": schemas.RESTAURANTS_HISTORY,
    "dim_menu_items_history": schemas.MENU_ITEMS_HISTORY,
    "reviews": schemas.REVIEWS_SCHEMA,
    "review_labels": schemas.REVIEW_LABELS_SCHEMA,
    "lexicon": schemas.LEXICON_SCHEMA,
}

# Sentinel value that omits a field from the JSON payload.
ABSENT = object()

_offsets = itertools.count()


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_item(item_id: object = "I1", **overrides: object) -> dict:
    defaults = {
        "name": "Soup",
        "category": "Starter",
        "quantity": 2,
        "unit_price": 2.5,
        "subtotal": 5.0,
    }
    return _drop_absent_fields({"item_id": item_id, **defaults, **overrides})


def make_order(
    order_id: object = "O1",
    timestamp: object = "2024-02-05T12:00:00Z",
    **overrides: object,
) -> dict:
    defaults = {
        "restaurant_id": "R1",
        "customer_id": "C1",
        "order_type": "delivery",
        "items": [make_item()],
        "total_amount": 5.0,
        "payment_method": "card",
        "order_status": "completed",
        "created_at": timestamp,
    }
    return _drop_absent_fields(
        {"order_id": order_id, "timestamp": timestamp, **defaults, **overrides}
    )


def make_message(
    body: dict | bytes | None, received_at: str = "2024-02-05 12:00", **envelope: object
) -> dict:
    """Build a Kafka record for the orders topic. The offset auto-increments unless specified."""
    return {
        "key": None,
        "value": (
            json.dumps(body, ensure_ascii=False).encode()
            if isinstance(body, dict)
            else body
        ),
        "topic": "orders",
        "partition": 0,
        "offset": next(_offsets),
        "timestamp": at(received_at),
        "timestamptype": 1,
        **envelope,
    }


def make_review(review_id: str | None, text: str | None, **overrides: object) -> dict:
    defaults = {
        "order_id": "O1",
        "customer_id": "C1",
        "restaurant_id": "R1",
        "rating": 3,
    }
    return {
        "review_id": review_id,
        "review_text": text,
        "review_timestamp": at("2024-02-06"),
        **defaults,
        **overrides,
    }


def lexicon(**weights: int) -> list[dict]:
    return [{"term": term, "weight": weight} for term, weight in weights.items()]


def to_records(rows: DataFrame) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, preserving row order."""
    return rows.toArrow().to_pylist()


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = rows.select(*(columns or rows.columns))
    return [
        tuple(record.values())
        for record in to_records(selected_df.orderBy(*selected_df.columns))
    ]


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def reset_catalog(lake: Lakehouse) -> Lakehouse:
    """Simulate a new session with an empty catalog by dropping tables and views while keeping the data files."""
    for layer in LAYERS:
        for table in lake.spark.catalog.listTables(lake.database(layer)):
            if not table.isTemporary:
                object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
                lake.spark.sql(
                    f"DROP {object_type} {lake.database(layer)}.{table.name}"
                )
    return Lakehouse(lake.spark, lake.config)


def simulate_crash_before_commit(lake: Lakehouse) -> Lakehouse:
    """Simulate a crash after each stream writes its last micro-batch but before the checkpoint commit."""
    for commits_dir in local_path(lake.progress_root.uri).glob("*/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()
    return reset_catalog(lake)


class Inbox:
    """A landing directory of initially empty input tables. Rows are appended one Parquet file at a time."""

    def __init__(self, spark: SparkSession, path: Path):
        self.folder = str(path)
        self.data = Dataset(spark, self.folder)
        self._numbers = itertools.count()
        self.deliver(**{name: [] for name in INPUT_SCHEMAS})

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def deliver(self, **tables: list[dict]) -> "Inbox":
        for name, rows in tables.items():
            table_dir = Path(self.path(name))
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                table_dir / f"part-{next(self._numbers):04d}.parquet",
            )
        return self

    def send(self, *bodies: dict | bytes | None) -> "Inbox":
        """Append one record to ``order_messages`` per message body."""
        return self.deliver(order_messages=[make_message(body) for body in bodies])


def _drop_absent_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}
