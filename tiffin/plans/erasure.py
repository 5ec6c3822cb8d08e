"""Customer data erasure by migrating to a successor lakehouse that never stores the erased customers' rows.

Those rows are spread across nearly all raw table files, as well as old table versions, spools and streaming
state. A successor starts without any of these, so only the predecessor's root directory must be deleted, plus
its progress directory if stored separately. The predecessor is not modified and stays readable throughout.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tiffin.operators.erasure import hash_customer_ids, compute_offset_ranges
from tiffin.operators.sentiment import Labeller
from tiffin.plans import jobs, stages
from tiffin.sources.dataset import Dataset
from tiffin.sources.feeds import Feed
from tiffin.sources.succession import (
    exclude_erased_customers,
    inherited_messages,
    is_successor,
)
from tiffin.storage import tables
from tiffin.storage.keyed import KeyedTable
from tiffin.storage.lakehouse import Lakehouse
from tiffin.streaming.totals import STREAMING_GOLD_RULES


def erase_customers(
    lake: Lakehouse,
    successor: Lakehouse,
    customers: DataFrame,
    open_topic: Callable[[Lakehouse], Feed],
    labeller: Labeller,
    time_zone: str = "UTC",
) -> None:
    """Migrate the layers of ``lake`` to ``successor``, excluding records with a ``customer_id`` in ``customers``.

    Ids are matched exactly; unparseable messages and null ids are retained. Input tables stored in ``lake`` are
    copied, while external inputs must be registered in the successor. The gold and review tables are rebuilt here,
    and all other tables on the next run of their jobs. After a failure, retry with the same arguments.

    This function deletes nothing. Erasure is complete only once the owner of ``lake`` has deleted its directories.
    """
    validate_successor(lake, successor)
    _record_erasure_scope(lake, successor.set_up(), customers)
    for table in (*tables.INPUT_TABLES, *tables.MERGED_HISTORY_TABLES):
        if lake.folder(table).exists():
            successor.replace(
                table, exclude_erased_customers(successor, lake.read(table))
            )
    stages.ingest(
        successor, open_topic(successor), inherited=inherited_messages(successor, lake)
    )

    dataset = Dataset(successor.spark, successor)
    if any(KeyedTable.exists(lake, rule) for rule in STREAMING_GOLD_RULES):
        jobs.update_gold(
            successor, dataset.message_feed(), dataset.dimensions(), time_zone
        )
    else:
        jobs.refresh_layers(successor, dataset.dimensions(), time_zone)
    if lake.has(tables.REVIEWS_WITH_SENTIMENT):
        jobs.run_reviews(successor, dataset.reviews(), labeller)


def validate_successor(lake: Lakehouse, successor: Lakehouse) -> None:
    """Raise ``ValueError`` if the successor shares a directory or database with ``lake``, or another job populated it."""

    def get_root_uris(lakehouse: Lakehouse) -> list[str]:
        return [
            f"{folder.absolute().uri}/"
            for folder in (lakehouse.root, lakehouse.progress_root)
        ]

    paths_overlap = any(
        new.startswith(old) or old.startswith(new)
        for old in get_root_uris(lake)
        for new in get_root_uris(successor)
    )
    if paths_overlap or set(map(lake.database, tables.LAYERS)) & set(
        map(successor.database, tables.LAYERS)
    ):
        raise ValueError("A successor needs folders and databases of its own.")
    if successor.stored_tables() and not is_successor(successor):
        raise ValueError(
            f"{successor.root.uri} holds tables already; a successor must begin empty."
        )


def _record_erasure_scope(
    lake: Lakehouse, successor: Lakehouse, customers: DataFrame
) -> None:
    """Persist the erased customer id hashes and inherited offset ranges on the first attempt; retries reuse them."""
    customer_hashes = hash_customer_ids(customers)
    offset_ranges = compute_offset_ranges(lake.read(tables.ORDERS_RAW))
    for table, rows in (
        (tables.ERASED_CUSTOMERS, customer_hashes),
        (tables.INHERITED_OFFSETS, offset_ranges),
    ):
        if not successor.has(table):
            successor.replace(
                table,
                rows.union(lake.read(table)).distinct() if is_successor(lake) else rows,
            )
    if not customer_hashes.subtract(successor.read(tables.ERASED_CUSTOMERS)).isEmpty():
        raise ValueError(
            f"{successor.root.uri} was begun for other customers; further ones need a new successor."
        )
