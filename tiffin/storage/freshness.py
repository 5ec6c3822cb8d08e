"""Track row counts of append-only tables and how far derived tables lag behind the raw messages.

The raw table is append-only, so its row count serves as a high-water mark for derived tables. The count
is taken before a load and recorded after it, so a failure can overstate a table's lag but never understate it.
"""

from tiffin.storage.files import Location
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import ORDERS_RAW, Table


def row_count(lake: Lakehouse, table: Table) -> int:
    """Return the row count of an append-only table, scanning it only if there is no valid cached count."""
    cached_count = cached_row_count(lake, table)
    return lake.read(table).count() if cached_count is None else cached_count


def cached_row_count(lake: Lakehouse, table: Table) -> int | None:
    """Return the row count cached by the last load, None if files were added since, or 0 before the first load."""
    if not lake.has(table):
        return 0
    cached_counts = (
        tuple(map(int, name.split("_")))
        for name in _row_count_location(lake, table).children()
    )
    num_rows, num_files = max(cached_counts, default=(0, 0))
    return num_rows if num_files == _file_count(lake, table) else None


def tally(lake: Lakehouse, table: Table, rows: int) -> None:
    """Cache the current row count of an append-only table."""
    (
        _row_count_location(lake, table) / f"{rows}_{_file_count(lake, table)}"
    ).make_folder()


def processed_message_count(lake: Lakehouse, table: Table) -> int:
    """Return the number of raw messages known to have been processed into the table."""
    if table == ORDERS_RAW:
        return row_count(lake, table)
    return max(map(int, _processed_count_location(lake, table).children()), default=0)


def pending_messages(lake: Lakehouse, *tables: Table) -> int:
    """Return the number of raw messages still pending for at least one of the tables."""
    return processed_message_count(lake, ORDERS_RAW) - min(
        processed_message_count(lake, table) for table in tables
    )


def record_processed_messages(lake: Lakehouse, table: Table, messages: int) -> None:
    """Record the total number of raw messages processed into the table."""
    if messages:
        (_processed_count_location(lake, table) / str(messages)).make_folder()


def _processed_count_location(lake: Lakehouse, table: Table) -> Location:
    return lake.progress("messages_reflected", table.name)


def _row_count_location(lake: Lakehouse, table: Table) -> Location:
    return lake.progress("rows_and_files", table.name)


def _file_count(lake: Lakehouse, table: Table) -> int:
    return len(lake.spark.table(lake.name(table)).inputFiles())
