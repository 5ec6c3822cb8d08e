"""Helpers for running streaming queries to completion, with checkpoints stored in the lakehouse."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiffin.session import stream_settings
from tiffin.sources.feeds import Feed
from tiffin.storage.files import Location
from tiffin.storage.freshness import record_processed_messages, cached_row_count, tally
from tiffin.storage.keyed import KeyedTable
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import Table


def append(lake: Lakehouse, feed: Feed, table: Table) -> DataFrame:
    """Append the feed's new rows to the table exactly once and return the table.

    The sink commits each batch's files atomically, so readers never see a partial batch and an
    interrupted run can be resumed by rerunning it. Rows are counted during the write.
    """
    path = lake.claim(table, "rows").uri
    previous_count = cached_row_count(lake, table)
    observed_feed = feed.with_rows(
        feed.rows.observe("appended", count(lit(1)).alias("rows"))
    )
    writer = (
        _create_stream_writer(lake, observed_feed, table)
        .format(lake.config.table_format)
        .option("path", path)
    )
    with stream_settings(lake.spark):
        _await_and_stop(query := writer.toTable(lake.name(table)))
    table_df = lake.read(table)
    appended_count = _count_appended_rows(lake, query)
    tally(
        lake,
        table,
        (
            table_df.count()
            if None in (previous_count, appended_count)
            else previous_count + appended_count
        ),
    )
    record_processed_messages(lake, table, feed.messages)
    return table_df


def stage_feed(lake: Lakehouse, feed: Feed, rows_per_file: int) -> Location:
    """Stage the feed's new rows exactly once, at most ``rows_per_file`` per file, and return the directory."""
    staging_dir = lake.progress(feed.source, "spool")
    writer = feed.rows.writeStream.option(
        "checkpointLocation", (staging_dir / "progress").uri
    ).trigger(availableNow=True)
    with stream_settings(lake.spark):
        _await_and_stop(
            writer.start(
                (staging_dir / "rows").uri,
                format="parquet",
                maxRecordsPerFile=rows_per_file,
            )
        )
    return staging_dir / "rows"


def for_each_batch(
    lake: Lakehouse,
    feed: Feed,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` on each batch's new or updated rows, using ``table``'s checkpoint.

    After a failure the last batch is retried with the same ID, which ``process_batch`` must tolerate.
    """
    writer = (
        _create_stream_writer(lake, feed, table)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    with stream_settings(lake.spark):
        _await_and_stop(writer.start())
    record_processed_messages(lake, table, feed.messages)


def merge_each_batch(
    feed: Feed, table: KeyedTable, transform_batch: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge ``transform_batch(batch_df)`` into the table for each micro-batch and return the table."""
    for_each_batch(
        table.lake,
        feed,
        table.rule.table,
        lambda batch_df, batch_id: table.merge(transform_batch(batch_df), batch_id),
    )
    return table.read()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse across several writes and unpersist it on exit. Lineage is preserved."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_stream_writer(
    lake: Lakehouse, feed: Feed, table: Table
) -> DataStreamWriter:
    checkpoint_dir = lake.progress(feed.source, table.name)
    # A new checkpoint restarts batch IDs at 0, so the table would treat its batches as already processed.
    if not checkpoint_dir.exists() and lake.folder(table).exists():
        raise ValueError(
            f"{lake.name(table)} holds rows that did not come from the progress in {checkpoint_dir.uri}."
        )
    checkpoint_dir.make_folder()
    return feed.rows.writeStream.option(
        "checkpointLocation", checkpoint_dir.uri
    ).trigger(availableNow=True)


def _count_appended_rows(lake: Lakehouse, query: StreamingQuery) -> int | None:
    """Return the row count across all batches, or ``None`` if the query's progress history may be truncated."""
    progress_updates = query.recentProgress
    if (
        len(progress_updates)
        >= int(lake.spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")) - 1
    ):
        return None
    return sum(
        progress.observedMetrics["appended"]["rows"]
        for progress in progress_updates
        if "appended" in progress.observedMetrics
    )


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
