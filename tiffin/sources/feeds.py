"""Streaming DataFrames paired with the source name used for checkpointing."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tiffin.storage.files import Location
from tiffin.storage.freshness import processed_message_count
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import Table

# Cap each micro-batch at this much input per core, so a failure during a backlog needs little reprocessing.
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
# By default Spark skips files more than a week older than the latest one it has seen, such as restored files.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "365000d"}


class Feed(NamedTuple):
    """A streaming DataFrame, its source name, and the number of raw messages that source is known to have processed."""

    source: str
    rows: DataFrame
    messages: int = 0

    def with_rows(self, rows: DataFrame) -> "Feed":
        """Return a copy of this feed with its DataFrame replaced by ``rows``."""
        return self._replace(rows=rows)

    def transform(self, func: Callable[..., DataFrame], *args) -> "Feed":
        """Return a copy of this feed with ``func(rows, *args)`` as its DataFrame."""
        return self.with_rows(func(self.rows, *args))


def table_feed(lake: Lakehouse, table: Table) -> Feed:
    """Read an append-only table as a stream."""
    return Feed(
        table.name,
        lake.read_stream(table, **_read_options(lake.spark)),
        processed_message_count(lake, table),
    )


def file_feed(
    spark: SparkSession,
    source_name: str,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
) -> Feed:
    """Read a single Parquet file, or the Parquet files arriving in a directory, as a stream.

    Files deleted before they are read are skipped, like expired Kafka messages.
    """
    location = Location(spark, path)
    if location.is_file():
        # The file source only accepts directories and globs, so express the file name as a glob.
        path = f"{location.uri.removesuffix(location.name)}{{{location.name}}}"
    reader = spark.readStream.options(
        ignoreMissingFiles="true", **_read_options(spark, files_per_batch)
    )
    return Feed(source_name, reader.schema(schema).parquet(path))


def _read_options(
    spark: SparkSession, files_per_batch: int | None = None
) -> dict[str, str]:
    if files_per_batch:
        return _NO_FILE_AGE_LIMIT | {"maxFilesPerTrigger": str(files_per_batch)}
    return _NO_FILE_AGE_LIMIT | {
        "maxBytesPerTrigger": str(
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    }
