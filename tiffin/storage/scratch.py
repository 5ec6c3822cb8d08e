"""Intermediate results materialized on shared storage so they survive executor loss."""

import tempfile
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import scratch_settings
from tiffin.storage.files import Location, TemporaryFolder


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return TemporaryFolder(Location(spark, _shared_root(spark)))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table, retained until the application ends, and read them back.

    This truncates the lineage, enables column pruning for downstream reads, and gives Spark
    accurate size statistics for deciding whether to broadcast.
    """
    return _write(rows, create_scratch_folder(rows.sparkSession))


class ScratchTables:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows as a table that is retained until it is released or the context exits."""
        folder = create_scratch_folder(rows.sparkSession)
        table = _write(rows, folder)
        self._folders[table] = folder
        return table

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next intermediate result and release all previous tables."""
        previous_tables = list(self._folders)
        table = self.keep(rows)
        self.release(*previous_tables)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``keep``. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).discard()


def _write(rows: DataFrame, folder: Location) -> DataFrame:
    spark = rows.sparkSession
    path = (folder / "rows").uri
    with scratch_settings(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()
