"""The bronze, silver and gold layers: their databases, table directories and streaming checkpoints."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiffin.storage.files import Location
from tiffin.storage.scratch import create_scratch_folder
from tiffin.storage.tables import LAYERS, Table
from tiffin.storage.versions import VersionedFolders

# Formats with their own transaction log, where an overwrite is already atomic.
TRANSACTIONAL_FORMATS = {"delta"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class LakehouseConfig:
    """Database names and storage settings for a lakehouse.

    Attributes:
        root: Root directory for tables and models. Must be accessible to all executors.
        bronze, silver, gold: Database names for the raw, cleaned and aggregated layers.
        catalog: Catalog containing these databases. Defaults to the session's catalog.
        progress_root: Directory for streaming checkpoints. Defaults to ``<root>/progress``.
        table_format: ``parquet``, ``orc``, or ``delta`` if its package is installed.
        batches_per_fold: Number of change batches a merged table accumulates before compacting them into one.
        full_copy_share: A merged table is fully rewritten once its changes reach this fraction of its size in bytes.
    """

    root: str
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    catalog: str | None = None
    progress_root: str | None = None
    table_format: str = "parquet"
    batches_per_fold: int = 32
    full_copy_share: float = 0.25


class Lakehouse:
    """Reads and writes tables in the bronze, silver and gold layers.

    The files under the root are the source of truth and the catalog only references them, so a job
    can resume in a new session even if the catalog is not persistent.
    """

    def __init__(self, spark: SparkSession, config: LakehouseConfig):
        self.spark = spark
        self.config = config
        self.root = Location(spark, config.root).absolute()
        self.progress_root = Location(
            spark, config.progress_root or (self.root / "progress").uri
        )

    @classmethod
    @contextmanager
    def temporary(
        cls, spark: SparkSession, keep_files: bool = True
    ) -> Iterator["Lakehouse"]:
        """Create an empty lakehouse for a one-off run.

        Its databases are dropped when the ``with`` block exits. With ``keep_files``, its files are retained
        until the application ends, so a table read inside the block is still usable afterwards.
        """
        folder = create_scratch_folder(spark)
        lake = cls(
            spark,
            LakehouseConfig(
                folder.uri, **{layer: f"{folder.name}_{layer}" for layer in LAYERS}
            ),
        )
        try:
            # Dropping a database deletes its directory, so use empty directories separate from the table data.
            yield lake.set_up(lake.root / "databases")
        finally:
            for layer in LAYERS:
                spark.sql(f"DROP DATABASE IF EXISTS {lake.database(layer)} CASCADE")
            if not keep_files:
                folder.discard()

    def set_up(self, database_root: Location | None = None) -> "Lakehouse":
        """Create the layer databases and the checkpoint directory if they do not exist."""
        for layer in LAYERS:
            location = _quote_sql_string(((database_root or self.root) / layer).uri)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION {location}"
            )
        self.progress_root.make_folder()
        return self

    def database(self, layer: str) -> str:
        """Return the layer's database name, quoted for SQL."""
        parts = [self.config.catalog, getattr(self.config, layer)]
        return ".".join(f"`{part}`" for part in parts if part)

    def name(self, table: Table) -> str:
        """Return the qualified table name, quoted for SQL."""
        return f"{self.database(table.layer)}.`{table.name}`"

    def folder(self, table: Table) -> Location:
        """Return the table's root directory."""
        return self.root / table.layer / table.name

    def stored_tables(self) -> list[Table]:
        """List the tables with a directory under the root, whether or not they are registered in the catalog."""
        return [
            Table(layer, name)
            for layer in LAYERS
            for name in (self.root / layer).children()
        ]

    def superseded(self, table: Table) -> list[Location]:
        """List the obsolete directories that neither the current nor the previous table version needs."""
        versions = VersionedFolders(self.folder(table) / "versions", "v")
        loads = self._loads(table)
        latest_load_version = loads.newest()[0]
        retained_uris = {
            folder.uri
            for folder in self.partitions(table, before=latest_load_version).values()
        }
        partition_dirs = (
            load_dir / name
            for load_dir in loads.below(latest_load_version)
            for name in load_dir.children()
            if "=" in name
        )
        obsolete_version_dirs = versions.below(
            versions.newest(before=versions.newest()[0])[0]
        )
        return obsolete_version_dirs + [
            folder for folder in partition_dirs if folder.uri not in retained_uris
        ]

    def progress(self, source: str, target: str) -> Location:
        """Return a stream's checkpoint location. Each source and target pair has its own."""
        return self.progress_root / target / source

    def has(self, table: Table) -> bool:
        """Return whether the table exists and can be read."""
        self.attach(table)
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents."""
        self.attach(table)
        return self.spark.table(self.name(table))

    def read_stream(self, table: Table, **options: str) -> DataFrame:
        """Read the rows appended to the table as a stream."""
        self.attach(table)
        return self.spark.readStream.options(**options).table(self.name(table))

    def register(self, table: Table, path: str) -> None:
        """Register Parquet files owned by another system as an external table, without copying them."""
        schema = self.spark.read.parquet(path).schema
        self._point(table, Location(self.spark, path).absolute(), schema, "parquet")

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows.

        Overwriting plain files in place would delete the old data first. Instead, the rows are written
        to a new directory and the table location is then updated, so a failed refresh leaves the previous
        version readable and running queries keep the version they started with.
        """
        table_format = self.config.table_format
        if table_format in TRANSACTIONAL_FORMATS:
            path = self.claim(table, "rows").uri
            writer = rows.write.options(path=path, overwriteSchema="true")
            writer.saveAsTable(self.name(table), format=table_format, mode="overwrite")
        else:
            versions = VersionedFolders(self.claim(table, "versions"), "v")
            version_dir = versions.write(rows, versions.newest()[0] + 1, table_format)
            self._point(table, version_dir, rows.schema, table_format)
        return self.spark.table(self.name(table))

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partition_column: str,
        dates_to_clear: Iterable[object] = (),
        once: str | None = None,
    ) -> DataFrame:
        """Overwrite the date partitions present in ``rows`` or ``dates_to_clear`` and return the table.

        As in ``replace``, the rows are written to a new directory before the catalog is updated. ``once``
        is an idempotency key: the write is skipped if the most recent load used the same key.
        """
        self.claim(table, "partitions")
        loads = self._loads(table)
        table_name = self.name(table)
        version, load_dir = loads.newest()
        if not (once and load_dir and (load_dir / f"_{once}").exists()):
            subfolders = [
                *(f"{partition_column}={value}" for value in dates_to_clear),
                *([f"_{once}"] if once else []),
            ]
            load_dir = loads.write(
                rows,
                version + 1,
                self.plain_format(table),
                partition_column,
                subfolders,
            )
        existing_partitions = self._enter_partitions(
            table, rows.schema, partition_column
        )
        for partition in existing_partitions & set(load_dir.children()):
            self.spark.sql(
                f"ALTER TABLE {table_name} {_partition_spec(partition)} SET LOCATION {_quote_sql_string((load_dir / partition).uri)}"
            )
        return self.read(table)

    def partitions(
        self, table: Table, before: int | None = None
    ) -> dict[str, Location]:
        """Map each partition name (``column=value``) to its directory in the latest load that contains it."""
        load_dirs = reversed(
            [load_dir for _, load_dir in self._loads(table).finished(before=before)]
        )
        return {
            name: load_dir / name
            for load_dir in load_dirs
            for name in load_dir.children()
            if "=" in name
        }

    def plain_format(self, table: Table) -> str:
        """Return the file format for a table spanning several directories. Transactional formats are rejected."""
        if self.config.table_format in TRANSACTIONAL_FORMATS:
            raise ValueError(
                f"{table.name} is made of plain files and cannot be kept as {self.config.table_format}."
            )
        return self.config.table_format

    def claim(self, table: Table, layout: str) -> Location:
        """Return the table's directory for ``layout``. Raise if another layout exists, as mixing them loses rows."""
        other_layouts = set(self.folder(table).children()) - {layout}
        if other_layouts:
            raise ValueError(
                f"{self.name(table)} is kept as {other_layouts.pop()!r} by another kind of job."
            )
        return self.folder(table) / layout

    def attach(self, table: Table) -> None:
        """Refresh the table's catalog entry, or restore it from the files if it is missing."""
        if self.spark.catalog.tableExists(self.name(table)):
            self.spark.catalog.refreshTable(self.name(table))
            return
        folder = self.folder(table)
        table_format = self.config.table_format
        latest_version_dir = VersionedFolders(folder / "versions", "v").newest()[1]
        for location in (latest_version_dir, folder / "rows"):
            if schema := self._stored_schema(location):
                self._point(table, location, schema, table_format)
        for _, load_dir in self._loads(table).finished():
            if schema := self._stored_schema(load_dir):
                *data_fields, partition_field = schema.fields
                self._enter_partitions(
                    table,
                    StructType(data_fields).add(partition_field.name, "date"),
                    partition_field.name,
                )
                return

    def _loads(self, table: Table) -> VersionedFolders:
        return VersionedFolders(self.folder(table) / "partitions", "v")

    def _stored_schema(self, location: Location | None) -> StructType | None:
        """Infer the schema from the stored files, or return ``None`` if none have been written yet."""
        if location is None or not location.exists():
            return None
        try:
            return self.spark.read.load(
                location.uri, format=self.config.table_format
            ).schema
        except AnalysisException as exc:
            if "Unable to infer schema" not in str(exc):
                raise
            return None

    def _point(
        self, table: Table, location: Location, schema: StructType, file_format: str
    ) -> None:
        table_name = self.name(table)
        if self.spark.catalog.tableExists(table_name):
            if self.spark.catalog.getTable(table_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table_name} exists and does not belong to this lakehouse."
                )
            if (
                self.spark.table(table_name).schema.simpleString()
                == schema.simpleString()
            ):
                self.spark.sql(
                    f"ALTER TABLE {table_name} SET LOCATION {_quote_sql_string(location.uri)}"
                )
                return
            # The schema changed. Dropping an external table removes only its catalog entry.
            self.spark.sql(f"DROP TABLE {table_name}")
        self.spark.catalog.createTable(table_name, location.uri, file_format, schema)

    def _enter_partitions(
        self, table: Table, schema: StructType, partition_column: str
    ) -> set[str]:
        """Register the table and any missing partitions; return the names of partitions already in the catalog."""
        table_name = self.name(table)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) USING {self.config.table_format} "
            f"PARTITIONED BY ({partition_column}) LOCATION {_quote_sql_string(self._loads(table).folder.uri)}"
        )
        existing_partitions = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }
        new_partitions = {
            partition: folder
            for partition, folder in self.partitions(table).items()
            if partition not in existing_partitions
        }
        if new_partitions:
            partition_clauses = (
                f"{_partition_spec(partition)} LOCATION {_quote_sql_string(folder.uri)}"
                for partition, folder in new_partitions.items()
            )
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD {' '.join(partition_clauses)}"
            )
        return existing_partitions


def _partition_spec(folder_name: str) -> str:
    column, value = folder_name.split("=")
    return f"PARTITION ({column} = {'NULL' if value == _NULL_PARTITION else _quote_sql_string(value)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
