"""Merge-on-read tables with one row per key, upserted by a stream in micro-batches.

Plain files cannot be updated in place, and rewriting the table for every batch would scale with its
entire history. Instead, each batch writes only its own changes, and the catalog exposes the table as a
view that merges them into the base (the latest full copy). The changes are compacted periodically.
A new base is written only when they reach a configured fraction of the current base's size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tiffin.storage.files import Location
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.tables import Table
from tiffin.storage.versions import VersionedFolders

_LAYOUT = "merged"


@dataclass(frozen=True)
class MergeRule:
    """The definition of a keyed table and how changes to the same key are merged.

    Attributes:
        schema: The stored columns, as a DDL string.
        keys: The merge key columns, compared with null-safe equality.
        newest_by: The ordering columns. The change with the greatest values is kept.
        added: Additive columns, whose changes are increments that are summed rather than overwritten.
        keep_if: A SQL predicate. A key is treated as deleted if its merged row does not satisfy it.
        shown: SQL expressions for the columns exposed to readers.
        section: A SQL expression to partition the stored rows by, so that readers can prune partitions.
    """

    table: Table
    schema: str
    keys: tuple[str, ...]
    newest_by: tuple[str, ...] = ("batch_id",)
    added: tuple[str, ...] = ()
    keep_if: str = "true"
    shown: tuple[str, ...] = ("*",)
    section: str | None = None


class _TableSnapshot(NamedTuple):
    """The directories that make up a table: at most one base, and the changes written after it."""

    copy: list[Location]
    changes: list[Location]


class KeyedTable:
    """Upserts batches into a keyed table. Merges are idempotent, so a batch can be replayed."""

    def __init__(self, lake: Lakehouse, rule: MergeRule):
        self.lake = lake
        self.rule = rule
        self.columns = StructType.fromDDL(rule.schema).names
        self._format = lake.plain_format(rule.table)
        self._folder = lake.claim(rule.table, _LAYOUT)
        self._copies = VersionedFolders(self._folder, "full")
        self._folds = VersionedFolders(self._folder, "folded")
        self._changes = VersionedFolders(self._folder, "changes")

    @staticmethod
    def exists(lake: Lakehouse, rule: MergeRule) -> bool:
        """Return whether the lakehouse stores the rule's table in the merge-on-read layout."""
        return (lake.folder(rule.table) / _LAYOUT).exists()

    def merge(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch of changes, which must have at most one row per key, and return them as stored."""
        batch_dir = self._write(self._changes, changes_df, batch_id)
        base_dirs, change_dirs = snapshot = self._parts()
        if len(base_dirs + change_dirs) > self.lake.config.batches_per_fold:
            if _size(change_dirs) >= self.lake.config.full_copy_share * _size(
                base_dirs
            ):
                self._write(
                    self._copies,
                    self._query(snapshot, self.columns, self.rule.keep_if),
                    batch_id,
                )
            else:
                # Keep tombstones in the compacted changes, because the base still contains their keys.
                self._write(
                    self._folds,
                    self._query(_TableSnapshot([], change_dirs), self.columns, "true"),
                    batch_id,
                )
            snapshot = self._parts()
        self._publish(snapshot)
        return self._scan([batch_dir]).drop("batch_id")

    def next_batch_id(self) -> int:
        """Return the batch ID that a non-streaming writer should use for its next merge."""
        return (
            max(
                versions.newest()[0]
                for versions in (self._changes, self._folds, self._copies)
            )
            + 1
        )

    def attach(self) -> None:
        """Recreate the table's view from its files if it is missing from the catalog."""
        if not self.lake.spark.catalog.tableExists(
            self.lake.name(self.rule.table)
        ) and any(snapshot := self._parts()):
            self._publish(snapshot)

    def read(self) -> DataFrame:
        """Return the merged table with the columns exposed to readers."""
        self.attach()
        return self._query(self._parts(), self.rule.shown, self.rule.keep_if)

    def read_stored(self, before: int | None = None) -> DataFrame:
        """Return all stored columns, optionally as they were prior to batch ``before``, even if it was already merged."""
        return self._query(self._parts(before), self.columns, self.rule.keep_if)

    def read_unmerged(
        self, before: int | None = None, partition_filter: Callable[[str], bool] = bool
    ) -> DataFrame:
        """Return unmerged rows from the partitions matching ``partition_filter``. Keys may be duplicated."""
        base_dirs, change_dirs = self._parts(before)
        return self._scan(base_dirs + change_dirs, partition_filter).drop("batch_id")

    def superseded(self) -> list[Location]:
        """Return the directories no longer needed by readers or to replay the last batch."""
        last_batch_id = self.next_batch_id() - 1
        base_batch_id, _ = self._copies.newest(before=last_batch_id)
        compacted_batch_id = max(
            base_batch_id, self._folds.newest(before=last_batch_id)[0]
        )
        return (
            self._copies.below(base_batch_id)
            + self._folds.below(compacted_batch_id)
            + self._changes.below(compacted_batch_id + 1)
        )

    def _write(
        self, versions: VersionedFolders, rows: DataFrame, batch_id: int
    ) -> Location:
        batch_df = rows.select(
            *self.columns, lit(batch_id).cast("bigint").alias("batch_id")
        )
        if not self.rule.section:
            return versions.write(batch_df, batch_id, self._format)
        with_partition_df = batch_df.withColumn("section", expr(self.rule.section))
        return versions.write(with_partition_df, batch_id, self._format, "section")

    def _parts(self, before: int | None = None) -> _TableSnapshot:
        base_batch_id, base_dir = self._copies.newest(before)
        compacted_batch_id, compacted_dir = next(
            self._folds.finished(base_batch_id, before), (base_batch_id, None)
        )
        change_dirs = [
            location
            for _, location in self._changes.finished(compacted_batch_id, before)
        ]
        return _TableSnapshot(
            [base_dir] if base_dir else [],
            [*change_dirs, compacted_dir] if compacted_dir else change_dirs,
        )

    def _folders(
        self, location: Location, partition_filter: Callable[[str], bool] = bool
    ) -> list[Location]:
        """Return the matching partition directories under ``location``, or the location itself if unpartitioned."""
        if not self.rule.section:
            return [location]
        return [
            location / name
            for name in location.children()
            if "=" in name and partition_filter(name.partition("=")[2])
        ]

    def _scan(
        self, locations: list[Location], partition_filter: Callable[[str], bool] = bool
    ) -> DataFrame:
        paths = [
            data_dir.uri
            for location in locations
            for data_dir in self._folders(location, partition_filter)
        ]
        if not paths:
            return self.lake.spark.sql(self._no_rows())
        return self.lake.spark.read.load(
            paths, self._format, f"{self.rule.schema}, batch_id BIGINT"
        )

    def _no_rows(self) -> str:
        schema = StructType.fromDDL(f"{self.rule.schema}, batch_id BIGINT")
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        return f"SELECT {', '.join(null_exprs)} WHERE false"

    def _query(
        self, snapshot: _TableSnapshot, columns: Sequence[str], predicate: str
    ) -> DataFrame:
        query = self._sql("{copy}", "{changes}", snapshot, columns, predicate)
        return self.lake.spark.sql(
            query, copy=self._scan(snapshot.copy), changes=self._scan(snapshot.changes)
        )

    def _publish(self, snapshot: _TableSnapshot) -> None:
        def build_scan_sql(locations: list[Location]) -> str:
            columns = ", ".join([*self.columns, "batch_id"])
            scans = [
                f"SELECT {columns} FROM {self._format}.`{location.uri}`"
                for location in locations
                if self._folders(location)
            ]
            return f"({' UNION ALL '.join(scans) or self._no_rows()})"

        query = self._sql(
            build_scan_sql(snapshot.copy),
            build_scan_sql(snapshot.changes),
            snapshot,
            self.rule.shown,
            self.rule.keep_if,
        )
        self.lake.spark.sql(
            f"CREATE OR REPLACE VIEW {self.lake.name(self.rule.table)} AS {query}"
        )

    def _sql(
        self,
        base_sql: str,
        changes_sql: str,
        snapshot: _TableSnapshot,
        columns: Sequence[str],
        predicate: str,
    ) -> str:
        """Build the query that merges the stored rows. It is SQL text because persistent views require it."""
        if not snapshot.changes:
            merged_sql = base_sql
        elif not snapshot.copy:
            merged_sql = (
                changes_sql
                if len(snapshot.changes) == 1
                else f"({self._fold(changes_sql)})"
            )
        else:
            join_clause = f"JOIN {changes_sql} c ON " + " AND ".join(
                f"f.{key} <=> c.{key}" for key in self.rule.keys
            )
            affected_rows_sql = f"(SELECT * FROM {base_sql} f SEMI {join_clause} UNION ALL SELECT * FROM {changes_sql})"
            merged_sql = f"(SELECT * FROM {base_sql} f ANTI {join_clause} UNION ALL {self._fold(affected_rows_sql)})"
        return f"SELECT {', '.join(columns)} FROM (SELECT {', '.join(self.columns)} FROM {merged_sql} WHERE {predicate})"

    def _fold(self, source_sql: str) -> str:
        rule = self.rule
        stored_columns = (*self.columns, "batch_id")
        key_columns = ", ".join(rule.keys)
        overwrite_columns = ", ".join(
            name for name in stored_columns if name not in rule.keys + rule.added
        )
        agg_exprs = [
            f"max_by(struct({overwrite_columns}), struct({', '.join(rule.newest_by)})) AS newest"
        ]
        agg_exprs += [f"sum({name}) AS {name}" for name in rule.added]
        grouped_sql = f"SELECT {key_columns}, {', '.join(agg_exprs)} FROM {source_sql} GROUP BY {key_columns}"
        return f"SELECT {', '.join(stored_columns)} FROM (SELECT *, newest.* FROM ({grouped_sql}))"


def _size(locations: list[Location]) -> int:
    return sum(location.size() for location in locations)
