"""Write-once versioned directories that become visible only after their write commits."""

from collections.abc import Iterable, Iterator
from uuid import uuid4

from pyspark.sql import DataFrame

from tiffin.session import storage_settings
from tiffin.storage.files import Location


class VersionedFolders:
    """Manages the ``<prefix>-<version>-<attempt>`` directories under ``folder``.

    Each attempt writes to its own directory, so nothing is overwritten, failed writes do not affect
    readers, and retries need no cleanup. Spark's ``_SUCCESS`` marker identifies committed attempts.
    """

    def __init__(self, folder: Location, prefix: str):
        self.folder = folder
        self.prefix = prefix

    def write(
        self,
        rows: DataFrame,
        version: int,
        file_format: str = "parquet",
        partition_by: str | None = None,
        subfolders: Iterable[str] = (),
    ) -> Location:
        """Write the rows as a new attempt for ``version`` and return its directory.

        The ``subfolders`` are created first, so a committed attempt contains them even if they receive no rows.
        """
        target = self.folder / f"{self.prefix}-{version:010d}-{uuid4().hex[:8]}"
        for name in subfolders:
            (target / name).make_folder()
        if partition_by:
            # Rebalance to avoid small files while still splitting a very large partition across tasks.
            rows = rows.hint("rebalance", partition_by)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with storage_settings(rows.sparkSession):
            writer.save(
                target.uri, format=file_format, mode="append", partitionBy=partition_by
            )
        return target

    def attempts(self) -> list[tuple[int, Location]]:
        """List all attempts, committed or not, in descending version order."""
        names = [
            name
            for name in self.folder.children()
            if name.startswith(f"{self.prefix}-")
        ]
        return [
            (int(name.split("-")[-2]), self.folder / name) for name in reversed(names)
        ]

    def finished(
        self, after: int = -1, before: int | None = None
    ) -> Iterator[tuple[int, Location]]:
        """Yield one committed attempt per version between the exclusive bounds, in descending order."""
        for version, location in self.attempts():
            in_range = version > after and (before is None or version < before)
            if in_range and (location / "_SUCCESS").exists():
                before = version
                yield version, location

    def newest(self, before: int | None = None) -> tuple[int, Location | None]:
        """Return the latest committed version and its directory, or ``(-1, None)`` if there is none."""
        return next(self.finished(before=before), (-1, None))

    def below(self, version: int) -> list[Location]:
        """List the directories of all attempts older than ``version``, committed or not."""
        return [
            location
            for attempt_version, location in self.attempts()
            if attempt_version < version
        ]
