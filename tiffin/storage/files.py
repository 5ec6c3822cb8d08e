"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessible to all executors."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        return self._call("exists")

    def is_file(self) -> bool:
        return self._call("isFile")

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(status.getPath().getName() for status in self._call("listStatus"))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._call("getContentSummary").getLength()

    def make_folder(self) -> None:
        self._call("mkdirs")

    def write_bytes(self, content: bytes) -> None:
        stream = self._call("create")
        try:
            stream.write(content)
        finally:
            stream.close()

    def absolute(self) -> "Location":
        """Return the fully qualified location, since the catalog resolves relative paths differently."""
        return Location(self.spark, self._call("makeQualified").toString())

    def _call(self, method: str, *args):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        file_system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return getattr(file_system, method)(path, *args)


class TemporaryFolder(Location):
    """A uniquely named directory, created on construction and deleted by ``discard`` or on application exit."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, (parent / f"tiffin_{uuid4().hex[:16]}").uri)
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        self._call("deleteOnExit")

    def discard(self) -> None:
        self._call("delete", True)
        self._call("cancelDeleteOnExit")
