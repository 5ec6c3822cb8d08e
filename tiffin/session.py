"""Spark settings tuned for these jobs. They affect performance and memory usage, never results."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Defaults for the tables and streaming state that the library writes, in any session.
STORAGE_SETTINGS = {
    # Even a megabyte of compressed JSON is slow to parse, so small inputs are worth splitting too.
    "spark.sql.files.openCostInBytes": "256k",
    # Date-partitioned tables have many small directories, and by default each gets its own listing task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Unlike the INT96 default, this type is fast to encode and has statistics for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Late messages are never dropped, so state never expires and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Persistent tables justify stronger compression than intermediate ones. zstd halves a table of JSON messages.
_TABLE_SETTINGS = {**STORAGE_SETTINGS, "spark.sql.parquet.compression.codec": "zstd"}

# Defaults for sessions created by the library.
SESSION_SETTINGS = {
    **STORAGE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single run compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, each stream gets its own class loader and recompiles the same stages.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_lock = Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("tiffin").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def cpu_bound_partition_count(spark: SparkSession) -> int:
    """Return a partition count for rows that are small but expensive to process.

    Adaptive query execution sizes partitions by bytes and would create too few tasks.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def storage_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager for writes that applies ``STORAGE_SETTINGS`` and a codec where not already set."""
    return _temporary_defaults(spark, _TABLE_SETTINGS)


def scratch_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Like ``storage_settings``, but for an intermediate table. Enables shuffle file cleanup after the write."""
    return _temporary_defaults(
        spark,
        {
            **STORAGE_SETTINGS,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        },
    )


def stream_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Like ``storage_settings``, but for a streaming query.

    Each shuffle partition opens its own state stores, so in local mode the partition count
    defaults to the number of cores instead of 200.
    """
    sc = spark.sparkContext
    settings = dict(_TABLE_SETTINGS)
    if sc.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return _temporary_defaults(spark, settings)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit.

    Spark accepts them only per session, not per write. Writes may run concurrently, so settings
    are reference-counted and unset by the last write to finish.
    """
    with _lock:
        applied_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _lock:
            for key in applied_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
