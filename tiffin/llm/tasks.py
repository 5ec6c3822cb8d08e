"""Run kernels in Spark tasks on size-limited blocks of rows.

A block exceeds its byte limit by at most one row or group, so task memory usage depends on the longest
text rather than on partition size.
"""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.llm.kernels.arrays import sizes_to_offsets, find_runs
from tiffin.storage.scratch import create_scratch_folder

BLOCK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 256

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)
Columns = Mapping[str, pa.Array | np.ndarray | list]
BlockFunction = Callable[[pa.RecordBatch], Columns]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the operators expect."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's iterator of non-empty Arrow batches."""
    arrow_schema = _prepare_arrow_execution(rows.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(_iter_releasing_memory(batches)):
            yield _to_batch(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_blocks(
    rows: DataFrame,
    function: BlockFunction,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``function`` to blocks of rows that each contain about ``block_bytes`` of ``text``."""
    return map_partitions(
        rows, lambda blocks: map(function, blocks), schema, block_bytes
    )


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like ``map_blocks``, but ``function`` takes an iterator so it can keep state across a partition's blocks."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return function(
            batch[block_slice]
            for batch in batches
            for block_slice in _split_into_blocks(batch["text"], block_bytes)
        )

    return map_batches(rows, process_partition, schema)


def map_groups(
    rows: DataFrame, key: str, function: BlockFunction, schema: str, block_bytes: int
) -> DataFrame:
    """Like ``map_blocks``, but shuffle by an integer ``key`` first so each block holds complete, contiguous groups.

    The caller is responsible for limiting group size.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            *complete_slices, last_slice = _split_into_blocks(
                batch["text"], block_bytes, find_runs(batch[key].to_numpy())[0]
            )
            yield from (function(batch[block_slice]) for block_slice in complete_slices)
            pending = [batch[last_slice]]
        yield from map(function, pending)

    return map_batches(
        rows.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``function`` to groups present on both sides. Group sizes must be bounded."""
    arrow_schema = _prepare_arrow_execution(left.sparkSession, schema)

    def process_cogroup(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not len(left_rows) or not len(right_rows):
            return arrow_schema.empty_table()
        return pa.Table.from_batches(
            [_to_batch(function(left_rows, right_rows), arrow_schema)]
        )

    return (
        left.groupBy(keys)
        .cogroup(right.groupBy(keys))
        .applyInArrow(process_cogroup, schema)
    )


def apply_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``function`` to ``text`` as an Arrow UDF and return a struct column. Other columns stay in the JVM."""
    arrow_schema = _prepare_arrow_execution(spark, schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_releasing_memory(batches):
            for block_slice in _split_into_blocks(texts, block_bytes):
                yield _to_batch(
                    function(texts[block_slice]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not evaluate it in both a filter and a projection.
    return arrow_udf(run, schema).asNondeterministic()(col("text").cast("string"))


def build_span_lists(
    rows: np.ndarray, row_count: int, **fields: np.ndarray
) -> pa.Array:
    """Build a list of structs for each of ``row_count`` rows. ``rows`` holds each struct's row index and must be sorted."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)), structs
    )


def flatten_span_lists(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Invert ``build_span_lists``: return the row indices, then one array per field. Null lists are treated as empty."""
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return rows, *(field.to_numpy() for field in lists.flatten().flatten())


def _iter_releasing_memory(batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield non-empty batches, releasing unused Arrow memory after each so the worker does not retain it."""
    for batch in filter(len, batches):
        yield batch
        pa.default_memory_pool().release_unused()


def _split_into_blocks(
    texts: pa.Array, block_bytes: int, split_points: np.ndarray | None = None
) -> list[slice]:
    """Return slices of about ``block_bytes`` each, starting only at ``split_points`` (any row by default)."""
    if split_points is None:
        split_points = np.arange(len(texts))
    offsets = sizes_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    )
    starts = split_points[find_runs(offsets[split_points] // block_bytes)[0]]
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    """Ensure executors can import this package, and convert the DDL schema to an Arrow schema."""
    if spark.sparkContext not in _contexts_with_package:
        _ship_package(spark)
        _contexts_with_package.add(spark.sparkContext)
    large_types = spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    return to_arrow_schema(StructType.fromDDL(schema), prefers_large_types=large_types)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors, unless it was loaded from an archive, which they already have."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    scratch_dir = create_scratch_folder(spark)
    zip_path = (scratch_dir / f"{scratch_dir.name}.zip").absolute()
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
