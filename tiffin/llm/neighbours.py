"""Approximate nearest neighbour search by inner product, using multi-probe cross-polytope LSH.

Each vector is hashed to one bucket per table, and the number of buckets grows with the number of vectors.
Queries are shuffled to the buckets they probe, where candidates are reranked by exact score.

The first pass probes the buckets each query hashes to. Its k-th best score bounds the angle to any
higher-scoring vector, which determines how many more buckets the second pass must probe to reach the
target recall. This keeps queries in dense regions cheap while maintaining recall in sparse regions.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from tiffin.llm.kernels.arrays import segment_ids, concat_ranges, find_runs
from tiffin.llm.kernels.cross_polytope import CrossPolytopeTables
from tiffin.llm.tasks import BlockFunction, Columns, map_batches, map_cogroups
from tiffin.operators.keys import lookup
from tiffin.storage.scratch import ScratchTables, materialize

_NEIGHBOURS_SCHEMA = "query_id LONG, rank INT, vec_id LONG, score DOUBLE"
_MAX_PROBES = 1024
_COSINE_GRID = np.linspace(-0.99, 0.99, 100)
_VECTORS_PER_STEP = 64


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    tables: int = 8,
    bucket_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` vectors.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the double-precision inner product,
    ties go to the smaller id, and a query never matches its own id. Each true neighbour is found with
    probability at least ``recall``. If probing is insufficient, for example when a query has fewer than ``k``
    candidates after the first pass, the query falls back to an exact scan of every bucket in one table.
    The more the vector norms vary, the more buckets a query has to probe.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite
    component. Shorter vectors are zero-padded. Matches are deduplicated by id, keeping the highest score.
    Skewed buckets with more than twice ``bucket_rows`` vectors or queries are split into tiles.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    num_vectors, dimensions, max_norm = vectors.agg(
        F.count("*"), F.max(size("embedding")), F.max(_l2_norm())
    ).first()
    query_dimensions = queries.agg(F.max(size("embedding"))).first()[0]
    if not num_vectors or not query_dimensions:
        return vectors.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)

    bits = math.ceil(math.log2(num_vectors / bucket_rows))
    lsh = CrossPolytopeTables(max(dimensions, query_dimensions), tables, bits, seed)
    with ScratchTables() as scratch:
        index = scratch.keep(_build_index(vectors, lsh)).withColumn(
            "bucket", explode("bucket")
        )

        def search(planned_queries: DataFrame, probed: int) -> DataFrame:
            probes = scratch.keep(
                _build_probes(planned_queries, lsh, probed)
            ).withColumn("bucket", explode("bucket"))
            skewed_buckets = scratch.keep(
                _find_skewed_buckets(index, probes, tile_rows=2 * bucket_rows)
            )
            return _find_candidates(index, probes, skewed_buckets, k, lsh.dimensions)

        single_probe_queries = queries.withColumns(
            {"floor": lit(-math.inf), "probes": lit(1)}
        )
        first_pass = scratch.keep(
            _select_top_k(search(single_probe_queries, probed=0), k)
        )

        score_thresholds = first_pass.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        bounded_df = queries.join(score_thresholds, "query_id", "left").fillna(
            {"floor": -math.inf}
        )
        min_cosine = try_divide("floor", _l2_norm() * max_norm)
        grid_index = size(
            F.filter(lit(_COSINE_GRID.tolist()), lambda x: x <= col("cosine"))
        )
        num_probes = lit(
            [0, *lsh.probes_for(_COSINE_GRID, recall, _MAX_PROBES).tolist()]
        )[grid_index]
        second_pass = search(
            bounded_df.withColumn("cosine", min_cosine).withColumn(
                "probes", num_probes
            ),
            probed=1,
        )
        return materialize(
            _select_top_k(second_pass.unionByName(first_pass.drop("rank")), k)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def _l2_norm() -> Column:
    return aggregate("embedding", lit(0.0), lambda norm, value: hypot(norm, value))


def _build_index(vectors: DataFrame, lsh: CrossPolytopeTables) -> DataFrame:
    """Return each vector with an array of its bucket ids, one per hash table."""

    def assign_buckets(batch: pa.RecordBatch) -> Columns:
        buckets = lsh.buckets(_to_matrix(batch["embedding"], lsh.dimensions))[:, :, 0]
        return {
            "vec_id": batch["vec_id"],
            "embedding": batch["embedding"],
            "bucket": list(buckets),
        }

    return _with_buckets(vectors, assign_buckets, "vec_id LONG")


def _build_probes(
    queries: DataFrame, lsh: CrossPolytopeTables, probed: int
) -> DataFrame:
    """Return each query with its top ``probes`` buckets per table, skipping the first ``probed``.

    A ``probes`` value of 0 selects every bucket in one table.
    """

    def select_probe_buckets(batch: pa.RecordBatch) -> Columns:
        probe_counts = batch["probes"].to_numpy()
        ranked_buckets = lsh.buckets(
            _to_matrix(batch["embedding"], lsh.dimensions), max(probe_counts.max(), 1)
        )
        buckets = [
            (
                query_buckets[:, probed:count].ravel()
                if count
                else np.arange(1 << lsh.bits)
            )
            for query_buckets, count in zip(ranked_buckets, probe_counts)
        ]
        return {name: batch[name] for name in ("query_id", "floor", "embedding")} | {
            "bucket": buckets
        }

    return _with_buckets(queries, select_probe_buckets, "query_id LONG, floor DOUBLE")


def _with_buckets(
    rows: DataFrame, bucket_fn: BlockFunction, schema_prefix: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                bucket_fn(batch.slice(i, _VECTORS_PER_STEP))
                for i in range(0, len(batch), _VECTORS_PER_STEP)
            )

    embedding_type = rows.schema["embedding"].dataType.simpleString()
    return map_batches(
        rows,
        process_batches,
        f"{schema_prefix}, embedding {embedding_type}, bucket ARRAY<LONG>",
    )


def _find_skewed_buckets(
    index: DataFrame, probes: DataFrame, tile_rows: int
) -> DataFrame:
    """Return the buckets that need multiple tiles, with their ``row`` and ``column`` block counts."""

    def count_blocks(rows: DataFrame, name: str) -> DataFrame:
        return (
            rows.groupBy("bucket")
            .agg(ceil(F.count("*") / tile_rows).alias(name))
            .filter(col(name) > 1)
        )

    return count_blocks(index, "row").join(
        count_blocks(probes, "column"), "bucket", "full"
    )


def _find_candidates(
    index: DataFrame,
    probes: DataFrame,
    skewed_buckets: DataFrame,
    k: int,
    dimensions: int,
) -> DataFrame:
    """Return up to ``k`` vectors per query from each probed tile that meet the query's ``floor`` score threshold."""

    def assign_tiles(
        rows: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        with_block_counts = lookup(rows, skewed_buckets, ["bucket"]).fillna(
            1, [salt_col, replica_col]
        )
        salted_df = with_block_counts.withColumn(
            salt_col, pmod(xxhash64(id_col), col(salt_col))
        )
        return salted_df.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )

    tiled_dfs = assign_tiles(index, "vec_id", "row", "column"), assign_tiles(
        probes, "query_id", "column", "row"
    )
    rerank = partial(_rerank, k=k, dimensions=dimensions)
    return map_cogroups(
        *tiled_dfs,
        ["bucket", "row", "column"],
        rerank,
        "query_id LONG, vec_id LONG, score DOUBLE",
    )


def _rerank(stored: pa.Table, asking: pa.Table, k: int, dimensions: int) -> Columns:
    """Return the top-scoring vectors in ``stored`` for each query in ``asking``.

    Candidates are selected by matrix multiplication. Its rounding error depends on the tile, so their
    scores are recomputed with a fixed summation order to keep results deterministic.
    """
    vec_ids = stored["vec_id"].to_numpy()
    vectors = _to_matrix(stored["embedding"].combine_chunks(), dimensions)
    tolerance = 1e-12 * np.linalg.norm(vectors, axis=1).max()
    results = []
    for batch in asking.to_batches(_VECTORS_PER_STEP):
        query_ids = batch["query_id"].to_numpy()
        queries = _to_matrix(batch["embedding"], dimensions)
        not_self = query_ids[:, None] != vec_ids
        approx_scores = np.where(not_self, queries @ vectors.T, -np.inf)
        limit = min(k + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids))
        cutoff = np.maximum(
            np.partition(approx_scores, -limit, axis=1)[:, -limit],
            batch["floor"].to_numpy(),
        )
        rows, cols = np.nonzero(
            not_self
            & (
                approx_scores
                >= (cutoff - tolerance * np.linalg.norm(queries, axis=1))[:, None]
            )
        )

        scores = np.cumsum(queries[rows] * vectors[cols], axis=1)[:, -1]
        top_indices = np.lexsort((vec_ids[cols], -scores, rows))[
            concat_ranges(0, find_runs(rows)[1]) < limit
        ]
        results.append(
            (
                query_ids[rows[top_indices]],
                vec_ids[cols[top_indices]],
                scores[top_indices],
            )
        )
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated_df = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), dimensions))
    matrix[segment_ids(sizes), concat_ranges(0, sizes)] = (
        embeddings.flatten().to_numpy()
    )
    return matrix
