"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

1. Compute each document's band keys in one pass. Exact duplicates collapse into one *original*.
2. Pick each bucket's most central member as its leader. Buckets with the same leader form a *candidate group*.
3. Verify each member against the leader assigned to it most often. This alone connects almost all of a
   cluster of near-duplicates, with one comparison per member.
4. A group that still spans several components is *unresolved*. Prune the members that provably have no
   further match, then verify the remaining cross-component pairs in tiles of bounded size, which return
   only the edges that merge components.

Every pair that shares a band is therefore connected or ruled out, without capping bucket sizes or
materialising a row per pair. Only the tiles are superlinear in the size of a cluster, and only for its
members just below the threshold.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tiffin.llm.components import connected_components
from tiffin.llm.kernels.arrays import find_runs
from tiffin.llm.kernels.probminhash import (
    Shingles,
    compute_band_keys,
    compute_signatures,
    similarity,
    similarity_bounds,
)
from tiffin.llm.kernels.texts import Texts
from tiffin.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    select_id_and_text,
    map_blocks,
    map_groups,
)
from tiffin.operators.keys import lookup
from tiffin.storage.scratch import ScratchTables, materialize

# Per-document overhead added to the text size, which limits the number of short documents in a tile.
_DOCUMENT_BYTES = 4096
# Broadcast up to this many ids (about 100 MB) to avoid shuffling the texts.
BROADCAST_IDS = 2_000_000
# Floating-point tolerance, so rounding does not reject a pair exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class NearDuplicateRule:
    """Documents match if the probability Jaccard similarity of their shingle counts is at least ``threshold``.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``: by
    default 3 in a million at 0.8, and below one in a trillion at 0.9. ``tile_bytes`` is the target text size
    for each side of a tile and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    tile_bytes: int = 2 << 20


def cluster_near_duplicates(
    documents: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id``, the smallest id in the document's cluster, for every row.

    A text shorter than a shingle counts as one shingle, so null and blank texts form one cluster. Rows that
    share an id are treated as one document, which can match on any of its texts. A null id gets a null ``class_id``.
    """
    ids = select_id_and_text(documents).select("doc_id")
    clusters = ids.join(find_duplicates(documents, rule), "doc_id", "left")
    return clusters.withColumn("class_id", coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    documents: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Keep the first row of each cluster, ordered by id and then text, with all its columns.

    Rows with a null id are excluded from deduplication and always kept.
    """
    has_id = col("doc_id").isNotNull()
    canonical = documents.filter(has_id).join(
        find_duplicates(documents, rule).select("doc_id"), "doc_id", "left_anti"
    )
    # Make the name longer than every existing column name to avoid a collision.
    rank_col = "place" + "_" * max(map(len, documents.columns))
    ranked = canonical.withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return documents.filter(~has_id).union(
        ranked.filter(col(rank_col) == 1).drop(rank_col)
    )


def find_duplicates(
    documents: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for duplicates only, excluding the smallest id in each cluster."""
    texts = select_id_and_text(documents).filter(col("doc_id").isNotNull())
    with ScratchTables() as scratch:
        sketch_schema = "doc_id LONG, digest BINARY, size LONG, bands ARRAY<LONG>"
        sketches = scratch.keep(
            map_blocks(
                texts, partial(_sketch, rule=rule), sketch_schema, BLOCK_BYTES // 4
            )
        )
        originals = sketches.groupBy("digest", "size", "bands").agg(
            F.min("doc_id").alias("original")
        )
        originals = scratch.keep(originals)
        exact_matches = sketches.join(originals, "digest").select("doc_id", "original")

        members = scratch.keep(_build_candidate_groups(originals, scratch))
        texts = scratch.keep(_lookup_texts(members.select("doc_id"), texts).distinct())
        components = connected_components(
            _verify(_build_leader_tiles(members), texts, rule), scratch
        )

        labelled = members.join(components, col("doc_id") == col("node"), "left")
        labelled = labelled.select(
            "leader", "doc_id", "size", coalesce("root", "doc_id").alias("component")
        )
        unresolved = scratch.keep(
            lookup(
                labelled,
                _find_unresolved_groups(labelled, rule),
                ["leader"],
                "left_semi",
            )
        )
        overlap_bounds = scratch.keep(_compute_overlap_bounds(unresolved, texts, rule))
        unresolved = scratch.keep(
            _prune_by_overlap_bound(unresolved.join(overlap_bounds, "doc_id"), rule)
        )
        edges = _verify(_build_group_tiles(unresolved, rule), texts, rule)
        clusters = connected_components(
            components.union(edges).union(exact_matches), scratch
        )
        return materialize(clusters.toDF("doc_id", "class_id"))


def _sketch(block: pa.RecordBatch, rule: NearDuplicateRule) -> Columns:
    texts = Texts.from_arrow(block["text"])
    shingles = Shingles.of(block["text"], rule.shingle_words)
    keys = compute_band_keys(
        compute_signatures(shingles, rule.bands * rule.band_rows), rule.bands
    )
    return {
        "doc_id": block["doc_id"],
        "digest": [
            xxh3_128_digest(texts.data[start:end])
            for start, end in pairwise(texts.offsets.tolist())
        ],
        "size": np.diff(texts.offsets) + _DOCUMENT_BYTES,
        "bands": pa.ListArray.from_arrays(
            np.arange(len(block) + 1) * rule.bands, keys.ravel()
        ),
    }


def _build_candidate_groups(originals: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Pair each ``leader`` with the members of its buckets, including itself.

    A bucket's leader is the member with the largest total bucket size. ``meetings`` counts how many of the
    leader's buckets contain the member.
    """
    entries = originals.select(
        explode("bands").alias("band"), col("original").alias("doc_id"), "size"
    )
    entries = lookup(
        entries,
        entries.groupBy("band").count().filter(col("count") > 1),
        ["band"],
        "inner",
    )
    entries = scratch.keep(
        entries.withColumn("company", F.sum("count").over(Window.partitionBy("doc_id")))
    )
    leaders = entries.groupBy("band").agg(
        F.max(struct("company", "doc_id"))["doc_id"].alias("leader")
    )
    grouped = lookup(entries, leaders, ["band"], "inner").groupBy("leader", "doc_id")
    return grouped.agg(F.max("size").alias("size"), F.count("*").alias("meetings"))


def _lookup_texts(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the texts to the distinct ids. The texts are shuffled only if there are too many ids to broadcast."""
    ids = ids.distinct()
    return texts.join(broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id")


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build a two-document tile for each member and the leader it shares the most bands with."""
    non_leaders = members.filter(col("doc_id") != col("leader"))
    pairs = non_leaders.groupBy("doc_id").agg(
        F.max(struct("meetings", "leader"))["leader"].alias("leader")
    )
    sides = stack(lit(2), "doc_id", lit(True), "leader", lit(False)).alias(
        "member", "is_left"
    )
    return pairs.select(col("doc_id").alias("tile"), sides).select(
        "tile",
        col("member").alias("doc_id"),
        col("member").alias("component"),
        "is_left",
        (~col("is_left")).alias("is_right"),
    )


def _find_unresolved_groups(members: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Find groups that span several components, with the largest (``main``) and block counts for it and the rest."""

    def count_blocks(size: Column, count: Column) -> Column:
        return least(ceil(size / rule.tile_bytes), count)

    components = members.groupBy("leader", "component").agg(
        F.sum("size").alias("size"), F.count("*").alias("count")
    )
    main = F.max(struct("size", "count", "component"))
    groups = components.groupBy("leader").agg(
        main["component"].alias("main"),
        count_blocks(main["size"], main["count"]).alias("main_blocks"),
        count_blocks(
            F.sum("size") - main["size"], F.sum("count") - main["count"]
        ).alias("rest_blocks"),
    )
    return groups.filter(col("rest_blocks") > 0)


def _compute_overlap_bounds(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Compute each member's shingle overlap with other components, as a count (``crossing``) and weight (``reach``).

    ``reach`` is an upper bound on similarity, so members below the threshold are dropped. This eliminates the
    large groups caused by shared boilerplate. ``unit`` is the normalised weight of one shingle occurrence,
    and ``repeats`` is the total weight of all occurrences after the first.
    """

    def explode_shingles(block: pa.RecordBatch) -> Columns:
        shingles = Shingles.of(block["text"], rule.shingle_words)
        rows, freqs = shingles.texts(), shingles.shares()
        id_columns = {name: block[name].take(rows) for name in ("doc_id", "component")}
        return id_columns | {
            "shingle": shingles.hashes.view(np.int64),
            "share": freqs,
            "unit": freqs / shingles.weights,
        }

    labelled_texts = _lookup_texts(members.select("doc_id", "component"), texts)
    shingle_schema = (
        "doc_id LONG, component LONG, shingle LONG, share DOUBLE, unit DOUBLE"
    )
    shingles = map_blocks(labelled_texts, explode_shingles, shingle_schema)
    overlap_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("crosses")
    )
    return (
        lookup(shingles, overlap_flags.filter("crosses"), ["shingle"], "left_semi")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("crossing"),
            F.sum("share").alias("reach"),
            F.max("unit").alias("unit"),
            F.sum(col("share") - col("unit")).alias("repeats"),
        )
        .filter(col("reach") >= rule.threshold - _EPSILON)
    )


def _prune_by_overlap_bound(members: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Drop members with too few cross-component shingles to match any text in their group.

    Applies the bound from ``similarity_bounds``, using the maximum possible overlap on each side.
    """
    limits = members.groupBy("leader").agg(
        *(F.max(name).alias(f"top_{name}") for name in ("reach", "unit", "repeats"))
    )
    max_other_overlap = least(
        "top_reach", col("top_repeats") + col("crossing") * col("top_unit")
    )
    feasible = (1 / col("reach") + 1 / max_other_overlap - 1) * (
        rule.threshold - 2 * _EPSILON
    ) <= 1
    return (
        lookup(members, limits, ["leader"], "inner")
        .filter(feasible)
        .select("leader", "doc_id", "size", "component")
    )


def _build_group_tiles(members: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Build a tile for each pair of blocks in an unresolved group, unless both belong to its main component."""
    in_main = col("component") == col("main")
    n_rest = col("rest_blocks")
    n_main = col("main_blocks")
    id_hash = xxhash64("doc_id")
    assigned = lookup(
        members, _find_unresolved_groups(members, rule), ["leader"], "inner"
    ).select(
        "*",
        when(in_main, n_rest + pmod(id_hash, n_main))
        .otherwise(pmod(id_hash, n_rest))
        .alias("block"),
        explode(
            sequence(lit(0), when(in_main, n_rest).otherwise(n_rest + n_main) - 1)
        ).alias("partner"),
    )
    return assigned.select(
        xxhash64(
            "leader", least("block", "partner"), greatest("block", "partner")
        ).alias("tile"),
        "doc_id",
        "component",
        (col("block") <= col("partner")).alias("is_left"),
        (col("block") >= col("partner")).alias("is_right"),
    )


def _verify(tiles: DataFrame, texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Return enough edges to connect all components that have matching texts on opposite sides of a tile."""

    def verify_block(block: pa.RecordBatch) -> Columns:
        shingles = Shingles.of(block["text"], rule.shingle_words)
        components = block["component"].to_numpy().copy()
        side_masks = [
            block[name].to_numpy(zero_copy_only=False)
            for name in ("is_left", "is_right")
        ]
        edges = []
        for start, size in zip(*find_runs(block["tile"].to_numpy())):
            left, right = (
                start + np.flatnonzero(mask[start : start + size])
                for mask in side_masks
            )
            edges += _merge_components(
                shingles, components, left, right, rule.threshold - _EPSILON
            )
        return {
            "one": [edge[0] for edge in edges],
            "other": [edge[1] for edge in edges],
        }

    return map_groups(
        tiles.join(texts, "doc_id"),
        "tile",
        verify_block,
        "one LONG, other LONG",
        BLOCK_BYTES,
    )


def _merge_components(
    shingles: Shingles,
    components: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> list[tuple[int, int]]:
    """Merge the ``components`` of matching left and right texts in place, and return the (source, target) merges."""
    is_candidate = (
        similarity_bounds(shingles.take(left), shingles.take(right)) >= threshold
    )
    merges = []
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        i = left[row]
        for j in right[is_candidate[row] & (components[right] != components[i])]:
            if (
                components[i] != components[j]
                and similarity(shingles, i, j) >= threshold
            ):
                target, source = sorted((int(components[i]), int(components[j])))
                components[components == source] = target
                merges.append((source, target))
    return merges
