"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step uses a partial aggregation before the shuffle and a join that Spark can split under skew, so
no single task receives all edges of a high-degree node. The number of iterations is logarithmic in practice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from tiffin.operators.keys import lookup
from tiffin.storage.scratch import ScratchTables


def connected_components(edges_df: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node ID in its component.

    ``edges_df`` must have two integer columns. The result is backed by a table in ``scratch``.
    """
    src_col, dst_col = edges_df.columns
    edges = edges_df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = scratch.keep(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = scratch.keep(_small_star(_large_star(edges)))
        scratch.release(previous_edges)
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("centre", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return node_stats.filter(
        (col("least") < col("centre")) & (col("degree") > 1)
    ).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup(edges, _min_neighbours(edges), ["node"], "inner")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()
