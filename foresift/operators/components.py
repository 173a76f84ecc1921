"""Connected components using the star contraction algorithm of Kiveris et al. (2014).

Edges point from a ``node`` to a smaller ``parent``. Large-star and small-star steps alternate
until every component is a star centred on its smallest node. Even a long chain converges in a
logarithmic number of iterations.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.operators.joins import join_skewed
from foresift.session import materialize

BATCHES_PER_CONTRACTION = 100
EDGES_PER_TASK = 500_000


def union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run union-find over the 2 x N array ``edges`` and return each node's smallest connected node.

    ``roots`` holds each node's root before these edges are added; an isolated node is its own root.
    """
    edges, roots = roots[edges], roots.copy()
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _contract_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, in bounded chunks, preserving connectivity."""
    while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        node_ids, node_indices = np.unique(
            np.concatenate(edges.columns), return_inverse=True
        )
        roots = union_components(np.arange(len(node_ids)), node_indices.reshape(2, -1))
        is_child = roots != np.arange(len(node_ids))
        yield pa.record_batch(
            [node_ids[is_child], node_ids[roots[is_child]]], edges.schema
        )


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest parent (``lowest``), ``n_parents`` and ``degree``."""
    endpoints_df = edges.unionByName(
        edges.select(F.col("parent").alias("node")), allowMissingColumns=True
    )
    return endpoints_df.groupBy("node").agg(
        F.min("parent").alias("lowest"),
        F.count("parent").alias("n_parents"),
        F.count("*").alias("degree"),
    )


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    """Link each node to its parent's smallest parent, if there is one (large-star step)."""
    parent_stats_df = _aggregate_neighbours(edges).withColumnRenamed("node", "parent")
    joined_df = join_skewed(edges, parent_stats_df, ["parent"], "degree")
    return joined_df.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent (small-star step)."""
    joined_df = join_skewed(edges, _aggregate_neighbours(edges), ["node"], "degree")
    node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(node.alias("node"), F.col("lowest").alias("parent"))


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in an edge list to its ``component``, identified by its smallest node.

    The smallest node of each component is omitted from the result.
    """
    edges = df.select(F.greatest(src_col, dst_col), F.least(src_col, dst_col)).toDF(
        "node", "parent"
    )
    edges = materialize(edges)
    # Larger partitions contract more edges locally, leaving fewer shuffle iterations.
    n_partitions = 1 + edges.count() // EDGES_PER_TASK
    is_unconverged = (F.col("n_parents") > 0) & (F.col("degree") > 1)
    while True:
        coalesced_df = edges.distinct().coalesce(n_partitions)
        edges = materialize(coalesced_df.mapInArrow(_contract_locally, edges.schema))
        if _aggregate_neighbours(edges).filter(is_unconverged).isEmpty():
            return edges.withColumnRenamed("parent", "component")
        edges = _link_to_min_parent(materialize(_link_to_grandparents(edges)))
