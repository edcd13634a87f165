"""Connected components of a graph with 64-bit node ids.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length
of the longest path. It never increases the edge count or collects a node's adjacency list, so it
scales to both high-degree nodes and long paths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from tallyhouse import scratch
from tallyhouse.operators.hot_keys import HotKeys, find_hot_keys
from tallyhouse.operators.joins import join_salted


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component.

    Root nodes and isolated nodes have no output row.
    """
    src, dst = map(col, edges.columns)
    directed_edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        directed_edges = scratch.materialize(
            _flatten_batches(directed_edges.distinct())
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        # The large-star step never increases a node's out-degree, so it creates no new hot keys.
        directed_edges = _small_star(
            _large_star(directed_edges), find_hot_keys(directed_edges, "node")
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's own minimum root, if it has one."""
    min_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return (
        join_salted(edges, min_roots, "root", "left")
        .select("node", coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Keep only each node's minimum root, and attach its other roots to that minimum."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return join_salted(edges, min_roots, "node", hot_left=hot_nodes).select(
        child.alias("node"), col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a root of its own."""
    endpoints = edges.select("node", lit(1).alias("roots")).union(
        edges.select("root", lit(0))
    )
    is_unresolved = (F.sum("roots") > 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _flatten_batches(edges: DataFrame) -> DataFrame:
    """Run union-find within each Arrow batch to reduce the number of distributed iterations."""

    # Nested so that it is pickled by value and executors do not need the library installed.
    def run_union_find(batches):
        for batch in batches:
            # Index the nodes in id order; ``endpoints`` holds the two node indices of each edge.
            ids, endpoints = np.unique(
                np.concatenate(batch.columns), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(ids))
            while np.any(root[endpoints[0]] != root[endpoints[1]]):
                # Attach each edge's larger root to its smaller one, then apply path compression.
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while np.any(root != root[root]):
                    root = root[root]
            is_child = root != np.arange(len(ids))
            yield pa.record_batch({"node": ids[is_child], "root": ids[root[is_child]]})

    return edges.mapInArrow(run_union_find, "node bigint, root bigint")
