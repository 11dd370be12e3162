"""Distributed connected components for graphs of any size.

Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which converge in few iterations even on long chains. Each step is an aggregation
and a join, so a high-degree node or large component is never collected into a single task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.joins import skew_safe_join
from depotflow.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges from `node` to a smaller `parent`.

    The minimum node is the component's root and has no row of its own.
    """
    edges = edges.select("node", "parent")
    while True:
        edges = materialize(edges.distinct().mapInArrow(_compress_paths, edges.schema))
        if _has_converged(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _with_lowest_parent(edges: DataFrame, node_col: str) -> DataFrame:
    """Add `lowest`: the minimum parent of the node in `node_col`, or null if it has none."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    return skew_safe_join(
        edges, min_parents.withColumnRenamed("node", node_col), [node_col]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    return _with_lowest_parent(edges, "parent").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _with_lowest_parent(edges, "node").select(
        child.alias("node"), F.col("lowest").alias("parent")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link nodes to their minimum root with union-find per Arrow batch, to reduce iterations."""
    for batch in batches:
        parents = {}
        for node, parent in zip(*batch.to_pydict().values(), strict=True):
            min_root, max_root = sorted(
                (_find_root(parents, node), _find_root(parents, parent))
            )
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        roots = [_find_root(parents, node) for node in nodes]
        yield pa.record_batch([nodes, roots], schema=batch.schema)


def _find_root(parents: dict, node: str | int) -> str | int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
