"""Vectorized BK-trees over 64-bit fingerprints, with many trees stored in the same flat arrays.

A node has at most one child per Hamming distance, and that child's entire subtree is at that
distance from the node. By the triangle inequality, a query at distance d from a node can only have
neighbours under the edges labelled d - radius to d + radius.
"""

from collections.abc import Iterator

import numpy as np

# Edges are keyed by node * _MAX_EDGES_PER_NODE + distance.
_MAX_EDGES_PER_NODE = 65


def build_bk_trees(nodes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return each node's parent index, given its tree's root index. A root is its own parent."""
    parents = roots.astype(np.int64)
    pending = np.flatnonzero(parents != np.arange(len(nodes)))
    while len(pending):
        current_parents = parents[pending]
        edge_keys = current_parents * _MAX_EDGES_PER_NODE + _hamming_distance(
            nodes[pending], nodes[current_parents]
        )
        _, first_indices, inverse_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        # The first node on each edge becomes the child; the rest are inserted into its subtree.
        children = pending[first_indices][inverse_indices]
        pending, children = pending[pending != children], children[pending != children]
        parents[pending] = children
    return parents


def search(
    nodes: np.ndarray,
    parents: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search from each query's root, yielding the (queries, nodes) within `radius` at each level."""
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    edge_keys = parents[children] * _MAX_EDGES_PER_NODE + _hamming_distance(
        nodes[children], nodes[parents[children]]
    )
    order = np.argsort(edge_keys)
    edge_keys = edge_keys[order]
    children = children[order]
    frontier = roots.astype(np.int64)
    while len(frontier):
        distance = _hamming_distance(queries, nodes[frontier])
        yield queries[distance <= radius], nodes[frontier[distance <= radius]]
        starts = np.searchsorted(
            edge_keys, frontier * _MAX_EDGES_PER_NODE + np.maximum(distance - radius, 0)
        )
        ends = np.searchsorted(
            edge_keys,
            frontier * _MAX_EDGES_PER_NODE
            + np.minimum(distance + radius + 1, _MAX_EDGES_PER_NODE),
        )
        fanouts = ends - starts
        queries = np.repeat(queries, fanouts)
        frontier = children[
            np.repeat(ends - np.cumsum(fanouts), fanouts) + np.arange(len(queries))
        ]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
