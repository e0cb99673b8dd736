"""Vectorized Burkhard-Keller trees over 64-bit fingerprints, stored as flat arrays.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at
distance d from a node can only match in the subtrees keyed d - radius to d + radius.

Each tree is stored as fingerprints in breadth-first order. A node's `edge` is `NUM_EDGE_KEYS` times
its parent's position, plus its key. The root's edge is 0, and edges are sorted within each tree.
"""

from collections.abc import Iterator

import numpy as np

from fitloom.llm.batches import ranges

NUM_EDGE_KEYS = 65
_MAX_FRONTIER = 2**16


def build_trees(
    fingerprints: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one tree per non-empty slice of distinct fingerprints and return `(nodes, edges)`."""
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    nodes = fingerprints.copy()
    edges = np.zeros(len(fingerprints), np.int64)
    tree_sizes = np.ones(len(fingerprints), np.int64)

    pending = np.flatnonzero(np.arange(len(roots)) != roots)
    parents = roots[pending]
    while len(pending):
        keys = NUM_EDGE_KEYS * parents + np.bitwise_count(
            fingerprints[pending] ^ nodes[parents]
        )
        unique_keys, first_idx, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        root = roots[pending[first_idx]]
        positions = (
            root + tree_sizes[root] + np.arange(len(root)) - root.searchsorted(root)
        )
        nodes[positions], edges[positions] = (
            fingerprints[pending[first_idx]],
            unique_keys - NUM_EDGE_KEYS * root,
        )
        np.add.at(tree_sizes, root, 1)
        pending = np.delete(pending, first_idx)
        parents = np.delete(positions[inverse], first_idx)
    return nodes, edges


def search_trees(
    nodes: np.ndarray,
    edges: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    tree_indices: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each query's tree and yield the `(query, node)` indices of matches within `radius`.

    Matches are yielded in batches, so memory stays bounded even if every pair matches.
    """
    keys = edges + NUM_EDGE_KEYS * np.repeat(offsets[:-1], np.diff(offsets))
    frontiers = [(np.arange(len(queries)), offsets[tree_indices])]
    while frontiers:
        query_idx, node_idx = frontiers.pop()
        if len(query_idx) > _MAX_FRONTIER:
            frontiers += zip(np.array_split(query_idx, 2), np.array_split(node_idx, 2))
        elif len(query_idx):
            distance = np.bitwise_count(queries[query_idx] ^ nodes[node_idx]).astype(
                np.int64
            )
            yield query_idx[distance <= radius], node_idx[distance <= radius]
            start = keys.searchsorted(
                NUM_EDGE_KEYS * node_idx + np.maximum(distance - radius, 1)
            )
            end = keys.searchsorted(
                NUM_EDGE_KEYS * node_idx
                + np.minimum(distance + radius + 1, NUM_EDGE_KEYS)
            )
            frontier_idx, child_idx = ranges(start, end - start)
            frontiers.append((query_idx[frontier_idx], child_idx))
