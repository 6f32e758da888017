"""A Burkhard-Keller tree over 64-bit fingerprints, stored in two flat arrays."""

from typing import NamedTuple

import numpy as np

from tillvoice.llm.arrays import expand_ranges

BITS = 64
_NUM_DISTANCES = BITS + 1


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


class BKTree(NamedTuple):
    """A BK-tree, in which each node has at most one child per Hamming distance.

    Attributes:
        nodes: the fingerprints in breadth-first order.
        edges: ``parent * 65 + distance`` for every node except the root. These are sorted, so a
            node's children within a range of distances are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree level by level from a non-empty array of `fingerprints`."""
        nodes = fingerprints[:1]
        edges = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parent = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_ids = parent * _NUM_DISTANCES + _hamming_distance(
                pending, nodes[parent]
            )
            new_edges, inserted, child = np.unique(
                edge_ids, return_index=True, return_inverse=True
            )
            parent = np.delete(len(nodes) + child, inserted)
            nodes = np.append(nodes, pending[inserted])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, inserted)
        return cls(nodes, edges)

    def within(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """Return one row per (query, node) pair with a Hamming distance of at most `radius`.

        By the triangle inequality, a query at distance d from a node can only have matches in
        the subtrees whose edge distance is between d - radius and d + radius.
        """
        pairs = [np.empty((0, 2), np.int64)]
        node = np.zeros(len(queries), np.int64)
        while len(queries):
            distance = _hamming_distance(queries, self.nodes[node])
            is_match = distance <= radius
            pairs.append(
                np.column_stack([queries[is_match], self.nodes[node[is_match]]])
            )
            min_edge = node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_edge = node * _NUM_DISTANCES + np.minimum(distance + radius, BITS)
            start = np.searchsorted(self.edges, min_edge)
            num_children = np.searchsorted(self.edges, max_edge, side="right") - start
            queries = np.repeat(queries, num_children)
            node = expand_ranges(start, num_children) + 1
        return np.concatenate(pairs)
