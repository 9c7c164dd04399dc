"""A BK-tree over 64-bit fingerprints under the Hamming distance (Burkhard and Keller, 1973)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from coachlake.llm.arrays import concat_ranges

# A node has at most one child for each Hamming distance from 0 to 64.
_NUM_DISTANCES = 65


class BKTree(NamedTuple):
    """An array-backed BK-tree with nodes in breadth-first order.

    `edges[n]` is parent index * 65 + the distance from node n to its parent. The edges are sorted,
    so a node's children within a distance range are contiguous.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build the tree level by level from a non-empty array of signed 64-bit fingerprints."""
        pending = np.unique(fingerprints)
        values = pending[:1]
        edges = np.array([-1])
        pending = pending[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + _hamming_distance(
                pending, values[parents]
            )
            new_edges, first_idx, child_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(values) + child_idx, first_idx)
            values = np.append(values, pending[first_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_idx)
        return cls(values, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, stored fingerprint) pairs within Hamming distance `radius`.

        By the triangle inequality, a query at distance d from a node can only match in subtrees
        with edge distances from d - radius to d + radius, so all others are pruned.
        """
        matched_queries = [queries[:0]]
        matched_values = [queries[:0]]
        nodes = np.zeros(len(queries), np.int64)
        while len(queries):
            distance = _hamming_distance(queries, self.values[nodes])
            is_match = distance <= radius
            matched_queries.append(queries[is_match])
            matched_values.append(self.values[nodes[is_match]])
            min_edge = nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_edge = nodes * _NUM_DISTANCES + np.minimum(
                distance + radius, _NUM_DISTANCES - 1
            )
            first_child = np.searchsorted(self.edges, min_edge)
            num_children = (
                np.searchsorted(self.edges, max_edge, side="right") - first_child
            )
            queries = np.repeat(queries, num_children)
            nodes = concat_ranges(first_child, num_children)
        return np.concatenate(matched_queries), np.concatenate(matched_values)

    def to_bytes(self) -> bytes:
        return np.stack(self).astype("<i8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> BKTree:
        return cls(*np.frombuffer(data, "<i8").reshape(2, -1))


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)
