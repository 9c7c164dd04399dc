"""Cover trees over unit vectors (Beygelzimer, Kakade and Langford, 2006) and dual-tree traversal.

Distances are Euclidean, which for unit vectors is sqrt(2 - 2 * cosine).
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from coachlake.llm.arrays import concat_ranges

# Distances derived from cosines lose precision near 0, so bounds allow for this much error.
DISTANCE_TOLERANCE = 1e-6


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree(NamedTuple):
    """A cover tree stored as flat arrays, with the root at index 0.

    Node n covers `size[n]` points starting at `start[n]`. The first is its centre, and all lie
    within `radius[n]` of it. The node has `children[n]` children, indexed from `first_child[n]`.
    A leaf holds one point and is treated as its own only child. `vectors`, `ids` and `weights` hold
    the original inputs, in the same order as `points`.
    """

    points: np.ndarray
    vectors: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, ids: np.ndarray, weights: np.ndarray
    ) -> CoverTree:
        """Normalize and index one or more vectors, all of which must be finite and non-zero.

        The root covers the unit sphere with radius 2, and the radius halves at each level. A node
        shares its centre with its first child (nesting), every point is within the level's radius
        of its centre (covering), and sibling centres are more than that radius apart (separation).
        """
        points = _normalize_vectors(vectors)
        cosines = points @ points.T
        order, nodes = np.empty(len(points), np.intp), []
        queue = [(np.arange(len(points)), 0)]
        for node_index, (members, start) in enumerate(queue):
            if len(members) == 1:
                order[start] = members[0]
                nodes.append((start, 1, 0.0, node_index, 1))
                continue
            radius = float(cosine_to_distance(cosines[members[0], members].min()))
            clusters = _greedy_cover(cosines, members, radius)
            nodes.append((start, len(members), radius, len(queue), len(clusters)))
            for cluster in clusters:
                queue.append((cluster, start))
                start += len(cluster)
        point_arrays = (values[order] for values in (points, vectors, ids, weights))
        return cls(*point_arrays, *map(np.array, zip(*nodes)))

    def children_of(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.children[nodes])

    def points_of(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.start[nodes], self.size[nodes])

    def to_bytes(self) -> bytes:
        """Serialize all fields except `points`, which is derived from `vectors` and often twice as large."""
        buffer = io.BytesIO()
        for array in self[1:]:
            np.save(buffer, array)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        buffer = io.BytesIO(data)
        vectors, *other_fields = (np.load(buffer) for _ in cls._fields[1:])
        return cls(_normalize_vectors(vectors), vectors, *other_fields)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return float64 unit vectors, rescaling first to avoid overflow when computing the norm."""
    points = vectors.astype(np.float64)
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _greedy_cover(
    cosines: np.ndarray, members: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Split points greedily at the first level whose radius no longer covers them all."""
    if radius < DISTANCE_TOLERANCE:
        return list(members[:, None])
    level_radius = 2.0 ** (np.ceil(np.log2(radius - DISTANCE_TOLERANCE / 2)) - 1)
    min_cosine, clusters = 1 - level_radius**2 / 2, []
    while len(members):
        is_covered = cosines[members[0], members] >= min_cosine
        is_covered[0] = True
        clusters.append(members[is_covered])
        members = members[~is_covered]
    return clusters


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs that cover each point pair with cosine >= `threshold` exactly once.

    Both trees are traversed together. A node pair is pruned if its centre distance exceeds the
    distance threshold plus both radii. It is emitted without further descent if that distance is
    within the threshold minus both radii, so dense clusters are never expanded into point pairs.
    """
    max_distance = cosine_to_distance(threshold)
    root = np.zeros(1, np.intp)
    stack = [(root, root)]
    while stack:
        a, b = stack.pop()
        cosines = left.points[left.start[a]] @ right.points[right.start[b]].T
        search_radius = left.radius[a] + max_distance + DISTANCE_TOLERANCE
        rows, columns = np.nonzero(
            cosine_to_distance(cosines) - right.radius[b] <= search_radius[:, None]
        )
        a = a[rows]
        b = b[columns]
        cosines = cosines[rows, columns]

        is_leaf_pair = (left.size[a] == 1) & (right.size[b] == 1)
        upper_bound = cosine_to_distance(cosines) + left.radius[a] + right.radius[b]
        all_match = np.where(
            is_leaf_pair,
            cosines >= threshold,
            upper_bound <= max_distance - DISTANCE_TOLERANCE,
        )
        if all_match.any():
            yield a[all_match], b[all_match]
        needs_descent = ~(is_leaf_pair | all_match)
        nodes, group_starts = np.unique(a[needs_descent], return_index=True)
        for node, candidates in zip(
            nodes[:, None], np.split(b[needs_descent], group_starts[1:])
        ):
            stack.append((left.children_of(node), right.children_of(candidates)))
