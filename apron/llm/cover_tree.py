"""Cover tree construction and dual-tree traversal for bounded batches of unit vectors.

The metric is angular distance. Level k has covering radius pi / 2^k, sibling centres are
separated by more than that radius, and each node shares its centre with its first child.
"""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from apron.llm.batches import concat_ranges, find_run_boundaries
from apron.llm.disjoint_sets import DisjointSets

# Margin for angle rounding error, so bounds never accept or prune a pair near the threshold.
TOLERANCE = 1e-6

_LEAF_SIZE = 32
_DOT_PRODUCTS_PER_BLOCK = 1 << 20


class CoverTree(NamedTuple):
    """Array-backed cover tree. Each node spans ``size`` points from ``start``, centre first.

    Node 0 is the root. ``radius`` is the angle to a node's furthest point, and its children are
    the ``child_count`` nodes starting at ``first_child``. A leaf lists itself as its only child.
    """

    vectors: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    def children(self, node: int) -> np.ndarray:
        return self.first_child[node] + np.arange(self.child_count[node])

    def points(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return concat_ranges(self.start[nodes], self.size[nodes])

    def to_bytes(self) -> bytes:
        np.savez(stream := io.BytesIO(), **self._asdict())
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "CoverTree":
        return cls(**np.load(io.BytesIO(serialized)))


def cosine_to_angle(cosine: np.ndarray | float) -> np.ndarray:
    """Convert a cosine to radians, clipping to [-1, 1] to guard against rounding error."""
    return np.arccos(np.clip(cosine, -1, 1))


def assign_centres(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Return each vector's centre index, greedily making every uncovered vector a new centre."""
    assignments = np.full(len(vectors), -1)
    min_cosine = np.cos(radius)
    for index, vector in enumerate(vectors):
        if assignments[index] < 0:
            remaining = assignments[index:]
            remaining[(remaining < 0) & (vectors[index:] @ vector >= min_cosine)] = (
                index
            )
            remaining[0] = index
    return assignments


def build(vectors: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> CoverTree:
    """Build a cover tree top-down, skipping levels at which a node would not split."""
    order = np.arange(len(vectors))
    start = [0]
    size = [len(vectors)]
    radius = [cosine_to_angle((vectors @ vectors[0]).min())]
    children = []
    while (node := len(children)) < len(start):
        if size[node] <= _LEAF_SIZE or radius[node] <= 4 * TOLERANCE:
            children.append((node, 1))
            continue
        members = order[start[node] : start[node] + size[node]]
        level = np.floor(np.log2(np.pi / (radius[node] - TOLERANCE))) + 1
        assignments = assign_centres(vectors[members], np.pi / 2**level)
        cosines = np.einsum("ij,ij->i", vectors[members], vectors[members[assignments]])
        sort_order = np.argsort(assignments, kind="stable")
        bounds = find_run_boundaries(assignments[sort_order])
        members[:] = members[sort_order]
        children.append((len(start), len(bounds) - 1))
        start.extend(start[node] + bounds[:-1])
        size.extend(np.diff(bounds))
        radius.extend(
            cosine_to_angle(np.minimum.reduceat(cosines[sort_order], bounds[:-1]))
        )
    node_arrays = map(np.array, (start, size, radius, *zip(*children)))
    return CoverTree(vectors[order], ids[order], weights[order], *node_arrays)


class DualTreeTraversal:
    """Aggregates all left-right point pairs with cosine similarity of at least ``min_cosine``.

    Points are indexed across both trees, left first. ``linked_weight`` holds the total weight of
    each point's matches in the other tree, and ``components`` tracks the connected components.
    """

    def __init__(self, left: CoverTree, right: CoverTree, min_cosine: float) -> None:
        self._left, self._right = left, right
        self._min_cosine = min_cosine
        self._reach = float(cosine_to_angle(min_cosine))
        self.linked_weight = np.zeros(len(left.ids) + len(right.ids), np.int64)
        self.components = DisjointSets(len(self.linked_weight))
        stack = [(0, 0)]
        while stack:
            stack.extend(self._visit(*stack.pop()))

    def _visit(self, a: int, b: int) -> Iterator[tuple[int, int]]:
        """Process left node ``a`` and right node ``b``, yielding the child pairs still to visit."""
        left, right = self._left, self._right
        distance = cosine_to_angle(
            left.vectors[left.start[a]] @ right.vectors[right.start[b]]
        )
        if distance + left.radius[a] + right.radius[b] <= self._reach - TOLERANCE:
            self._link_all(left.points([a]), right.points([b]))
            return
        right_nodes = right.children(b)
        right_balls = self._balls(right, right_nodes, 1)
        right_internal = right.child_count[right_nodes] > 1
        for left_nodes in _iter_row_blocks(left.children(a), len(right_nodes)):
            overlaps = self._balls(left, left_nodes, -1) @ right_balls.T >= 0
            left_internal = left.child_count[left_nodes] > 1
            self._compare(
                left_nodes[~left_internal], right_nodes, overlaps[~left_internal]
            )
            left_nodes = left_nodes[left_internal]
            overlaps = overlaps[left_internal]
            self._compare(
                left_nodes, right_nodes[~right_internal], overlaps[:, ~right_internal]
            )
            rows, cols = np.nonzero(overlaps & right_internal)
            yield from zip(left_nodes[rows], right_nodes[cols])

    def _balls(self, tree: CoverTree, nodes: np.ndarray, sign: int) -> np.ndarray:
        """Encode bounding balls so that a negative left-right dot product rules out any match.

        Both radii are expanded by half the threshold angle. The balls are then disjoint if the
        cosine of their centres is below cos(r + s) = cos r cos s - sin r sin s, which is encoded
        in two extra coordinates. A ball covering a hemisphere or more is zeroed and never pruned.
        """
        expanded_radii = tree.radius[nodes] + self._reach / 2 + TOLERANCE
        centres = tree.vectors[tree.start[nodes]]
        balls = np.column_stack(
            [centres, sign * np.cos(expanded_radii), np.sin(expanded_radii)]
        )
        balls[expanded_radii >= np.pi / 2] = 0
        return balls

    def _compare(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray, overlaps: np.ndarray
    ) -> None:
        """Compare the points of nodes that overlap any opposite node and record the matches."""
        if not overlaps.any():
            return
        left, right = self._left, self._right
        right_points = right.points(right_nodes[overlaps.any(axis=0)])
        right_vectors = right.vectors[right_points].T
        for left_points in _iter_row_blocks(
            left.points(left_nodes[overlaps.any(axis=1)]), len(right_points)
        ):
            rows, cols = np.nonzero(
                left.vectors[left_points] @ right_vectors >= self._min_cosine
            )
            left_matches = left_points[rows]
            right_matches = right_points[cols]
            np.add.at(self.linked_weight, left_matches, right.weights[right_matches])
            np.add.at(
                self.linked_weight,
                len(left.ids) + right_matches,
                left.weights[left_matches],
            )
            self.components.union(left_matches, len(left.ids) + right_matches)

    def _link_all(self, left_points: np.ndarray, right_points: np.ndarray) -> None:
        right_global_idx = len(self._left.ids) + right_points
        self.linked_weight[left_points] += self._right.weights[right_points].sum()
        self.linked_weight[right_global_idx] += self._left.weights[left_points].sum()
        self.components.union(
            left_points[0], np.concatenate([left_points, right_global_idx])
        )


def _iter_row_blocks(rows: np.ndarray, num_columns: int) -> Iterator[np.ndarray]:
    block_size = max(_DOT_PRODUCTS_PER_BLOCK // num_columns, 1)
    return (
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    )
