"""Task-local connected components, so a task emits one edge per item instead of one per pair."""

import numpy as np


class DisjointSets:
    """Union-find over items indexed from 0. ``root`` maps each to the smallest item in its set."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def union(self, left: np.ndarray | int, right: np.ndarray) -> None:
        """Merge the sets containing the endpoints of each edge in a batch."""
        left, right = np.broadcast_arrays(self.root[left], self.root[right])
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents
            left, right = self.root[left], self.root[right]
