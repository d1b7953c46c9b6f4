"""Lattice of all segmentations of words into vocabulary pieces, summed by the forward algorithm.

Words are UTF-8 bytes and every single byte is a piece, so each word has at least one segmentation.
Processing is vectorized across the words of a batch, one byte position at a time.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from apron.llm.batches import to_byte_buffer, lengths_to_offsets, concat_ranges

# Longer words are scored in parts of about this size, which bounds the number of iterations.
_PART_BYTES = 1024


class PieceTrie:
    """A vocabulary trie in which the n-th transition in sorted order leads to node n + 1."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(sorted_prefixes)}
        self.size = len(pieces)
        self.longest = len(sorted_prefixes[-1])
        self._steps = np.array(
            [256 * node_ids[path[:-1]] + path[-1] for path in sorted_prefixes[1:]]
        )
        self.piece_at = np.full(len(sorted_prefixes), -1)
        self.piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def follow(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the nodes that have a child for their next byte, and those children."""
        transitions = 256 * nodes + next_bytes
        indices = np.searchsorted(self._steps, transitions)
        has_child = self._steps.take(indices, mode="clip") == transitions
        return has_child, indices[has_child] + 1

    def furthest_ends(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the end offset of the longest piece that matches at each start offset."""
        ends = starts.copy()
        active = np.arange(len(starts))
        nodes, length = np.zeros_like(active), 0
        while len(active):
            has_child, nodes = self.follow(nodes, data[starts[active] + length])
            active, length = active[has_child], length + 1
            matched = active[self.piece_at[nodes] >= 0]
            ends[matched] = starts[matched] + length
            has_next_byte = starts[active] + length < len(data)
            active = active[has_next_byte]
            nodes = nodes[has_next_byte]
        return ends


class _Edges(NamedTuple):
    """Edges for pieces with the same length and start position, at most one per part."""

    starts: np.ndarray
    length: int
    pieces: np.ndarray


class Lattice:
    """Segmentation lattice for a batch of words: states are byte boundaries, edges are pieces."""

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = to_byte_buffer(words)
        part_counts = -(-np.diff(offsets) // _PART_BYTES)
        self._words = len(words)
        self._word_of = np.repeat(np.arange(len(words)), part_counts)
        offsets_in_word = _PART_BYTES * concat_ranges(
            np.zeros_like(part_counts), part_counts
        )
        bounds = np.append(offsets[self._word_of] + offsets_in_word, len(data))
        cut_indices = np.flatnonzero(offsets_in_word)
        bounds[cut_indices] = _align_cuts_to_pieces(trie, data, bounds[cut_indices])
        state_offsets = lengths_to_offsets(np.diff(bounds) + 1)
        self._states = state_offsets[-1]
        self._first = state_offsets[:-1]
        self._last = state_offsets[1:] - 1
        self._edges = list(self._find_edges(trie, data, bounds))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        part_log_likelihoods = self._forward(log_probabilities)[self._last]
        return np.bincount(self._word_of, part_log_likelihoods, minlength=self._words)

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by forward-backward, given word frequencies ``weights``."""
        log_alpha = self._forward(log_probabilities)
        log_beta = np.full(self._states, -np.inf)
        log_beta[self._last] = np.log(weights[self._word_of]) - log_alpha[self._last]
        counts = np.zeros(len(log_probabilities))
        for starts, length, pieces in reversed(self._edges):
            suffix_scores = log_probabilities[pieces] + log_beta[starts + length]
            np.add.at(counts, pieces, np.exp(log_alpha[starts] + suffix_scores))
            log_beta[starts] = np.logaddexp(log_beta[starts], suffix_scores)
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        log_alpha = np.full(self._states, -np.inf)
        log_alpha[self._first] = 0
        for starts, length, pieces in self._edges:
            ends = starts + length
            log_alpha[ends] = np.logaddexp(
                log_alpha[ends], log_alpha[starts] + log_probabilities[pieces]
            )
        return log_alpha

    def _find_edges(
        self, trie: PieceTrie, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[_Edges]:
        """Yield edges by traversing the trie from every position, in ascending order."""
        sizes = np.diff(bounds)
        unfinished = np.arange(len(bounds) - 1)
        for position in range(sizes.max(initial=0)):
            parts = unfinished = unfinished[sizes[unfinished] > position]
            nodes, end = np.zeros_like(parts), position
            while len(parts):
                has_child, nodes = trie.follow(nodes, data[bounds[parts] + end])
                parts = parts[has_child]
                end = end + 1
                pieces = trie.piece_at[nodes]
                if (is_piece := pieces >= 0).any():
                    starts = self._first[parts[is_piece]] + position
                    yield _Edges(starts, end - position, pieces[is_piece])
                has_next_byte = sizes[parts] > end
                parts = parts[has_next_byte]
                nodes = nodes[has_next_byte]


def _align_cuts_to_pieces(
    trie: PieceTrie, data: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    """Move each cut point in a long word back to the nearest boundary that no piece spans.

    Every segmentation includes such a boundary, so the product of the parts' likelihoods is exact.
    If the preceding half part has none, as in a run of one letter, the cut point is unchanged and
    the segmentations that span it are excluded.
    """
    starts = cuts[:, None] - np.arange(_PART_BYTES // 2, 0, -1)
    ends = trie.furthest_ends(data, starts.ravel()).reshape(starts.shape)
    is_boundary = np.maximum.accumulate(ends, axis=1) <= starts + 1
    is_boundary[:, : trie.longest] = False
    return np.where(
        is_boundary.any(axis=1), ((starts + 1) * is_boundary).max(axis=1), cuts
    )
