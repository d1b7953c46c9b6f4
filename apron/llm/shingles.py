"""Shingle sets, bottom-k sketches, and near-duplicate detection within a bounded group of texts."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from apron.llm.batches import (
    extend_hashes,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    split_words,
    hash_words,
)
from apron.llm.disjoint_sets import DisjointSets


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of consecutive words per shingle, after ASCII lowercasing. A shorter
            text yields a single shingle, and a text with no words yields an empty set.
        min_percent: Minimum Jaccard similarity, as a percentage, for two sets to be linked.
        sketch_size: Number of smallest hash values kept per set (the k in bottom-k).
        miss_chance: False negative probability of the sketch filter for a pair exactly at the
            threshold. It is much lower for more similar pairs and for pairs with few shingles.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be in (0, 100]"
            )
        if self.min_agreement < 1:
            raise ValueError(
                "The sketch is too small for this threshold and miss chance"
            )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of shared values in a full union sketch for a pair to be verified.

        Each value is shared with probability equal to the similarity, so this is a binomial tail.
        """
        k, p = self.sketch_size, self.min_percent / 100
        pmf = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes, sorted so that the first k form its sketch."""
    return [
        hashes
        for batch in slice_batches([texts])
        for hashes in _hash_shingles(batch, shingle_words)
    ]


def link_similar_texts(
    texts: pa.Array, num_probes: int, components: DisjointSets, config: SimilarityConfig
) -> None:
    """Union each of the first ``num_probes`` texts with later near-duplicates in ``components``.

    Already connected pairs are skipped, so a cluster of near-duplicates costs one comparison per
    text. Other pairs are filtered by set size, then by union sketch, then by exact similarity.
    """
    shingle_sets = compute_shingle_sets(texts, config.shingle_words)
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    offsets = lengths_to_offsets(sizes)
    min_percent = config.min_percent
    # Map hashes to dense, order-preserving codes so that a boolean mask can represent a set.
    unique_hashes, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    positions = np.arange(config.sketch_size)
    sketch_codes = codes.take(offsets[:-1, None] + positions, mode="clip")
    sketches = np.where(positions < sizes[:, None], sketch_codes, len(unique_hashes))
    in_probe = np.zeros(len(unique_hashes) + 1, bool)

    for probe, size in enumerate(sizes[:num_probes]):
        size_mask = 100 * np.minimum(sizes, size) >= min_percent * np.maximum(
            sizes, size
        )
        candidates = probe + np.flatnonzero(
            (size_mask & (components.root != components.root[probe]))[probe:]
        )
        if not len(candidates):
            continue
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = True
        min_overlap = min(config.min_agreement, math.ceil(min_percent * size / 100))
        candidates = candidates[
            np.count_nonzero(in_probe[sketches[candidates]], axis=1) >= min_overlap
        ]
        candidates = candidates[
            _count_sketch_overlap(sketches[probe], sketches[candidates], in_probe)
            >= min_overlap
        ]
        matches = in_probe[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
        overlap = np.diff(
            lengths_to_offsets(matches)[lengths_to_offsets(sizes[candidates])]
        )
        components.union(
            probe,
            candidates[
                100 * overlap >= min_percent * (size + sizes[candidates] - overlap)
            ],
        )
        in_probe[probe_codes] = False


def _count_sketch_overlap(
    sketch: np.ndarray, candidates: np.ndarray, in_probe: np.ndarray
) -> np.ndarray:
    """Count the shared values in the bottom-k union of ``sketch`` and each candidate sketch."""
    in_both = in_probe[candidates]
    num_smaller = np.arange(len(sketch)) + np.searchsorted(sketch, candidates)
    rank_in_union = num_smaller - (np.cumsum(in_both, axis=1) - in_both)
    return np.count_nonzero(in_both & (rank_in_union < len(sketch)), axis=1)


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(np.bincount(words.text_of, minlength=len(texts)))
    word_hashes = hash_words(words)
    has_previous_word = np.diff(words.text_of, prepend=-1) == 0
    # Hash the shingle ending at each word, or the text prefix if it is shorter than a shingle.
    hashes = np.zeros_like(word_hashes)
    for _ in range(shingle_words):
        hashes = extend_hashes(np.roll(hashes, 1) * has_previous_word, word_hashes)

    def get_unique_hashes(start: int, stop: int) -> np.ndarray:
        first = max(start, min(start + shingle_words, stop) - 1)
        values = np.sort(hashes[first:stop].view(np.int64))
        return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])

    return list(map(get_unique_hashes, offsets[:-1].tolist(), offsets[1:].tolist()))
