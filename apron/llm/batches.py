"""Vectorized operations on the Arrow batches that Spark passes to a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class EncodedWords(NamedTuple):
    """Flattened, dictionary-encoded words. ``text_of`` holds each word's source text index."""

    vocabulary: pa.Array
    codes: np.ndarray
    text_of: np.ndarray


def slice_batches(
    batches: Iterable[pa.Array], target_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split arrays at row boundaries into slices of about ``target_size`` bytes or list elements.

    Memory usage then depends on the target size and the longest row, not on Spark's batch size.
    """
    for batch in batches:
        is_list = pa.types.is_list(batch.type) or pa.types.is_large_list(batch.type)
        lengths = pc.list_value_length(batch) if is_list else pc.binary_length(batch)
        slice_ids = (
            np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // target_size
        )
        boundaries = find_run_boundaries(slice_ids)
        for start, stop in zip(boundaries[:-1], boundaries[1:]):
            yield batch.slice(start, stop - start)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffer(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's byte buffer and row offsets, treating nulls as empty."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer and row byte offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts on ASCII whitespace. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).cast(pa.int32())
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), text_indices.to_numpy()
    )


def hash_words(words: EncodedWords) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across processes."""
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[words.codes]


def extend_hashes(
    prefix_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each word sequence after appending its next word."""
    mixed = prefix_hashes * _GOLDEN_GAMMA + next_word_hashes
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))
