"""Varint encoding of integer lists (seven data bits per byte) to reduce shuffle size."""

import numpy as np
import pyarrow as pa

from apron.llm.batches import from_byte_buffer, to_byte_buffer, lengths_to_offsets

COUNTED_KEYS_SCHEMA = "low_bits binary, heads binary, large_counts binary"

_CONTINUATION_BIT = 0x80
_LARGE_COUNT = 3
_SIZE_THRESHOLDS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each offset-delimited list of non-negative integers as one binary value."""
    values = values.astype(np.uint64)
    byte_offsets = lengths_to_offsets(
        np.searchsorted(_SIZE_THRESHOLDS, values, side="right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        positions = positions[has_more] + 1
        values = values[has_more] >> np.uint64(7)
    return from_byte_buffer(data, byte_offsets[offsets])


def unpack(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into the original values and offsets."""
    data, offsets = to_byte_buffer(encoded)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    sizes = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.uint64)
    for i in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > i)
        values[pending] = (values[pending] << np.uint64(7)) | (
            data[ends[pending] - i] - _CONTINUATION_BIT
        )
    return values, np.searchsorted(ends, offsets)


def pack_counted_keys(
    keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Encode non-empty lists of ascending hashes and their counts as ``COUNTED_KEYS_SCHEMA``.

    Hashes are delta-encoded. The low 32 bits of each delta are random and stored uncompressed. The
    high bits share a varint, usually one byte, with the count. Large counts are stored separately.
    """
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    headers = (deltas >> np.uint64(32)) * 4 + np.minimum(counts, _LARGE_COUNT).astype(
        np.uint64
    )
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT)
    return {
        "low_bits": from_byte_buffer(deltas.astype("<u4"), 4 * offsets),
        "heads": pack(headers, offsets),
        "large_counts": pack(
            counts[large_indices], np.searchsorted(large_indices, offsets)
        ),
    }


def unpack_counted_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the output of ``pack_counted_keys`` into the original keys, counts and offsets."""
    headers, offsets = unpack(table["heads"].combine_chunks())
    counts = headers & np.uint64(3)
    counts[counts == _LARGE_COUNT] = unpack(table["large_counts"].combine_chunks())[0]
    low_bits = to_byte_buffer(table["low_bits"].combine_chunks())[0].view("<u4")
    deltas = (headers >> np.uint64(2) << np.uint64(32)) | low_bits
    prefix_sums = np.cumsum(deltas)
    base_sums = prefix_sums[offsets[:-1]] - deltas[offsets[:-1]]
    return prefix_sums - np.repeat(base_sums, np.diff(offsets)), counts, offsets
