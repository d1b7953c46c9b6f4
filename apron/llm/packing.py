"""Bucket sequences by length to minimize padding, and batch them within a token budget."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from apron.scratch import materialize

# Row numbering splits each bucket into this many hash partitions, regardless of its size.
_PARTS_PER_BUCKET = 4096
_MAX_BUCKETS = 256


@dataclass(frozen=True)
class BatchShape:
    """Shape constraints for training batches.

    Attributes:
        max_length: Maximum sequence length. Longer documents are split into several sequences.
        buckets: Maximum number of distinct padded lengths.
        token_budget: Maximum number of tokens per batch, including padding.
    """

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self) -> None:
        if not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                "The token budget must hold at least one sequence of max_length"
            )
        if not 1 <= self.buckets <= _MAX_BUCKETS:
            raise ValueError(f"There must be between 1 and {_MAX_BUCKETS} buckets")


def pack_batches(lengths: DataFrame, shape: BatchShape = BatchShape()) -> DataFrame:
    """Assign every token of the documents, given as ``doc_id`` and ``n_tokens``, to a batch.

    Returns one row per sequence: its ``doc_id``, ``token_start`` and ``n_tokens``; its ``bucket``
    and that bucket's ``padded_length``; and its ``batch_id`` and ``slot``. Batch ids are contiguous
    from 0, and only the last batch of each bucket may be partial. Each bucket is ordered by hash,
    so batches are well mixed and do not depend on how the input is partitioned.

    A document with a null or zero length gets one row with a null bucket and batch. Null ids and
    duplicate rows are packed like any other.
    """
    sequences = materialize(_cut(lengths, shape.max_length))
    non_empty = sequences.filter("n_tokens > 0")
    # Safe to collect: at most max_length rows.
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, shape.buckets)

    bucket_edges = lit(boundaries).cast("array<int>")
    bucket = size(F.filter(bucket_edges, lambda edge: edge < col("n_tokens")))
    batch_sizes = [shape.token_budget // boundary for boundary in boundaries]
    batch_size = lit(batch_sizes).cast("array<long>")[col("bucket")]
    batch_offsets = lit(
        _compute_batch_offsets(histogram, boundaries, batch_sizes)
    ).cast("array<long>")
    batch_id = batch_offsets[col("bucket")] + floor(col("position") / batch_size)
    batched = _assign_bucket_positions(non_empty.withColumn("bucket", bucket)).select(
        *sequences.columns,
        "bucket",
        bucket_edges[col("bucket")].alias("padded_length"),
        batch_id.alias("batch_id"),
        (col("position") % batch_size).cast("int").alias("slot"),
    )
    return batched.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def find_optimal_boundaries(
    histogram: Mapping[int, int], num_buckets: int
) -> list[int]:
    """Return up to ``num_buckets`` padded lengths, in ascending order, that minimize padding.

    Uses dynamic programming: ``cost[k, j]`` is the minimum padded token count for the j shortest
    lengths in k buckets, the last taking the lengths after some i. Ties go to the smaller boundary.
    """
    lengths = sorted(histogram)
    num_buckets = min(num_buckets, len(lengths))
    cumulative_counts = np.cumsum([0, *map(histogram.get, lengths)], dtype=np.int64)
    cost = np.full((num_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    backpointers = np.zeros(cost.shape, np.int64)
    for end, length in enumerate(lengths, 1):
        split_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        backpointers[1:, end], cost[1:, end] = split_costs.argmin(
            axis=1
        ), split_costs.min(axis=1)

    boundaries, end = [], len(lengths)
    for bucket in range(num_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return boundaries[::-1]


def _cut(lengths: DataFrame, max_length: int) -> DataFrame:
    total = greatest(col("n_tokens").cast("long"), lit(0))
    starts = sequence(lit(0), greatest(total - 1, lit(0)), lit(max_length))
    chunks = lengths.select(
        "doc_id", total.alias("total"), explode(starts).alias("token_start")
    )
    length = least(col("total") - col("token_start"), lit(max_length)).cast("int")
    return chunks.select("doc_id", "token_start", length.alias("n_tokens"))


def _assign_bucket_positions(sequences: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` per bucket, without sorting a whole bucket in one task."""
    part_id = pmod(xxhash64("doc_id", "token_start"), lit(_PARTS_PER_BUCKET))
    parts = sequences.withColumn("part", part_id)
    part_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("part")
    ) - col("count")
    offsets = (
        parts.groupBy("bucket", "part")
        .count()
        .withColumn("offset", part_offset)
        .drop("count")
    )
    part_window = Window.partitionBy("bucket", "part").orderBy(
        "doc_id", "token_start", "n_tokens"
    )
    # Safe to broadcast: the offsets have at most _MAX_BUCKETS * _PARTS_PER_BUCKET rows.
    return (
        parts.withColumn("position", row_number().over(part_window) - 1)
        .join(broadcast(offsets), ["bucket", "part"])
        .withColumn("position", col("offset") + col("position"))
    )


def _compute_batch_offsets(
    histogram: Mapping[int, int], boundaries: list[int], batch_sizes: list[int]
) -> list[int]:
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    for length, count in histogram.items():
        bucket_sizes[np.searchsorted(boundaries, length)] += count
    batch_counts = -(-bucket_sizes // np.array(batch_sizes, np.int64))
    return (np.cumsum(batch_counts) - batch_counts).tolist()
