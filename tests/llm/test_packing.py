"""Test that bucket boundaries are optimal and each token is packed once within the batch budget."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from apron.llm.packing import BatchShape, find_optimal_boundaries, pack_batches
from tests.comparison import assert_same_rows
from tests.rows import values

BATCH_SHAPE = BatchShape(max_length=50, buckets=4, token_budget=200)


def make_lengths_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, n_tokens long")


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        [*inner, max_length]
        for n in range(n_buckets)
        for inner in combinations(shorter_lengths, n)
    )
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, c) for c in candidates
    )


def test_packs_each_token_once_and_fills_batches(spark):
    rng = random.Random(1)
    lengths = [
        rng.choice([7, rng.randint(1, 50), rng.randint(1, 160)]) for _ in range(600)
    ]
    rows = pack_batches(
        make_lengths_df(spark, enumerate(lengths)), BATCH_SHAPE
    ).collect()

    token_positions = defaultdict(list)
    batches = defaultdict(list)
    for row in rows:
        token_positions[row.doc_id] += range(
            row.token_start, row.token_start + row.n_tokens
        )
        batches[row.batch_id].append(row)
    assert [sorted(token_positions[i]) for i in range(600)] == [
        list(range(n)) for n in lengths
    ]
    assert sorted(batches) == list(range(len(batches)))

    partial_batch_counts = Counter()
    for batch in batches.values():
        (padded_length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * padded_length <= BATCH_SHAPE.token_budget
        partial_batch_counts[padded_length] += (
            len(batch) < BATCH_SHAPE.token_budget // padded_length
        )
    assert max(partial_batch_counts.values()) <= 1
    histogram = Counter(row.n_tokens for row in rows)
    min_padded_tokens = count_padded_tokens(
        histogram, find_optimal_boundaries(histogram, BATCH_SHAPE.buckets)
    )
    assert sum(row.padded_length for row in rows) == min_padded_tokens


def test_batches_are_independent_of_partitioning(spark):
    lengths_df = spark.range(500).selectExpr("id AS doc_id", "id % 70 AS n_tokens")
    assert_same_rows(
        *(
            pack_batches(lengths_df.repartition(n_partitions), BATCH_SHAPE)
            for n_partitions in (1, 7)
        )
    )


def test_handles_nulls_duplicate_rows_empty_documents_and_column_collisions(spark):
    lengths_df = make_lengths_df(spark, [(None, 5), (1, 5), (1, 5), (2, 0), (3, None)])
    packed = pack_batches(
        lengths_df.withColumns(dict.fromkeys(["bucket", "part"], lit("x"))), BATCH_SHAPE
    )
    assert values(packed, "doc_id", "n_tokens", "batch_id") == [
        (None, 5, 0),
        (1, 5, 0),
        (1, 5, 0),
        (2, 0, None),
        (3, 0, None),
    ]
    assert values(packed, "slot") == [None, None, 0, 1, 2]


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="budget"):
        BatchShape(max_length=100, token_budget=99)
