"""Test Stupid Backoff scores against a reference implementation using in-memory n-gram counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from apron.llm import queries, varints
from apron.llm.batches import lengths_to_offsets
from apron.llm.language_model import count_ngrams, score_documents
from apron.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    run_reference_sql,
    documents,
    get_query_plan,
    words,
)


def reference_score(text, train_texts, order):
    counts, total_words = Counter(), 0
    for train_tokens in map(words, train_texts):
        total_words += len(train_tokens)
        for n in range(1, order + 1):
            counts.update(zip(*(train_tokens[offset:] for offset in range(n))))
    counts[()] = total_words

    def score(ngram):
        if not ngram:
            return 1 / (total_words + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    tokens = words(text)
    ends = range(1, len(tokens) + 1)
    return sum(
        math.log10(score(tuple(tokens[max(end - order, 0) : end]))) for end in ends
    )


def small_vocabulary_texts(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("aaabbcdefgh", k=rng.randrange(25))) for _ in range(count)
    ]


def test_score_matches_hand_computed_example(spark):
    counts = count_ngrams(make_corpus(spark, ["a b a b b c"]))
    (row,) = score_documents(make_corpus(spark, ["a b c z"]), counts).collect()
    expected = (2 / 6) * (2 / 2) * (0.4 * 1 / 3) * (0.4**3 / 7)
    assert (row.n_words, row.n_backoffs, row.n_unseen) == (4, 4, 1)
    assert row.perplexity == pytest.approx(expected**-0.25)


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 1 << 20), (3, 2000), (5, 1 << 20)]
)
def test_leave_one_out_scores_match_reference(spark, order, block_bytes):
    texts = [
        *small_vocabulary_texts(order, 40),
        *EDGE_CASE_TEXTS,
        "a b " * 5000,
        "a b c",
        "a b c",
    ]
    scores = score_documents(
        make_corpus(spark, texts), order=order, block_bytes=block_bytes
    )
    expected = [
        reference_score(t, texts[:i] + texts[i + 1 :], order)
        for i, t in enumerate(texts)
    ]
    assert collect_by_id(scores, "log10_score") == pytest.approx(expected)


def test_scores_with_materialized_counts_from_another_corpus(spark):
    texts = [*small_vocabulary_texts(1, 15), None]
    other_texts = small_vocabulary_texts(2, 20)
    for train_texts in (other_texts, []):
        counts = materialize(count_ngrams(make_corpus(spark, train_texts), order=4))
        scores = score_documents(make_corpus(spark, texts), counts, block_bytes=10)
        expected = [reference_score(text, train_texts, 3) for text in texts]
        assert collect_by_id(scores, "log10_score") == pytest.approx(expected)


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    docs = documents(spark, [(None, None), (1, "a b"), (1, "a b")])
    scores = score_documents(
        docs.withColumns(dict.fromkeys(["block", "counts"], lit("x")))
    )
    duplicate_rows = [(1, 2, pytest.approx(2**0.5))] * 2
    assert collect_by_id(scores, "doc_id", "n_words", "perplexity") == [
        (None, 0, None),
        *duplicate_rows,
    ]


@settings(max_examples=50, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted)))
def test_varint_packing_round_trips(key_lists):
    values = np.array([value for keys in key_lists for value in keys], np.uint64)
    offsets = lengths_to_offsets(np.array([len(keys) for keys in key_lists], np.int64))
    for counts in (values[::-1], values % 5):
        packed = pa.table(varints.pack_counted_keys(values, counts, offsets))
        unpacked = varints.unpack_counted_keys(packed)
        assert all(map(np.array_equal, unpacked, (values, counts, offsets)))


def test_query_matches_reference_sql_and_shuffles_texts_once(spark, sample_dir, capsys):
    scores = queries.backoff_scores(spark, sample_dir)
    assert_same_rows(scores, run_reference_sql("backoff_scores", sample_dir))
    final_plan = get_query_plan(scores, capsys).split("Initial Plan")[0]
    assert "ReusedExchange" in final_plan and "ENSURE_REQUIREMENTS" not in final_plan
