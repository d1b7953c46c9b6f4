"""Test MinHash near-duplicate clusters against exact all-pairs Jaccard similarity."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from apron.llm import queries
from apron.llm.minhash import STRIPE_BYTES, drop_near_duplicates, find_near_duplicates
from apron.llm.shingles import SimilarityConfig
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    run_reference_sql,
    documents,
    random_words,
    connected_component_labels,
    words,
)


def brute_force_clusters(texts, width):
    def extract_shingles(text):
        tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        fallback_shingles = {tuple(tokens)} if tokens else set()
        return (
            set(zip(*(tokens[offset:] for offset in range(width)))) or fallback_shingles
        )

    shingle_sets = list(map(extract_shingles, texts))
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    )
    return list(
        zip(
            map(len, shingle_sets), connected_component_labels(len(shingle_sets), edges)
        )
    )


def make_near_duplicate_texts(seed):
    """Generate a large loose cluster, small clusters, an edit chain, shared prefixes and copies."""
    rng = random.Random(seed)

    def mutate(original, n_edits):
        mutated = list(original)
        for word in random_words(rng, n_edits):
            mutated[rng.randrange(len(mutated))] = word
        return mutated

    base_words = random_words(rng, 150)
    shared_prefix = random_words(rng, 60)
    texts = [mutate(base_words, rng.randrange(14)) for _ in range(150)]
    texts += [
        shared_prefix + random_words(rng, rng.randrange(3, 30)) for _ in range(60)
    ]
    for length in (1, 2, 4, 6, 12, 25, 60, 70, 200, 2000):
        original = random_words(rng, length)
        texts += [mutate(original, rng.randint(0, 1 + length // 20)) for _ in range(5)]
        texts += [[*original, "more"], [word.upper() for word in original]]
    revision = random_words(rng, 200)
    texts += [revision := mutate(revision, 3) for _ in range(30)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS * 2,
        *["the same again"] * 100,
        "É a",
        "é A",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "stripe_bytes"), [(2, STRIPE_BYTES), (2, 50_000), (5, 50_000)]
)
def test_clusters_match_brute_force(spark, width, stripe_bytes):
    texts = make_near_duplicate_texts(seed=width + stripe_bytes)
    result = find_near_duplicates(
        make_corpus(spark, texts), SimilarityConfig(width), stripe_bytes
    )
    assert collect_by_id(result, "n_shingles", "component_id") == brute_force_clusters(
        texts, width
    )


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair_id in range(600):
        n_shingles = 5 * (1 + pair_id // 2 % 100)
        tokens = [f"{pair_id}w{i}" for i in range(n_shingles + 1)]
        texts += [
            " ".join(tokens),
            " ".join(tokens[: 4 * n_shingles // 5 + 1 - pair_id % 2]),
        ]
    kept_flags = collect_by_id(
        find_near_duplicates(make_corpus(spark, texts), SimilarityConfig(2)), "kept"
    )
    assert kept_flags == [True, False, True, True] * 300


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "c"),
        (3, "c"),
        (4, None),
    ]
    colliding_cols = dict.fromkeys(["_duplicate", "kept", "hub", "root"], lit("own"))
    deduped_df = drop_near_duplicates(
        documents(spark, rows).withColumns(colliding_cols)
    )
    assert deduped_df.columns == ["doc_id", "text", *colliding_cols]
    assert collect_by_id(deduped_df, "doc_id", "kept") == [
        (None, "own"),
        (1, "own"),
        (4, "own"),
    ]


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=4)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("near_duplicate_components", sample_dir)
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)
