"""Test cover tree invariants and compare embedding deduplication with brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from apron.llm import cover_tree, queries
from apron.llm.embedding_dedup import find_embedding_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    run_reference_sql,
    connected_component_labels,
)


def embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def make_clustered_vectors(seed, count, dimensions):
    """Generate unit vectors in clusters of varying spread, with about a third in one cluster."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(dimensions).normal(size=(30, dimensions))
    cluster_ids = rng.integers(0, 30, count) * (rng.random(count) > 1 / 3)
    spread = np.geomspace(0.02, 1, 30)[cluster_ids, None]
    vectors = centres[cluster_ids] + spread * rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_cover_tree(vectors):
    return cover_tree.build(
        vectors, np.arange(len(vectors)), 1 + np.arange(len(vectors)) % 3
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_cover_tree(make_clustered_vectors(1, 3000, 5))
    internal_nodes = np.flatnonzero(tree.child_count > 1)
    assert len(internal_nodes) > 20
    for node in internal_nodes:
        children = tree.children(node)
        points = tree.points([node])
        assert tree.points(children).tolist() == points.tolist()
        max_angle = cover_tree.cosine_to_angle(
            tree.vectors[points] @ tree.vectors[points[0]]
        ).max()
        assert max_angle == pytest.approx(tree.radius[node], abs=1e-7)
        level_radius = math.pi / 2 ** math.floor(math.log2(math.pi / tree.radius[node]))
        assert tree.radius[children].max() <= level_radius / 2 + 1e-7
        centres = tree.vectors[tree.start[children]]
        pairwise_angles = cover_tree.cosine_to_angle(centres @ centres.T)[
            np.triu_indices(len(centres), 1)
        ]
        assert pairwise_angles.min() >= level_radius / 2 - 1e-7


@pytest.mark.parametrize("dimensions", [1, 2, 3, 16, 64])
@pytest.mark.parametrize("min_cosine", [0.3, 0.95, 0.999])
def test_dual_tree_traversal_matches_brute_force(dimensions, min_cosine):
    left = build_cover_tree(make_clustered_vectors(1, 400, dimensions))
    right = build_cover_tree(make_clustered_vectors(2, 300, dimensions))
    adjacency = left.vectors @ right.vectors.T >= min_cosine
    traversal = cover_tree.DualTreeTraversal(left, right, min_cosine)
    assert traversal.linked_weight.tolist() == [
        *(adjacency @ right.weights),
        *(left.weights @ adjacency),
    ]
    edges = ((i, 400 + j) for i, j in np.argwhere(adjacency).tolist())
    assert traversal.components.root.tolist() == connected_component_labels(700, edges)


@pytest.mark.parametrize(("dimensions", "tree_points"), [(3, 40), (32, 100), (8, 8192)])
def test_edge_counts_and_components_match_brute_force(spark, dimensions, tree_points):
    vectors = make_clustered_vectors(3, 900, dimensions)
    vectors[800:] = vectors[0]
    adjacency = vectors @ vectors.T >= 0.95
    df = embeddings(
        spark, enumerate((vectors * (1 + np.arange(900)[:, None] % 2)).tolist())
    )
    result = find_embedding_duplicates(df, tree_points=tree_points)
    components = connected_component_labels(900, np.argwhere(adjacency).tolist())
    expected = zip(adjacency.sum(axis=1) - 1, components, np.arange(900) == components)
    assert collect_by_id(result, "n_links", "component_id", "kept") == list(expected)


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    # Pairs are so close to the threshold that single-precision arithmetic would misclassify many.
    base_angles = np.random.default_rng(4).random(200) * 2 * math.pi
    angles = np.concatenate([base_angles, base_angles + math.acos(0.95)])
    vectors = (
        np.column_stack([np.cos(angles), np.sin(angles)])
        .astype(np.float32)
        .astype(float)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    df = embeddings(spark, enumerate(vectors.tolist()))
    df = df.withColumn("embedding", col("embedding").cast("array<float>"))
    expected = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    assert collect_by_id(find_embedding_duplicates(df), "n_links") == expected.tolist()


def test_cells_with_many_trees_count_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr("apron.llm.embedding_dedup._MAX_PIVOTS", 2)
    vectors = make_clustered_vectors(5, 600, 4)
    adjacency = vectors @ vectors.T >= 0.95
    result = find_embedding_duplicates(
        embeddings(spark, enumerate(vectors.tolist())), tree_points=20
    )
    expected = zip(
        adjacency.sum(axis=1) - 1,
        connected_component_labels(600, np.argwhere(adjacency).tolist()),
    )
    assert collect_by_id(result, "n_links", "component_id") == list(expected)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors),
        *[(20, [1.0, 0.0])] * 2,
        (21, [1e300, 1e299]),
        (22, [1e-300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [2.0, 0.0, 0.1]),
        (25, [1.0]),
    ]
    colliding_cols = dict.fromkeys(["vector", "point", "kept"], lit("x"))
    result = find_embedding_duplicates(
        embeddings(spark, rows).withColumns(colliding_cols)
    )
    assert collect_by_id(result, "n_links", "component_id", "kept") == [
        (0, None, True),
        *((0, vec_id, True) for vec_id in range(12)),
        *[(2, 20, True), (2, 20, False), (2, 20, False)],
        *[(1, 23, True), (1, 23, False), (0, 25, True)],
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("embedding_components", sample_dir)
    assert_same_rows(queries.embedding_components(spark, sample_dir), expected)
