"""Tests for the pairwise quality model's loss, threshold and held-out accuracy."""

import math
import random

import pytest
from pyspark.sql.functions import expr, lit

from apron.llm import queries
from apron.llm.quality_ranking import (
    fit_weights,
    preferences_from_labels,
    rank_by_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    documents,
    random_prose,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def mixed():
    """Return prose texts, every fourth deliberately corrupted, and their ground-truth labels."""
    corruptions = [
        lambda text: text.replace(" ", "$$ "),
        lambda text: text.replace(" ", " | "),
        lambda text: (text[:30].upper() + "!! ") * 15,
    ]
    rng = random.Random(1)
    texts = [random_prose(rng, rng.randint(3, 12)) for _ in range(200)]
    texts[::4] = [corruptions[i % 3](text) for i, text in enumerate(texts[::4])]
    return texts, [int(i % 4 > 0) for i in range(200)]


def test_fitted_weights_match_preference_log_odds(spark):
    features = spark.range(800).selectExpr(
        "id AS doc_id", "struct(id % 2 * 1D AS odd) AS features"
    )
    pairs = [(2 * n + 1, 2 * n) if n % 4 else (2 * n, 2 * n + 1) for n in range(400)]
    weights = fit_weights(
        features, spark.createDataFrame(pairs, "winner long, loser long")
    )
    assert weights == {"odd": pytest.approx(math.log(3), abs=0.01)}


def test_pairs_prefer_positive_labels_and_respect_max_pairs(spark):
    labels = spark.range(3000).selectExpr("id AS doc_id", "id % 2 AS quality")
    pairs = preferences_from_labels(labels, max_pairs=400).collect()
    assert 300 < len(pairs) <= 400
    assert {(winner % 2, loser % 2) for winner, loser in pairs} == {(1, 0)}


def test_unlabelled_texts_are_classified_correctly(spark, mixed):
    texts, true_labels = mixed
    ranked = rank_by_quality(
        make_corpus(spark, texts), make_labels_df(spark, enumerate(true_labels[:80]))
    )
    assert collect_by_id(ranked, "predicted") == true_labels


def test_explicit_quantile_sets_rejection_rate(spark, mixed):
    texts, true_labels = mixed
    ranked = rank_by_quality(
        make_corpus(spark, texts), make_labels_df(spark, enumerate(true_labels)), 0.1
    )
    assert collect_by_id(ranked, "predicted").count(0) == pytest.approx(20, abs=2)


def test_handles_edge_case_texts_and_labels(spark, mixed):
    good, bad = mixed[0][1], mixed[0][0]
    rows = [
        (None, good),
        (-2, good),
        (-2, good),
        (-1, bad),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    labels = [
        (-2, 1),
        (-2, 1),
        (-1, 0),
        (None, 0),
        (0, 1),
        (3, None),
        (5, 0),
        (5, 1),
        (99, 0),
    ]
    conflicting_columns = dict.fromkeys(["quality", "features", "score"], lit("x"))
    ranked = rank_by_quality(
        documents(spark, rows).withColumns(conflicting_columns),
        make_labels_df(spark, labels),
    )
    scores = collect_by_id(ranked, "score")
    assert scores[0] == scores[1] == scores[2] > 0.5 > scores[3]
    assert scores[4:7] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)


def test_single_class_labels_give_neutral_scores(spark):
    ranked = rank_by_quality(
        make_corpus(spark, ["a b", "c", None]), make_labels_df(spark, [(0, 1)])
    )
    assert collect_by_id(ranked, "score", "predicted") == [(0.5, 1), (0.5, 1), (0, 0)]


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = queries.read_table(spark, sample_dir, "labels")
    flipped = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    scores, flipped_scores = (
        queries.pairwise_quality_scores(spark, d) for d in (sample_dir, tmp_path)
    )
    assert collect_by_id(flipped_scores, "score") == pytest.approx(
        collect_by_id(scores, "score"), abs=1e-4
    )
    held_out_by_label = (
        scores.filter("held_out").join(labels, "doc_id").groupBy("quality")
    )
    assert (
        min(
            collect_by_id(
                held_out_by_label.agg(expr("avg(int(predicted = quality)) AS right")),
                "right",
            )
        )
        > 0.95
    )
