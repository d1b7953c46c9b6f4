"""Test the forward algorithm over all segmentations and language identification on unseen text."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from apron.llm import queries
from apron.llm.language_id import fit_languages, identify_languages
from apron.llm.lattice import Lattice, PieceTrie
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    documents,
    random_prose,
)

# Synthetic languages, each mapped to the alphabet its words are sampled from.
ALPHABETS = {
    "aa": "aaaeinorst",
    "ee": "aeeeinorst",
    "el": "αεινορστ",
    "ii": "ꀀꀁꀂꀃꀄꀅ",
}
PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"aa", b"cabca"]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark, pieces):
    rng = random.Random(1)
    rows = [
        (lang, random_prose(rng, 8, ALPHABETS[lang]))
        for lang in ALPHABETS
        for _ in range(30)
    ]
    train_df = spark.createDataFrame(
        [*rows, (None, "zzz"), ("aa", None)], ["lang", "text"]
    )
    return fit_languages(train_df, pieces, documents_per_language=20)


def test_lattice_matches_exhaustive_segmentation():
    probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    words = [b"abc", b"", b"aaaa", b"cabcabc", b"c", b""]
    weights = np.array([2, 1, 1, 3, 1, 1])
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, weight in zip(words, weights):
        paths = [(path, probs[path].prod()) for path in enumerate_segmentations(word)]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(counts, path, weight * prob / likelihoods[-1])

    lattice = Lattice(PieceTrie(PIECES), pa.array(words))
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs), weights) == pytest.approx(counts)


def test_scores_long_word_without_truncation_or_underflow():
    lattice = Lattice(PieceTrie(PIECES), pa.array([b"b" * 50_000]))
    assert lattice.log_likelihoods(np.full(8, -math.log(8))) == pytest.approx(
        -50_000 * math.log(8)
    )


def test_long_words_preserve_segmentations_across_chunk_boundaries():
    log_probs = np.log(np.random.default_rng(2).dirichlet(np.ones(len(PIECES))))

    def reference_log_likelihood(word):
        forward_scores = [0.0]
        for end in range(1, len(word) + 1):
            path_scores = [
                forward_scores[end - len(piece)] + log_prob
                for piece, log_prob in zip(PIECES, log_probs)
                if word.endswith(piece, 0, end)
            ]
            forward_scores.append(np.logaddexp.reduce(path_scores))
        return forward_scores[-1]

    text = b"".join(random.Random(3).choices(PIECES, k=5000))
    words = [text[:1024], text[:1025], b"abc", text, text[7:2056]]
    actual = Lattice(PieceTrie(PIECES), pa.array(words)).log_likelihoods(log_probs)
    assert actual == pytest.approx(
        list(map(reference_log_likelihood, words)), rel=1e-11
    )


def test_classifies_unseen_texts_including_out_of_vocabulary_scripts(spark, model):
    rng = random.Random(2)
    labels = list(ALPHABETS) * 10
    texts = [random_prose(rng, 5, ALPHABETS[lang]) for lang in labels]
    mixed_text = random_prose(rng, 50, ALPHABETS["aa"]) + random_prose(
        rng, 500, ALPHABETS["ee"]
    )
    predictions = identify_languages(
        make_corpus(spark, [*texts, mixed_text, texts[2].upper()]), model
    )
    assert collect_by_id(predictions, "lang_pred") == [*labels, "ee", "el"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    actual = collect_by_id(
        identify_languages(make_corpus(spark, EDGE_CASE_TEXTS), model),
        "lang_pred",
        "score",
    )
    for text, (language, score) in zip(EDGE_CASE_TEXTS, actual):
        if any(map(str.isalpha, text or "")):
            assert language in ALPHABETS and 0.25 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_handles_missing_labels_null_ids_duplicate_rows_and_column_collisions(
    spark, pieces
):
    docs = documents(spark, [(None, "abc"), (1, "abc"), (1, "abc")])
    docs = docs.withColumns({"lang": lit(None).cast("string"), "score": lit("old")})
    predictions = identify_languages(docs, fit_languages(docs, pieces))
    assert collect_by_id(predictions, "lang_pred", "score") == [("und", 0)] * 3


def test_query_is_accurate_with_held_out_labels_masked(spark, sample_dir, tmp_path):
    docs = queries.read_table(spark, sample_dir, "documents")
    masked_df = docs.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    held_out_df = (
        queries.predicted_languages(spark, tmp_path)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert held_out_df.agg(expr("avg(int(lang_pred = lang))")).first()[0] > 0.98
