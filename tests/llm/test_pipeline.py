"""Tests for the sequential pipeline stages and for queries on empty or all-null tables."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from apron.llm import queries
from apron.scratch import materialize
from tests.llm.corpora import collect_by_id, documents, random_prose

QUERIES = [
    queries.backoff_scores,
    queries.length_bucket_batches,
    queries.personal_data_spans,
    queries.pairwise_quality_scores,
    queries.embedding_components,
    queries.line_rule_verdicts,
    queries.near_duplicate_components,
    queries.predicted_languages,
    queries.token_round_trip,
    queries.deduplicated_lines,
]


def write_null_tables(spark, folder, row_count):
    """Write tables of `row_count` rows with all non-id columns null, and return the folder."""
    tables = {
        "documents": ["id AS doc_id", "string(NULL) AS text", "string(NULL) AS lang"],
        "labels": ["id AS doc_id", "int(NULL) AS quality"],
        "embeddings": ["id AS vec_id", "CAST(NULL AS array<float>) AS embedding"],
    }
    for name, columns in tables.items():
        spark.range(row_count).selectExpr(*columns).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module", params=[0, 3])
def blank_tables(request, spark, tmp_path_factory):
    return (
        write_null_tables(spark, tmp_path_factory.mktemp("blank"), request.param),
        request.param,
    )


def test_stages_filter_and_clean_documents_and_preserve_schema(spark, tokenizer_dir):
    rng = random.Random(1)
    first, second, third = (random_prose(rng, 12) for _ in range(3))
    # The email address and the low-quality text are synthetic.
    rows = [
        *[(0, first)] * 2,
        (1, f"Home | News | Sport\n{second}\n{first}"),
        (2, first),
        (3, first.replace("\n", " ") + " More."),
        (4, f"{third} Ask jo@example.org now."),
        (5, third.replace(" ", "### ")),
        (6, None),
        (None, ""),
    ]
    extra_columns = {
        "n_chars": lit(-1),
        "kept": lit("own"),
        "_others": lit(1),
        "a.b": lit(2),
    }
    docs = input_df = documents(spark, rows).withColumns(extra_columns)

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append(collect_by_id(docs, "doc_id"))
    assert ids_by_stage == [[0, 0, 1, 2, 3, 4], [0, 0, 1, 3, 4], [0, 1, 4], [0, 1, 4]]
    texts = [first, second, f"{third} Ask [EMAIL] now."]
    assert collect_by_id(docs, "text", "n_chars", "kept") == [
        (text, len(text), "own") for text in texts
    ]

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert collect_by_id(packed.filter("batch_id IS NOT NULL"), "doc_id") == [0, 1, 4]


def test_deduplicate_lines_requires_only_id_and_text_columns(spark):
    docs = documents(spark, [(0, "a\nb\nc"), (1, "a\nb\nc"), (2, None)])
    deduplicated = corpus_pipeline.deduplicate_lines(spark, docs, "")
    assert collect_by_id(deduplicated, *docs.columns) == [(0, "a\nb\nc"), (2, None)]


def test_empty_corpus_produces_no_batches(spark, tmp_path, tokenizer_dir):
    assert (
        corpus_pipeline.run(spark, write_null_tables(spark, tmp_path, 0)).collect()
        == []
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_preserves_row_count_on_empty_or_null_input(
    spark, blank_tables, tokenizer_dir, query
):
    folder, row_count = blank_tables
    assert len(query(spark, folder).collect()) == row_count
