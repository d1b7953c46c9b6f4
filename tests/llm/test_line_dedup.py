"""Test sliding-window line deduplication against a single-pass reference implementation."""

import random

import pytest
from pyspark.sql.functions import lit

from apron.llm import queries
from apron.llm.line_dedup import remove_repeated_lines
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


def reference_line_dedup(texts, width):
    seen = set()
    for text in texts:
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if words(line)]
        for window_indices in zip(
            *(nonblank_indices[offset:] for offset in range(width))
        ):
            window = tuple(lines[i].strip(" \t\r") for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield text and deduped_text, len(lines), len(removed_indices)


def test_merges_overlapping_windows_and_keeps_shorter_repeats(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\n c\nd\ny", "a\nb\nz\nc\nd", "a\nb\nc\nd"]
    result = remove_repeated_lines(make_corpus(spark, texts))
    assert collect_by_id(result, "text") == [texts[0], "x\ny", texts[2], ""]


@pytest.mark.parametrize("width", [1, 3])
def test_random_and_edge_case_texts_match_reference(spark, width):
    rng = random.Random(width)
    lines = [*"abcdefgh", " a", "b\r", "", " ", "é😀"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *["p\nq\nr"] * 100,
        "\n".join(str(n % 9000) for n in range(30_000)),
    ]
    result = remove_repeated_lines(make_corpus(spark, texts).repartition(5), width)
    assert collect_by_id(result, "text", "n_lines", "n_removed_lines") == list(
        reference_line_dedup(texts, width)
    )


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    docs = documents(spark, [(None, "a\nb\nc"), *[(1, "a\nb\nc\nd\ne\nf")] * 2])
    colliding_cols = {
        name: lit("own") for name in ("_document", "_covered", "digest", "n_lines")
    }
    result = remove_repeated_lines(docs.withColumns(colliding_cols))
    assert collect_by_id(result, "text", *colliding_cols) == [
        ("a\nb\nc", "own", "own", "own", 3),
        *[("d\ne\nf", "own", "own", "own", 6)] * 2,
    ]


def test_query_uses_native_operators_and_matches_reference_sql(
    spark, sample_dir, capsys
):
    result = queries.deduplicated_lines(spark, sample_dir)
    plan = get_query_plan(result, capsys)
    assert "Python" not in plan and "Window" not in plan
    assert_same_rows(result, run_reference_sql("deduplicated_lines", sample_dir))
