"""Tests for line rules, text metrics and document filtering. Low-quality lines are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import col, expr, lit

from apron.llm import queries
from apron.llm.quality_rules import QualityRules, clean_documents, find_line_violation
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    documents,
    get_query_plan,
    random_prose,
    words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def direct_measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    parts = ["a", "b", "é😀", "#", "<c>", " ", " ", " ", "\n", "\r\n", "\t", "\xa0"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(200)
    ]
    texts = [
        *random_texts,
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        random_prose(rng, 5000),
    ]
    cleaned = clean_documents(make_corpus(spark, texts))
    assert collect_by_id(cleaned, *METRIC_COLUMNS) == list(map(direct_measures, texts))


def test_find_line_violation_returns_violated_rule(spark):
    expected = {
        "A plain sentence.": None,
        'They said "stop!"': None,
        "It ended. Then more came": None,
        "这是一句话。": None,
        "Prices rose 5% and then 7% in a single year, by $3.": None,
        "   ": None,
        "The privacy policy is what this is about, "
        + "and it goes on " * 12
        + "at length.": None,
        "a heading without an end": "punctuation",
        "Buy### now$$$ cheap%%% today.": "punctuation",
        "WOW!! SO!! GOOD!!": "punctuation",
        "Home | News | Sport | Weather.": "navigation",
        "Shop > Garden > Tools": "navigation",
        " Read more...": "navigation",
        "© 2020 Example. All Rights Reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
    }
    violations = make_corpus(spark, expected).withColumn(
        "fault", find_line_violation(col("text"))
    )
    assert dict(collect_by_id(violations, "text", "fault")) == expected


def test_removes_invalid_lines_then_applies_max_lost_percent(spark):
    good = random_prose(random.Random(1), 20)[:699] + "."
    texts = [
        f"{'x' * 300}\n{good}",
        f"{'x' * 301}\n{good}",
        f"Menu\n{good}\nTerms of use.",
    ]
    cleaned = clean_documents(make_corpus(spark, texts))
    assert collect_by_id(cleaned, "clean_text", "lost_chars", "kept") == [
        (good, 300, True),
        (good, 301, False),
        (good, 17, True),
    ]
    lenient = clean_documents(
        make_corpus(spark, texts), QualityRules(max_lost_percent=31)
    )
    assert collect_by_id(lenient, "kept") == [True] * 3


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = random_prose(random.Random(1))
    docs = documents(spark, [(None, text), (1, None), (1, None)])
    conflicting_columns = {
        "KEPT": lit("old"),
        "n_words": lit("old"),
        "_fields": lit("own"),
    }
    cleaned = clean_documents(docs.withColumns(conflicting_columns))
    assert collect_by_id(cleaned, "n_words", "clean_text", "kept", "_fields") == [
        (80, text, True, "own"),
        *[(0, "", False, "own")] * 2,
    ]


def test_query_rejects_low_quality_text_without_shuffles_or_python_udfs(
    spark, sample_dir, capsys
):
    verdicts = queries.line_rule_verdicts(spark, sample_dir)
    plan = get_query_plan(verdicts, capsys)
    assert "Exchange" not in plan and "Python" not in plan
    labelled = verdicts.join(queries.read_table(spark, sample_dir, "labels"), "doc_id")
    pass_rates = (
        labelled.filter("n_words >= 50")
        .groupBy("quality")
        .agg(expr("avg(int(kept)) kept"))
    )
    low_quality_rate, high_quality_rate = collect_by_id(pass_rates, "kept")
    assert low_quality_rate < 0.02 and high_quality_rate > 0.98
