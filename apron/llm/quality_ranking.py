"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's *strength* is a weighted sum of its text features. The probability that one document
is preferred over another is the logistic function of their strength difference. Pairs determine
only relative strength, so the decision threshold is a quantile of the strengths in the corpus.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    least,
    length,
    lit,
    log1p,
    min_by,
    pmod,
    regexp_replace,
    right,
    rtrim,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from apron.llm.expressions import (
    bind_once,
    has_word,
    split_lines,
    null_to_empty,
    window_starts,
    extract_words,
)
from apron.operators.joins import lookup_join
from apron.scratch import materialize, materialize_and_count

# Character classes whose relative frequency in a text is used as a feature.
_CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": r"[0-9]",
    "symbols": r"[#$%&*+<=>@^_~{}]",
    "separators": r"[|•›»]",
    "exclamations": r"[!?]",
    "stops": r"[.,;:。，]",
}

# Bin width of the strength histogram. Features are bounded and regularisation bounds the
# weights, so the number of bins is bounded regardless of the corpus.
_STRENGTH_STEP = 0.01
_QUANTILE_LEVELS = np.linspace(0, 1, 10_001)


def rank_by_quality(
    documents: DataFrame, labels: DataFrame, reject_fraction: float | None = None
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` and the ``predicted`` label for each input row.

    ``score`` is the probability of being preferred over a document at the threshold, and
    ``predicted`` is 1 if it is at least 0.5. Texts of equal strength get the same label. Null
    texts and texts without words have a null strength and score 0. If the labels yield no pairs,
    all other texts score 0.5. Duplicate rows and null ids are scored normally; null ids are
    treated as unlabelled.

    Args:
        labels: ``doc_id`` and ``quality`` (1 or 0). Invalid and conflicting labels are ignored.
        reject_fraction: Strength quantile to use as the threshold. Defaults to the quantile that
            misclassifies the fewest labelled documents.
    """
    features = materialize(extract_text_features(documents))
    labelled_df = materialize(
        features.join(_filter_consistent_labels(labels), "doc_id").filter("has_words")
    )
    weights = fit_weights(labelled_df, preferences_from_labels(labelled_df))
    strength = compute_strength(weights)
    threshold = (
        _choose_threshold(features, labelled_df, strength, reject_fraction)
        if weights
        else 0.0
    )
    score = coalesce(1 / (1 + exp(threshold - col("strength"))), lit(0.0))
    return features.select("doc_id", strength.alias("strength")).withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``has_words`` flag and a ``features`` struct for each row.

    All but the two log features are in [0, 1], and none relies on a language-specific vocabulary.
    """
    text = null_to_empty("text")
    nonblank_lines = F.filter(split_lines(text), has_word)
    features = bind_once(
        extract_words(text),
        lambda words: bind_once(
            nonblank_lines, lambda lines: _build_feature_struct(words, lines)
        ),
    )
    return documents.select(
        "doc_id", has_word(text).alias("has_words"), features.alias("features")
    )


def preferences_from_labels(
    labels: DataFrame, num_rounds: int = 8, max_pairs: int = 200_000
) -> DataFrame:
    """Sample pairs of a ``winner`` (quality 1) and a ``loser`` (quality 0) by hash.

    Each round hashes the documents into at most as many buckets as the minority class has rows.
    Each bucket yields at most one pair, which limits the training set to ``max_pairs``.
    """
    is_positive = col("quality") == 1
    minority_count = labels.agg(
        least(count_if(is_positive), count_if(~is_positive))
    ).first()[0]
    num_buckets = max(min(minority_count, max_pairs // num_rounds), 1)
    sample_hash = xxhash64("doc_id", "draw")
    return (
        labels.select(
            "doc_id", "quality", explode(lit(list(range(num_rounds)))).alias("draw")
        )
        .groupBy("draw", pmod(sample_hash, lit(num_buckets)))
        .agg(
            min_by("doc_id", when(is_positive, sample_hash)).alias("winner"),
            min_by("doc_id", when(~is_positive, sample_hash)).alias("loser"),
        )
        .select("winner", "loser")
        .dropna()
    )


def fit_weights(
    features: DataFrame, preferences: DataFrame, reg_param: float = 1e-4
) -> dict[str, float]:
    """Fit feature weights by logistic regression on winner-minus-loser feature differences.

    ``preferences`` holds ``winner`` and ``loser`` ids. The result is empty if there are no pairs.
    """
    feature_names = features.schema["features"].dataType.names
    pairs = preferences.select("winner", "loser")
    for side in ("winner", "loser"):
        side_features = features.select("doc_id", "features").toDF(side, f"of_{side}")
        pairs = lookup_join(pairs, side_features, [side], "inner")

    # Add each pair in reverse so that both classes are present. The loss is unchanged.
    symmetric_pairs = pairs.withColumn("label", explode(lit([0, 1])))
    deltas = (col("of_winner")[name] - col("of_loser")[name] for name in feature_names)
    difference = array(*((2 * col("label") - 1) * delta for delta in deltas)).alias(
        "difference"
    )
    examples, num_examples = materialize_and_count(
        symmetric_pairs.select(difference, "label"), lit(True)
    )
    if not num_examples:
        return {}
    estimator = LogisticRegression(
        fitIntercept=False, standardization=False, regParam=reg_param
    )
    train_df = examples.withColumn("features", array_to_vector("difference"))
    model = estimator.fit(train_df.coalesce(1 + num_examples // 100_000))
    return dict(zip(feature_names, model.coefficients.toArray().tolist()))


def compute_strength(weights: Mapping[str, float]) -> Column:
    """Return the strength of an ``extract_text_features`` row, or null if it has no words."""
    terms = (weight * col("features")[name] for name, weight in weights.items())
    return when(col("has_words"), sum(terms, lit(0.0)))


def _build_feature_struct(words: Column, lines: Column) -> Column:
    text = null_to_empty("text")

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    def duplicate_ratio(items: Column) -> Column:
        return safe_divide(size(items) - size(array_distinct(items)), size(items))

    def sqrt_char_ratio(pattern: str) -> Column:
        num_unmatched = length(regexp_replace(text, f"{pattern}+", ""))
        return bind_once(
            length(text), lambda total: sqrt(safe_divide(total - num_unmatched, total))
        )

    bigram_hashes = transform(
        window_starts(words, 2), lambda word, i: xxhash64(word, words[i + 1])
    )
    short_words = F.filter(words, lambda word: length(word) <= 3)
    unpunctuated_lines = F.filter(
        lines, lambda line: ~right(rtrim(line), lit(3)).rlike("[.!?。]")
    )
    features = {
        "log_words": log1p(size(words)) / 10,
        "log_word_length": log1p(safe_divide(length(text), size(words))) / 5,
        "short_words": safe_divide(size(short_words), size(words)),
        "repeated_words": duplicate_ratio(words),
        "repeated_word_pairs": bind_once(bigram_hashes, duplicate_ratio),
        "repeated_lines": duplicate_ratio(lines),
        "unfinished_lines": safe_divide(
            length(array_join(unpunctuated_lines, "")), length(text)
        ),
        **{
            name: sqrt_char_ratio(pattern)
            for name, pattern in _CHARACTER_CLASSES.items()
        },
    }
    return struct(*(value.alias(name) for name, value in features.items()))


def _filter_consistent_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )


def _choose_threshold(
    features: DataFrame,
    labelled_df: DataFrame,
    strength: Column,
    reject_fraction: float | None,
) -> float:
    """Return the strength quantile at ``reject_fraction``, or the one with least error if unset."""
    bins, counts = _collect_histogram(
        features.filter("has_words"), strength, count("*")
    )
    # Cutoffs lie midway between non-empty bins. Each quantile level maps to the nearest cutoff.
    midpoints = (bins + 0.5) * _STRENGTH_STEP
    cutoffs = np.concatenate(
        [midpoints[:1] - 1, (midpoints[:-1] + midpoints[1:]) / 2, midpoints[-1:] + 1]
    )
    cdf = np.cumsum([0, *counts]) / counts.sum()
    levels = _QUANTILE_LEVELS if reject_fraction is None else [reject_fraction]
    quantiles = cutoffs[
        np.interp(levels, cdf, np.arange(len(cutoffs))).round().astype(int)
    ]

    # Raising the threshold past a bin adds an error per positive and removes one per negative.
    bins, error_deltas = _collect_histogram(
        labelled_df, strength, F.sum(2 * col("quality") - 1)
    )
    errors = np.cumsum([0, *error_deltas])[
        np.searchsorted((bins + 0.5) * _STRENGTH_STEP, quantiles)
    ]
    best_cutoffs = quantiles[errors == errors.min()]
    return float(
        best_cutoffs[
            np.abs(best_cutoffs - (best_cutoffs[0] + best_cutoffs[-1]) / 2).argmin()
        ]
    )


def _collect_histogram(df: DataFrame, strength: Column, agg_expr: Column) -> np.ndarray:
    histogram = df.groupBy(floor(strength / _STRENGTH_STEP)).agg(agg_expr)
    return np.array(sorted(histogram.collect())).T
