"""Rule-based quality filtering: remove non-prose lines, then check how much text was removed.

All rules are row-level column expressions, so they need no shuffle or Python UDF.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from apron.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    count_matches,
    has_word,
    split_lines,
    null_to_empty,
    window_starts,
    expand_struct,
    extract_words,
)

REPEAT_WINDOW = 3
_POSITION_BITS = 31

SYMBOL = r"[#*$%&|<>]"
NOISE = rf"{SYMBOL}+|[!?][!?]+"
SENTENCE_END = r"""[.!?…]["'”’»)\]]*(?:\s|\z)|[。！？।؟]"""
MENU_SEPARATOR = r"[|>›•·»](?<![^ ][>»])"

# Link and button labels that count as navigation when they make up an entire line.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "login",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal footers, licence notices and browser banners.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the .{1,40} licen[cs]e",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses? cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    Attributes:
        max_noise_per_word: Maximum runs of symbols or of ``!`` and ``?`` per word in a line.
            A single run is always allowed.
        menu_entry_words: A line with two or more separators is a menu if it has at most this
            many words per separator.
        boilerplate_chars: Lines longer than this are exempt from the boilerplate rule.
        max_lost_percent: Maximum percentage of a document's characters that may be removed.
        min_words: Minimum number of words in a document.
        max_repeat_percent: Maximum percentage of a document's words covered by repeated trigrams.
    """

    max_noise_per_word: float = 0.3
    menu_entry_words: int = 5
    boilerplate_chars: int = 200
    max_lost_percent: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``clean_text``, quality metrics and a ``kept`` flag to each row.

    Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines containing a word that duplicate an earlier line) and ``n_repeat_words`` (words covered
    by trigrams that occur more than once). ``base_failed`` flags texts that are too short or too
    repetitive before cleaning.

    ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines`` count removed lines
    by the first rule they violate, and ``lost_chars`` counts their characters. A document is kept
    unless it fails the base check or too much text is removed. Blank lines are preserved.

    Null text is treated as empty: all metrics are 0, ``clean_text`` is empty and ``kept`` is false.
    Rows are processed independently, so null ids and duplicate rows need no special handling.
    """
    text = null_to_empty("text")
    lines = split_lines(text)
    annotated_lines = transform(
        lines,
        lambda line: struct(
            line.alias("line"), find_line_violation(line, rules).alias("fault")
        ),
    )
    metrics_df = expand_struct(
        documents,
        bind_once(
            extract_words(text), lambda words: _compute_text_metrics(text, words)
        ),
    )
    cleaned_df = expand_struct(
        metrics_df, bind_once(annotated_lines, _remove_invalid_lines)
    )

    num_words = col("n_words")
    lost_chars = col("lost_chars")
    base_failed = (num_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * num_words
    )
    within_loss_limit = 100 * lost_chars <= rules.max_lost_percent * (
        lost_chars + length("clean_text")
    )
    return cleaned_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def find_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule that a line violates, or null if it passes them all.

    * ``navigation``: short entries between separators, or a standalone link label.
    * ``boilerplate``: a short line with a legal, licence or cookie phrase.
    * ``punctuation``: no sentence-ending punctuation, or too many runs of symbols or ``!!``.
    """
    num_words = count_matches(line, WORD_PATTERN)
    is_menu = bind_once(
        count_matches(line, MENU_SEPARATOR),
        lambda num_separators: (num_separators >= 2)
        & (num_words <= rules.menu_entry_words * num_separators),
    )
    is_label = line.rlike(rf"(?i)\A\s*(?:{'|'.join(MENU_LABELS)})[\s.…>»]*\z")
    is_boilerplate = (length(line) <= rules.boilerplate_chars) & line.rlike(
        f"(?i){'|'.join(BOILERPLATE_PHRASES)}"
    )
    is_noisy = bind_once(
        count_matches(line, NOISE),
        lambda num_runs: (num_runs >= 2)
        & (num_runs > rules.max_noise_per_word * num_words),
    )
    return (
        when(~has_word(line), lit(None))
        .when(is_menu | is_label, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(SENTENCE_END) | is_noisy, "punctuation")
    )


def _remove_invalid_lines(judged: Column) -> Column:
    def count_violations(rule: str) -> Column:
        violations = F.filter(judged, lambda entry: entry["fault"] == rule)
        return size(violations).cast("long").alias(f"n_{rule}_lines")

    valid_lines = F.filter(judged, lambda entry: isnull(entry["fault"]))["line"]
    invalid_lines = F.filter(judged, lambda entry: isnotnull(entry["fault"]))["line"]
    return struct(
        array_join(valid_lines, "\n").alias("clean_text"),
        *map(count_violations, ("navigation", "boilerplate", "punctuation")),
        length(array_join(invalid_lines, "")).cast("long").alias("lost_chars"),
    )


def _compute_text_metrics(text: Column, words: Column) -> Column:
    nonblank_lines = F.filter(split_lines(text), has_word)
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matches(text, SYMBOL),
        "n_dup_lines": bind_once(
            nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Integers sort much faster than strings, so each n-gram is first encoded as a truncated hash
    with its position in the low bits. Only n-grams that share a hash are then compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, REPEAT_WINDOW)),
        ]

    def encode_key(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(start)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    keys = transform(window_starts(words, REPEAT_WINDOW), encode_key)
    candidate_keys = array_distinct(
        _find_duplicate_items(keys, lambda key: shiftright(key, _POSITION_BITS))
    )
    duplicates = _find_duplicate_items(
        transform(candidate_keys, decode_key), lambda ngram: ngram["phrase"]
    )
    starts = array_distinct(duplicates["start"])
    covered_positions = transform(
        starts, lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return size(array_distinct(flatten(covered_positions)))


def _find_duplicate_items(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return items that share a key with an adjacent item in sort order. Items may appear twice."""

    def pair_if_duplicate(left: Column, right: Column) -> Column:
        return when(key_fn(left) == key_fn(right), array(left, right))

    def compare_adjacent(sorted_items: Column) -> Column:
        return zip_with(
            sorted_items,
            F.slice(sorted_items, 2, size(sorted_items)),
            pair_if_duplicate,
        )

    return flatten(
        F.filter(
            bind_once(sort_array(items), compare_adjacent),
            lambda pair: pair.isNotNull(),
        )
    )
