"""Deduplicate passages across a corpus using sliding windows of consecutive lines.

Only digests and line numbers are shuffled to find duplicates; the texts are shuffled once, to join
them to the line numbers to remove. Only built-in DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    isnull,
    lit,
    md5,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from apron.llm.expressions import (
    WHITESPACE,
    bind_once,
    split_lines,
    unique_column_name,
    window_starts,
    expand_struct,
)
from apron.operators.joins import lookup_join
from apron.scratch import materialize


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate passages from each ``text`` and add ``n_lines`` and ``n_removed_lines``.

    A window is ``window_lines`` consecutive non-blank lines, each trimmed before comparison. Its
    first occurrence, by ``doc_id`` and then by position, is kept. Every later one, in the same
    document or another, is removed together with the blank lines inside it, and overlapping
    windows are merged. A line is removed if any later occurrence covers it.

    A text shorter than one window is unchanged, and null stays null, counting as one empty line.
    Null ids sort first. Rows with the same id and text are treated as one document and get the
    same result; different texts with the same id are ordered by a hash of the text.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    join_key = unique_column_name(documents, "_document")
    covered_col = unique_column_name(documents, "_covered")
    document_key = struct("doc_id", xxhash64("text").alias("version"))

    windows = materialize(
        documents.select(
            document_key.alias("document"),
            inline(_hash_line_windows("text", window_lines)),
        )
    )
    removals = (
        _find_duplicate_windows(windows)
        .groupBy(col("document").alias(join_key))
        .agg(
            flatten(collect_list(sequence("first_line", "last_line"))).alias(
                covered_col
            )
        )
    )
    # Build the hash table on the narrow side to stream the texts; a sort-merge join would sort them.
    joined = documents.withColumn(join_key, document_key).join(
        removals.hint("shuffle_hash"), join_key, "left"
    )
    deduplicated = bind_once(
        split_lines("text"),
        lambda lines: _remove_covered_lines(lines, col(covered_col)),
    )
    return expand_struct(joined, deduplicated).drop(join_key, covered_col)


def _hash_line_windows(text_col: str, window_lines: int) -> Column:
    """Compute the 128-bit ``digest``, ``first_line`` and ``last_line`` of each window of a text."""

    def to_numbered_line(line: Column, index: Column) -> Column:
        return struct(
            btrim(line, lit(WHITESPACE)).alias("content"), index.alias("number")
        )

    def hash_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, index: Column) -> Column:
            passage = array_join(
                F.slice(lines, index + 1, window_lines)["content"], "\n"
            )
            return struct(
                unhex(md5(passage)).alias("digest"),
                first_line["number"].alias("first_line"),
                lines[index + (window_lines - 1)]["number"].alias("last_line"),
            )

        return transform(window_starts(lines, window_lines), hash_window)

    non_blank = F.filter(
        transform(split_lines(text_col), to_numbered_line),
        lambda line: line["content"] != "",
    )
    return bind_once(non_blank, hash_windows)


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return every occurrence of each window except the first.

    Partial aggregation reduces a hot key to one row per task before the shuffle, and the join back
    to its occurrences can be split across tasks. Ranking them would sort them all in one task.
    """
    location = struct("document", "first_line")
    duplicates = (
        windows.groupBy("digest")
        .agg(F.min(location).alias("original"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    return lookup_join(windows, duplicates, ["digest"], "inner").filter(
        location != col("original")
    )


def _remove_covered_lines(lines: Column, covered_indices: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), covered_indices)
    deduplicated_text = array_join(
        transform(remaining_indices, lambda index: lines[index]), "\n"
    )
    num_removed = coalesce(array_size(array_distinct(covered_indices)), lit(0))
    return struct(
        when(isnull(covered_indices), col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        size(lines).cast("long").alias("n_lines"),
        num_removed.cast("long").alias("n_removed_lines"),
    )
