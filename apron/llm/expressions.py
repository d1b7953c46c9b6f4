"""Text column expressions and helpers that avoid re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    transform,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds, keeping blank lines. Null text returns one empty line."""
    return split(null_to_empty(text), "\n")


def has_word(text: Column | str) -> Column:
    """Return whether the text contains anything other than ASCII whitespace."""
    return btrim(null_to_empty(text), lit(WHITESPACE)) != ""


def count_matches(text: Column, pattern: str) -> Column:
    """Count the non-overlapping matches of a regular expression."""
    return regexp_count(text, lit(pattern))


def window_starts(items: Column, window_size: int) -> Column:
    """Return the first element of each full sliding window of ``window_size`` array elements."""
    return F.slice(items, 1, greatest(size(items) - (window_size - 1), lit(0)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    An expression referenced directly inside a higher-order array function is re-evaluated for
    every element, which makes the cost quadratic in the text length.
    """
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same name.

    A single-row ``explode`` acts as an optimizer barrier, so downstream filters and projections
    reuse the computed struct instead of re-evaluating it.
    """
    temp_col = unique_column_name(df, "_fields")
    exploded = df.withColumn(temp_col, explode(array(struct)))
    fields = exploded.schema[temp_col].dataType.names
    return exploded.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def apply_text_operator(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that may drop rows or modify ``text``, returning exactly the input columns.

    Passthrough columns are packed into a struct so the operator's output cannot overwrite them.
    """
    passthrough_cols = [
        name for name in documents.columns if name not in ("doc_id", "text")
    ]
    quoted_cols = ("`" + name.replace("`", "``") + "`" for name in passthrough_cols)
    result = operator(
        documents.select("doc_id", "text", F.struct(*quoted_cols).alias("_others"))
    )
    restored_cols = {
        name: col("_others")[name].alias(name) for name in passthrough_cols
    }
    return result.select(*(restored_cols.get(name, name) for name in documents.columns))
