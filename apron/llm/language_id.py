"""Language identification using per-language unigram models over a fixed, shared piece vocabulary.

A text's likelihood in a language is summed over all of its segmentations. Pieces never cross word
boundaries, so the sum factorises over words and each distinct word is scored once per batch.
Only lowercased letters are used, since digits and symbols carry little language signal.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    explode,
    get,
    lit,
    pmod,
    xxhash64,
)

from apron.llm.batches import slice_batches, split_words
from apron.llm.expressions import expand_struct, extract_words
from apron.llm.lattice import Lattice, PieceTrie
from apron.scratch import materialize

UNDETERMINED = "und"

# Caps the model size (one value per language and piece), as it is collected and sent to tasks.
_MAX_LANGUAGES = 512

_SLICE_BYTES = 8 << 20
_LATTICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and piece log probabilities, with one row per language in sorted order."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_languages(
    labelled_df: DataFrame,
    pieces: Sequence[bytes],
    documents_per_language: int = 5000,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang`` by expectation maximisation.

    The vocabulary is fixed. Rows with a null language are ignored.

    Args:
        documents_per_language: Approximate sample size per language. Languages with more rows are
            downsampled by text hash, and the sample is deduplicated. Priors use all rows.
        smoothing: Pseudocount added to every piece in every language.
    """
    labelled_df = labelled_df.select("lang", "text").filter("lang IS NOT NULL")
    counts_by_language = dict(
        labelled_df.groupBy("lang").count().take(_MAX_LANGUAGES + 1)
    )
    if len(counts_by_language) > _MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {_MAX_LANGUAGES} languages")
    languages = sorted(counts_by_language)
    trie = PieceTrie(pieces)
    doc_counts = [counts_by_language[language] for language in languages]

    lang_position = array_position(lit(languages).cast("array<string>"), col("lang"))
    lang_id = lang_position.cast("int") - 1
    hash_bucket = pmod(
        xxhash64("text"), get(lit(doc_counts).cast("array<long>"), lang_id)
    )
    sample = labelled_df.filter(hash_bucket < documents_per_language).distinct()
    words = sample.select(
        lang_id.alias("language"), explode(extract_words("text")).alias("word")
    )
    word_counts = materialize(words.groupBy("language", "word").count())

    log_probs = np.full((len(languages), trie.size), -np.log(trie.size))
    for _ in range(iterations):
        counts = _compute_expected_counts(word_counts, trie, log_probs) + smoothing
        log_probs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return LanguageModel(
        trie, languages, np.log(np.divide(doc_counts, sum(doc_counts))), log_probs
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's most likely language as ``lang_pred``, along with its ``score``.

    The score is the posterior probability, with ties broken by language sort order. The result is
    ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Rows are scored independently, so null ids and duplicates need no special handling.
    """

    @arrow_udf("lang_pred string, score double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, _SLICE_BYTES):
            yield _predict_languages(texts, model)

    return expand_struct(documents, predict_udf("text"))


def _compute_expected_counts(
    word_counts: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step: apply forward-backward per partition, then sum the expected piece counts."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(log_probs)
        for batch in batches:
            for lang_id in batch["language"].unique().to_pylist():
                group = batch.filter(pc.equal(batch["language"], lang_id))
                lattice = Lattice(trie, _normalise_words(group["word"]))
                weights = group["count"].to_numpy()
                counts[lang_id] += lattice.expected_counts(log_probs[lang_id], weights)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"entry": nonzero_indices, "count": counts.flat[nonzero_indices]}
        )

    partial_counts = word_counts.sortWithinPartitions("language").mapInArrow(
        compute_partial_counts, "entry long, count double"
    )
    totals = (
        partial_counts.groupBy("entry").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros_like(log_probs)
    counts.flat[totals["entry"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and keep only its runs of letters, each prefixed with a space."""
    padded = pc.binary_replace_slice(pc.utf8_lower(words), 0, 0, " ")
    return pc.ascii_rtrim(pc.replace_substring_regex(padded, r"[^\pL\pM]+", " "), " ")


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(False)
    if model.languages and has_letter.any():
        log_joint = (
            _compute_log_likelihoods(texts.filter(has_letter), model) + model.log_priors
        )
        labels[has_letter] = np.array(model.languages, object)[log_joint.argmax(axis=1)]
        scores[has_letter] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    columns = [pa.array(labels, pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _compute_log_likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return a log-likelihood matrix with one row per text and one column per language."""
    words = split_words(texts)
    chunks = slice_batches([_normalise_words(words.vocabulary)], _LATTICE_BYTES)
    lattices = [Lattice(model.trie, chunk) for chunk in chunks]

    def score_texts(log_probs: np.ndarray) -> np.ndarray:
        word_scores = np.concatenate(
            [lattice.log_likelihoods(log_probs) for lattice in lattices]
        )
        return np.bincount(
            words.text_of, word_scores[words.codes], minlength=len(texts)
        )

    return np.column_stack([score_texts(row) for row in model.log_probabilities])
