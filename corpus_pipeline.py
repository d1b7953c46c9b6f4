"""Build training batches from raw documents: clean, deduplicate, redact PII and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve their input columns and keep ``n_chars`` up to date. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length

from apron.llm import bpe, pii
from apron.llm.expressions import has_word, apply_text_operator
from apron.llm.line_dedup import remove_repeated_lines
from apron.llm.minhash import drop_near_duplicates
from apron.llm.packing import pack_batches
from apron.llm.quality_rules import clean_documents
from apron.llm.queries import read_table
from apron.llm.vocabularies import load_default_ranks
from apron.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents."""

    def clean(df: DataFrame) -> DataFrame:
        return clean_documents(df).filter("kept").withColumn("text", col("clean_text"))

    return _recompute_char_counts(apply_text_operator(docs, clean))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier passages and drop documents that contained only repeats."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return remove_repeated_lines(df).filter(
            has_word("text") | expr("n_removed_lines = 0")
        )

    return _recompute_char_counts(apply_text_operator(docs, deduplicate))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, plus all documents without words."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders. No rows are dropped, and null text stays null."""
    return _recompute_char_counts(
        pii.redact(docs, pii.fit_detector(pii.planted_examples(docs)))
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence to a batch. Documents without tokens get a row but no batch."""
    return pack_batches(
        docs.withColumn("n_tokens", bpe.count_tokens("text", load_default_ranks()))
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("pii_redaction", redact_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each one to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
