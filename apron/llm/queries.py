"""Queries that run each corpus operator with production settings on a directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from apron.llm import bpe, pii
from apron.llm.embedding_dedup import find_embedding_duplicates
from apron.llm.language_id import fit_languages, identify_languages
from apron.llm.language_model import score_documents
from apron.llm.line_dedup import remove_repeated_lines
from apron.llm.minhash import find_near_duplicates
from apron.llm.packing import pack_batches
from apron.llm.quality_ranking import rank_by_quality
from apron.llm.quality_rules import clean_documents
from apron.llm.shingles import SimilarityConfig
from apron.llm.vocabularies import load_default_pieces, load_default_ranks


def backoff_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return score_documents(read_table(spark, source_dir, "documents"))


def length_bucket_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each training sequence in the documents to a length bucket, batch and slot."""
    documents = read_table(spark, source_dir, "documents")
    return pack_batches(
        documents.withColumn("n_tokens", bpe.count_tokens("text", load_default_ranks()))
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strict PII matches, and a list of all spans."""
    documents = read_table(spark, source_dir, "documents")
    detections = pii.find_personal_data(
        documents, pii.fit_detector(pii.planted_examples(documents))
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def pairwise_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    held_out = _in_fold(1, folds=3)
    labels = read_table(spark, source_dir, "labels").filter(~held_out)
    ranked_df = rank_by_quality(read_table(spark, source_dir, "documents"), labels)
    return ranked_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def embedding_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's edges and connected component at cosine similarity >= 0.95."""
    return find_embedding_duplicates(read_table(spark, source_dir, "embeddings"))


def line_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and removed line counts per rule."""
    return clean_documents(read_table(spark, source_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
        *(
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "lost_chars",
        ),
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using word bigrams at similarity >= 0.8."""
    return find_near_duplicates(
        read_table(spark, source_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, source_dir, "documents")
    held_out = _in_fold(2, folds=4)
    model = fit_languages(documents.filter(~held_out), load_default_pieces())
    predictions = identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, source_dir, "documents"), load_default_ranks()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(
        read_table(spark, source_dir, "documents")["doc_id", "text"]
    )


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of the ``doc_id`` string maps to ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
