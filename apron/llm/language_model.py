"""Stupid-backoff scores from the n-gram counts of a whole corpus (Brants et al., 2007).

The model stays distributed. Scoring is a count, a join and a sum:

1. Documents are hashed into blocks, and each block is exploded into its n-grams.
2. The n-grams are hash-partitioned. Each partition aggregates its part of the count table and
   joins it to the exploded n-grams.
3. The joined counts are shuffled back to their blocks, where scores are summed per document.

N-grams are pre-aggregated per block, so the most frequent word costs one entry per block. The
entries for each (block, partition) pair are packed into one row: as separate rows, three per word,
they would be many times the size of the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from apron.llm import varints
from apron.llm.batches import (
    EncodedWords,
    extend_hashes,
    find_run_boundaries,
    slice_batches,
    split_words,
    hash_words,
)

# Target text size per block, which bounds a task's memory at about 40 times this value.
BLOCK_BYTES = 6 << 20

# Hash bits kept in an n-gram key in addition to the partition bits. Partitions grow in number
# rather than in size, so about one lookup in a hundred million hits a hash collision.
_BITS_WITHIN_PARTITION = 48

# Key of the empty n-gram. It occurs once per word, so its count is the corpus word count.
_EMPTY_NGRAM = np.uint64(0)

_NGRAMS_SCHEMA = f"block int, partition int, {varints.COUNTED_KEYS_SCHEMA}"
_JOINED_SCHEMA = "block int, partition int, counts binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backoffs long, n_unseen long, log10_score double"
)

# For one n-gram order: a mask of the words that end an n-gram, and the keys or counts.
_PerWordArrays = tuple[np.ndarray, np.ndarray]


def count_ngrams(
    corpus: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Build the count table of all n-grams up to ``order``, with one row per hash partition.

    The table can be saved and passed to ``score_documents`` later. Null texts are ignored.
    """
    num_blocks = _estimate_num_blocks(corpus, block_bytes)
    keying = _Keying(order, num_blocks.bit_length())
    partitions = _group_round_robin(
        _explode_ngrams(_group_by_block(corpus, num_blocks), keying), "partition"
    )
    count_table = partitions.applyInArrow(
        _build_count_table, f"partition int, {varints.COUNTED_KEYS_SCHEMA}"
    )
    return count_table.withColumns(
        {name: lit(value) for name, value in asdict(keying).items()}
    )


def score_documents(
    documents: DataFrame,
    counts: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each text against the n-gram counts of a corpus, returning one row per input row.

    A word's score is the count of the longest seen n-gram that ends in it, divided by the count of
    that n-gram's context, times ``backoff`` for each word of context that had to be dropped.
    An unseen word backs off once more and scores 1 / (corpus word count + 1). Words are split on
    ASCII whitespace and are case-sensitive; context does not cross document boundaries.

    ``counts`` is a table from ``count_ngrams``. If omitted, each row is scored against all other
    rows of ``documents`` (leave-one-out): a text included in its own counts would never back off.

    Columns: ``doc_id``, ``n_words``, ``n_backoffs``, ``n_unseen``, ``log10_score`` (the sum over
    the words) and ``perplexity``. A null or empty text gets zeros and a null perplexity. Duplicate
    rows are treated as separate documents, and null ids are passed through.
    """
    if not 0 < backoff <= 1:
        raise ValueError("The backoff must be in (0, 1]")
    num_blocks = _estimate_num_blocks(documents, block_bytes)
    stored = (
        None if counts is None else counts.select("order", "partition_bits").first()
    )
    if stored and stored["order"] < order:
        raise ValueError(f"The counts only reach order {stored['order']}")
    keying = _Keying(
        order, stored["partition_bits"] if stored else num_blocks.bit_length()
    )

    by_block = _group_by_block(documents, num_blocks)
    leave_one_out = counts is None
    ngrams = _explode_ngrams(by_block, keying)
    if leave_one_out:
        # Aggregate and join the counts in the same task, so the n-grams are shuffled only once.
        joined = _group_round_robin(ngrams, "partition").applyInArrow(
            lambda partition: _lookup_counts(partition, *_sum_counts_by_key(partition)),
            _JOINED_SCHEMA,
        )
    else:
        joined = _join_stored_counts(
            ngrams, counts, copies=1 + (num_blocks >> keying.partition_bits)
        )

    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        words = _words(block)
        return _sum_scores(
            block, words, keying.counts(words, block_counts, leave_one_out), backoff
        )

    scores = by_block.cogroup(_group_round_robin(joined, "block")).applyInArrow(
        score_block, _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )


def _estimate_num_blocks(df: DataFrame, block_bytes: int) -> int:
    """Estimate the block count from the total text size plus a small per-row overhead."""
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + 16
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return max(
        math.ceil(total_bytes / block_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group ids and compressed texts into blocks, which stay on disk until the counts are joined.

    Block assignment depends only on row contents, so a retried task sees the same block.
    """

    @arrow_udf("binary")
    def compress_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress = zstandard.ZstdCompressor().compress
        for texts in slice_batches(batches):
            contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            yield pa.array(map(compress, contents), pa.binary())

    block_id = (
        pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int").alias("block")
    )
    return _group_round_robin(
        df.select(block_id, "doc_id", compress_texts("text").alias("text")), "block"
    )


def _group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by a sequential id and partition the groups round-robin; hashing would cause skew."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, id_col).groupBy(id_col)


def _explode_ngrams(by_block: GroupedData, keying: "_Keying") -> DataFrame:
    return by_block.applyInArrow(lambda block: keying.explode(block), _NGRAMS_SCHEMA)


def _sum_counts_by_key(ngrams: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return one partition's distinct keys in ascending order, and the total count of each."""
    keys, counts, _ = varints.unpack_counted_keys(ngrams)
    sort_indices = np.argsort(keys)
    starts = find_run_boundaries(keys[sort_indices])[:-1]
    return keys[sort_indices[starts]], np.add.reduceat(counts[sort_indices], starts)


def _build_count_table(ngrams: pa.Table) -> pa.Table:
    keys, counts = _sum_counts_by_key(ngrams)
    packed = varints.pack_counted_keys(keys, counts, np.array([0, len(keys)]))
    return pa.table({"partition": ngrams["partition"][:1], **packed})


def _lookup_counts(
    ngrams: pa.Table, table_keys: np.ndarray, table_counts: np.ndarray
) -> pa.Table:
    """Look up each block's n-grams in one partition of the count table, defaulting to 0."""
    keys, _, offsets = varints.unpack_counted_keys(ngrams)
    indices = np.searchsorted(table_keys, keys)
    table_keys, table_counts = (
        np.pad(column, (0, 1)) for column in (table_keys, table_counts)
    )
    counts = varints.pack(
        table_counts[indices] * (table_keys[indices] == keys), offsets
    )
    return ngrams.select(["block", "partition"]).append_column("counts", counts)


def _join_stored_counts(
    ngrams: DataFrame, count_table: DataFrame, copies: int
) -> DataFrame:
    """Join to a stored count table, salting it when the input is much larger than its corpus."""

    def group_with_salt(df: DataFrame, salt: Column) -> GroupedData:
        salted_key = col("partition") * copies + col("copy")
        return _group_round_robin(
            df.withColumn("copy", salt).withColumn("share", salted_key), "share"
        )

    def join_partition(queries: pa.Table, stored: pa.Table) -> pa.Table:
        keys, counts, _ = varints.unpack_counted_keys(stored)
        return _lookup_counts(queries, keys, counts)

    all_salts = F.explode(sequence(lit(0), lit(copies - 1)))
    cogrouped = group_with_salt(ngrams, col("block") % copies).cogroup(
        group_with_salt(count_table, all_salts)
    )
    return cogrouped.applyInArrow(join_partition, _JOINED_SCHEMA)


def _sum_scores(
    block: pa.Table,
    words: EncodedWords,
    counts_by_order: Iterator[_PerWordArrays],
    backoff: float,
) -> pa.Table:
    """Sum the word scores of each document, processing n-gram orders from lowest to highest."""
    _, context_counts = next(counts_by_order)
    ratio = 1 / (context_counts + 1)
    backoffs = np.zeros(len(context_counts), np.int32)
    unseen = np.ones(len(context_counts), bool)
    for has_ngram, counts in counts_by_order:
        seen = counts > 0
        ratio[seen] = counts[seen] / np.maximum(context_counts[seen], counts[seen])
        backoffs = np.where(seen, 0, backoffs + has_ngram)
        unseen &= ~seen
        context_counts = np.roll(counts, 1)

    def sum_by_document(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(words.text_of, values, minlength=block.num_rows).astype(
            float
        )

    return pa.table(
        {
            "doc_id": block["doc_id"].cast(pa.int64()),
            "n_words": sum_by_document(None).astype(np.int64),
            "n_backoffs": sum_by_document(backoffs).astype(np.int64),
            "n_unseen": sum_by_document(unseen).astype(np.int64),
            "log10_score": sum_by_document(
                np.log10(ratio) + backoffs * math.log10(backoff)
            ),
        }
    )


@dataclass(frozen=True)
class _Keying:
    """Maps a block's n-grams to partitioned hash keys, and the joined counts back to its words."""

    order: int
    partition_bits: int

    def __post_init__(self) -> None:
        if self.order < 1:
            raise ValueError("The order must be positive")

    @property
    def key_bits(self) -> int:
        return min(self.partition_bits + _BITS_WITHIN_PARTITION, 64)

    def explode(self, block: pa.Table) -> pa.Table:
        """Return the block's distinct n-grams and their counts, with one row per partition."""
        keys, counts = self._distinct(list(self._ngrams(_words(block))))
        partitions = keys >> np.uint64(self.key_bits - self.partition_bits)
        offsets = find_run_boundaries(partitions)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "partition": partitions[offsets[:-1]].astype(np.int32),
                **varints.pack_counted_keys(keys, counts, offsets),
            }
        )

    def counts(
        self, words: EncodedWords, joined: pa.Table, leave_one_out: bool
    ) -> Iterator[_PerWordArrays]:
        """Yield each ``_ngrams`` mask with the count of the n-gram ending at each word, or 0."""
        ngrams = list(self._ngrams(words))
        lookup_keys, _ = self._distinct(ngrams)
        joined_counts, _ = varints.unpack(
            joined.sort_by("partition")["counts"].combine_chunks()
        )
        if len(joined_counts) != len(lookup_keys):
            raise RuntimeError("The documents changed while they were being scored")
        for has_ngram, keys in ngrams:
            distinct_keys, codes = np.unique(keys, return_inverse=True)
            counts = np.zeros(len(has_ngram), np.int64)
            counts[has_ngram] = joined_counts[
                np.searchsorted(lookup_keys, distinct_keys)
            ][codes]
            if leave_one_out:
                doc_ngram_keys = (
                    words.text_of[has_ngram].astype(np.int64) * len(distinct_keys)
                    + codes
                )
                _, codes, in_doc_counts = np.unique(
                    doc_ngram_keys, return_inverse=True, return_counts=True
                )
                counts[has_ngram] -= in_doc_counts[codes]
            yield has_ngram, counts

    def _ngrams(self, words: EncodedWords) -> Iterator[_PerWordArrays]:
        """For n from 0 to ``order``, yield a mask of words ending an n-gram and the n-gram keys."""
        word_hashes = hash_words(words)
        has_ngram = np.ones(len(word_hashes), bool)
        hashes = np.full(len(word_hashes), _EMPTY_NGRAM)
        yield has_ngram, hashes
        has_previous_word = np.diff(words.text_of, prepend=-1) == 0
        for _ in range(self.order):
            hashes = extend_hashes(np.roll(hashes, 1), word_hashes)
            yield has_ngram, hashes[has_ngram] >> np.uint64(64 - self.key_bits)
            has_ngram = np.roll(has_ngram, 1) & has_previous_word

    @staticmethod
    def _distinct(ngrams: list[_PerWordArrays]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            np.concatenate([keys for _, keys in ngrams]), return_counts=True
        )


def _words(block: pa.Table) -> EncodedWords:
    texts = map(zstandard.ZstdDecompressor().decompress, block["text"].to_pylist())
    return split_words(pa.array(texts, pa.large_string()))
