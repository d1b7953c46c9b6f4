"""Byte-level BPE encoding and decoding using a SentencePiece model built from the vocabulary.

Texts are split into pre-tokens that are encoded independently. Special tokens are neither added
nor recognised. Encoding and decoding are both row-wise and require no shuffle.
"""

from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, size
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from apron.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    slice_batches,
)
from apron.llm.bpe_model import serialize_model, to_bytes, to_piece
from apron.llm.expressions import expand_struct

# Pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = np.frombuffer(b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3", np.uint8)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Use large slices, since each distinct word is encoded only once per slice.
_SLICE_BYTES = 8 << 20
_WORDS_PER_CALL = 20_000


def encode(
    documents: DataFrame, ranks: Mapping[bytes, int], packed: bool = False
) -> DataFrame:
    """Tokenize each row's full text, adding ``token_ids`` and ``n_tokens`` columns.

    The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit
    integers, as used in training files. Null text produces no tokens.
    """
    model = serialize_model(ranks)

    @arrow_udf("binary" if packed else "array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, offsets in map(
            _Codec(model).encode, slice_batches(batches, _SLICE_BYTES)
        ):
            yield (
                _pack_token_ids(ids, offsets)
                if packed
                else pa.ListArray.from_arrays(offsets, ids)
            )

    return _with_token_count(
        documents.withColumn("token_ids", encode_udf("text")), packed
    )


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` (array or packed binary) into a ``decoded`` column.

    The result is binary because a token sequence may end mid-character. Null lists and null ids
    produce no bytes; an out-of-vocabulary id raises an error.
    """
    model = serialize_model(ranks)
    packed = dict(df.dtypes)["token_ids"] == "binary"

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(model)
        for ids, offsets in map(
            _unpack_token_ids if packed else _flatten, slice_batches(batches)
        ):
            yield codec.decode(ids, offsets)

    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Apply packed ``encode`` then ``decode`` in one UDF, for checking that encoding is lossless.

    This uses one Python worker per task. Chaining the two functions would use two, each with its
    own model and batches. Null text produces no tokens and decodes to empty bytes.
    """
    model = serialize_model(ranks)

    @arrow_udf("token_ids binary, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(model)
        for texts in slice_batches(batches, _SLICE_BYTES):
            packed = _pack_token_ids(*codec.encode(texts))
            for chunk in slice_batches([packed]):
                columns = [chunk, codec.decode(*_unpack_token_ids(chunk))]
                yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    return _with_token_count(
        expand_struct(documents, round_trip_udf("text")), packed=True
    )


def count_tokens(text: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Count the tokens ``encode`` would produce, without sending the ids back to Spark."""
    model = serialize_model(ranks)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, offsets in map(
            _Codec(model).encode, slice_batches(batches, _SLICE_BYTES)
        ):
            yield pa.array(np.diff(offsets))

    return count_tokens_udf(text)


class _Codec:
    """Wraps the SentencePiece model and pre-tokenizer, loaded once per task."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._splitter = Split(Regex(SPLIT_PATTERN), behavior="isolated")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        words, text_offsets = _split_at_pretoken_boundaries(texts)
        words = words.dictionary_encode()
        starts = range(0, max(len(words.dictionary), 1), _WORDS_PER_CALL)
        encoded = pa.concat_arrays(
            [
                self._encode_words(words.dictionary.slice(start, _WORDS_PER_CALL))
                for start in starts
            ]
        )
        ids, word_offsets = _flatten(encoded.take(words.indices))
        return ids.to_numpy(), word_offsets[text_offsets]

    def decode(self, ids: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Reconstruct each text's bytes from the flat ids and offsets returned by ``encode``."""
        data, token_offsets = to_byte_buffer(self._tokens.take(ids))
        return from_byte_buffer(data, token_offsets[offsets])

    @cached_property
    def _tokens(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return pa.array(map(to_bytes, pieces), pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        splits = list(
            map(
                self._pre_tokens, words.cast(pa.string()).to_numpy(zero_copy_only=False)
            )
        )
        pieces = [
            to_piece(pre_token.encode()) for pre_token in chain.from_iterable(splits)
        ]
        ids = self._processor.encode(pieces, num_threads=1)
        pre_token_offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        word_offsets = pre_token_offsets[
            lengths_to_offsets(np.fromiter(map(len, splits), np.int64))
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return pa.ListArray.from_arrays(word_offsets, flat_ids)

    def _pre_tokens(self, word: str) -> list[str]:
        if word.removeprefix(" ").isalpha():
            return [word]
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(word)]


def _split_at_pretoken_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at pre-token boundaries detectable from two bytes, so the parts deduplicate well.

    The split pattern always breaks before a space or line feed that ends a run of whitespace,
    after such a line feed, and between an ASCII letter and a following ASCII non-letter.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    separators = np.flatnonzero(
        ((data == ord(" ")) | (data == ord("\n"))) & ~is_boundary[1:]
    )
    separators = separators[~np.isin(data[separators + 1], _WHITESPACE_LEAD_BYTES)]
    is_boundary[separators] = is_boundary[
        separators[data[separators] == ord("\n")] + 1
    ] = True
    is_letter = _IS_ASCII_LETTER[data]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries), np.searchsorted(boundaries, offsets)


def _flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def _with_token_count(tokenized: DataFrame, packed: bool) -> DataFrame:
    count = octet_length("token_ids") / 4 if packed else size("token_ids")
    return tokenized.withColumn("n_tokens", count.cast("long"))


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_byte_buffer(ids.astype("<u4"), 4 * offsets)


def _unpack_token_ids(packed: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = to_byte_buffer(packed)
    if (offsets % 4).any():
        raise ValueError("Packed ids take four bytes each")
    return pa.array(data.copy().view("<u4")), offsets // 4
