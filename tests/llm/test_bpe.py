"""Test that encoding matches an independent byte-level BPE and that decoding is lossless."""

import hashlib
import random
import struct
from itertools import product

import pytest
import tiktoken
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from apron.llm import bpe, queries
from apron.llm.bpe_model import serialize_model, to_piece
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    documents,
    get_query_plan,
)

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "expected", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def tangled_texts():
    rng = random.Random(1)
    fragments = [
        *"    \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000\u200b\ufeff\x00▁ĀÿéЖ中あ😀²٣7.'",
        *("the", "'s", "'ll", "'S", "aaaa", "é", "<|endoftext|>", "<unk>"),
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    return [
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)),
        *("".join(map(chr, rng.choices(code_points, k=40))) for _ in range(500)),
        *EDGE_CASE_TEXTS,
        "word " * 200_000,
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_token_ids_match_tiktoken_and_decode_losslessly(
    spark, ranks, expected_ids, tangled_texts, packed
):
    result = bpe.decode(
        bpe.encode(make_corpus(spark, tangled_texts), ranks, packed), ranks
    )
    for text, actual in zip(
        tangled_texts, collect_by_id(result, "token_ids", "n_tokens", "decoded")
    ):
        ids = expected_ids(text)
        stored_ids = struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        assert actual == (stored_ids, len(ids), (text or "").encode())


def test_short_character_class_combinations_match_tiktoken(spark, ranks, expected_ids):
    texts = list(map("".join, product("sé7.' \n\t\xa0", repeat=5)))
    actual = collect_by_id(bpe.encode(make_corpus(spark, texts), ranks), "token_ids")
    assert actual == list(map(expected_ids, texts))


def test_round_trip_matches_encode_then_decode(spark, ranks, tangled_texts):
    docs = make_corpus(spark, tangled_texts).withColumn("decoded", lit("old"))
    columns = ("token_ids", "n_tokens", "decoded")
    expected = bpe.decode(bpe.encode(docs, ranks, packed=True), ranks)
    assert collect_by_id(bpe.round_trip(docs, ranks), *columns) == collect_by_id(
        expected, *columns
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    model = serialize_model(SINGLE_BYTE_VOCAB | {b"bc": 256, b"ab": 257, b"aa": 258})
    processor = SentencePieceProcessor(model_proto=model)
    assert processor.encode([to_piece(b"abc"), to_piece(b"aaa ")]) == [
        [97, 256],
        [258, 97, 32],
    ]


def test_rejects_incomplete_vocabulary():
    with pytest.raises(ValueError, match="single bytes"):
        serialize_model({b"a": 0})
    with pytest.raises(ValueError, match="without gaps"):
        serialize_model(SINGLE_BYTE_VOCAB | {b"ab": 300})


def test_decode_preserves_partial_utf8_skips_nulls_and_rejects_unknown_ids(spark):
    rows = [(0, [195]), (1, None), (2, [97, None, 98]), (3, [256])]
    tokens_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded = bpe.decode(tokens_df.filter("doc_id < 3"), SINGLE_BYTE_VOCAB)
    assert collect_by_id(decoded, "decoded") == [b"\xc3", b"", b"ab"]
    with pytest.raises(Exception, match="out of bounds"):
        bpe.decode(tokens_df, SINGLE_BYTE_VOCAB).collect()


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    docs = documents(spark, [(None, "ab"), (1, None), (1, None)])
    docs = docs.withColumns(
        {"token_ids": lit("old"), "n": bpe.count_tokens("text", SINGLE_BYTE_VOCAB)}
    )
    encoded = bpe.encode(docs, SINGLE_BYTE_VOCAB)
    assert collect_by_id(encoded, "token_ids", "n") == [([97, 98], 2), ([], 0), ([], 0)]


def test_query_hashes_ids_and_bytes_without_shuffle(
    spark, sample_dir, expected_ids, capsys
):
    def compute_digests(text):
        ids = expected_ids(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return tuple(hashlib.sha256(payload).hexdigest() for payload in payloads)

    texts = collect_by_id(queries.read_table(spark, sample_dir, "documents"), "text")
    result = queries.token_round_trip(spark, sample_dir)
    assert collect_by_id(result, "ids_sha256", "decoded_sha256") == list(
        map(compute_digests, texts)
    )
    plan = get_query_plan(result, capsys)
    assert "Exchange" not in plan and plan.count("EvalPython") == 1
    assert plan.count("there_and_back(") == 1
