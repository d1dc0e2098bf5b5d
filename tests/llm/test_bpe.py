"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from sheetwarden.llm import queries
from sheetwarden.llm.bpe import SPLIT_PATTERN, BytePairCodec
from tests.llm.corpus import make_edge_case_rows, make_row


def load_reference_encoder(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding(name, **options).encode_ordinary


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, queries.RANKS_FILE)


def test_query_matches_tiktoken(spark, sample_dir, sample_rows):
    encode = load_reference_encoder(queries.RANKS_FILE)
    expected = [
        (
            doc_id,
            len(encode(text)),
            sha256(",".join(map(str, encode(text)))),
            sha256(text),
        )
        for doc_id, text, *_ in sample_rows
    ]
    assert sorted(queries.token_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_50k.tiktoken"])
def test_edge_cases_match_tiktoken_and_round_trip(spark, documents, name):
    rng = random.Random(17)
    alphabets = ("ab", "etaoin", " \n\t\x1c\x85  x", "'stlrev ", "日本語😀é́٣²1.", "=-")
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in (3, 9, 60, 500, 3000)
    ]
    rows = make_edge_case_rows() + [
        make_row(0, text) for text in [*texts, "<|endoftext|>"]
    ]
    codec = BytePairCodec(spark, name)
    encode = load_reference_encoder(name)
    encoded_df = documents(rows).select("text", codec.encode("text").alias("ids"))
    result = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert [row.ids for row in result] == [encode(text or "") for _, text, *_ in rows]
    assert all(row.decoded == (row.text or "").encode() for row in result)


def test_code_point_splitting_matches_tiktoken(documents, codec):
    # An apostrophe is grouped with the preceding character only if that is not a letter, number or space.
    probes = [
        f"{chr(code_point)}'s"
        for code_point in (*range(0xD800), *range(0xE000, 0x40000))
    ]
    texts = [
        "".join(probes[start : start + 256]) for start in range(0, len(probes), 256)
    ]
    encoded = (
        documents([make_row(0, text) for text in texts])
        .select(codec.encode("text"))
        .toArrow()
    )
    encode = load_reference_encoder(queries.RANKS_FILE)
    pairs = zip(texts, encoded[0].to_pylist(), strict=True)
    assert [hex(ord(text[0])) for text, ids in pairs if ids != encode(text)] == []


def test_null_and_unknown_ids_decode_to_null(spark, codec):
    token_id_lists = [[64, 65], [], None, [64, None], [-1], [10**6]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in token_id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [data for (data,) in ids_df.select(codec.decode("ids")).collect()]
    assert decoded == [b"ab", b""] + [None] * 4


@pytest.mark.parametrize("rows", [[], [make_row(1, None)]], ids=["no rows", "no text"])
def test_corpus_without_text_has_no_tokens(documents, codec, rows):
    result = documents(rows).select(codec.round_trip("text")).collect()
    assert [tuple(tokens) for (tokens,) in result] == [([], b"")] * len(rows)
