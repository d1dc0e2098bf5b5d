"""Tests for sequence packing: token IDs against the tokenizer, bin counts against brute force."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheetwarden.llm import queries, tokens
from sheetwarden.llm.bin_completion import best_fit_decreasing, pack_by_bin_completion
from sheetwarden.llm.frames import resolve_tokenizer_path
from sheetwarden.llm.packing import assemble_sequences, pack_pieces
from sheetwarden.llm.tokens import ID_TYPE, tokenize_and_chunk
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_oversized_row,
    make_edge_case_rows,
    make_row,
)


def encode_texts(texts, tokenizer_name=queries.WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def split_into_chunks(rows, chunk_size):
    for (doc_id, *_), ids in zip(rows, encode_texts(row[1] for row in rows)):
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            chunk = np.array(ids[start : start + chunk_size], "<u4")
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes())


def validate_and_count_sequences(packed, capacity):
    end_offsets = defaultdict(int)
    for chunk in sorted(packed, key=lambda row: row.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def compute_min_bins(lengths, capacity):
    """Return the optimal bin count via bitmask DP, minimising (bins, last bin load) per subset."""
    best = {0: (0, capacity)}
    for subset in range(1, 1 << len(lengths)):
        candidates = (
            (best[subset ^ 1 << i], size)
            for i, size in enumerate(lengths)
            if subset >> i & 1
        )
        best[subset] = min(
            (num_bins, load + size) if load + size <= capacity else (num_bins + 1, size)
            for (num_bins, load), size in candidates
        )
    return best[(1 << len(lengths)) - 1][0]


def assert_valid_packing(bins, lengths, capacity):
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


def test_completed_search_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = random.Random(6), 0
    for _ in range(600):
        capacity = rng.choice([20, 31, 100])
        low, high = rng.choice([(1, capacity), (capacity // 6, capacity // 2)])
        lengths = [rng.randint(low, high) for _ in range(rng.randint(0, 11))]
        bins = pack_by_bin_completion(lengths, capacity, steps=10**6)
        assert_valid_packing(bins, lengths, capacity)
        assert len(bins) == compute_min_bins(lengths, capacity)
        num_improved += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert num_improved >= 5


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 50) | st.integers(10, 24), max_size=80), st.integers(0, 300)
)
def test_step_limited_search_is_never_worse_than_best_fit(lengths, steps):
    bins = pack_by_bin_completion(lengths, 50, steps)
    assert_valid_packing(bins, lengths, 50)
    assert len(bins) <= len(best_fit_decreasing(lengths, 50))


@pytest.fixture(scope="module")
def word_encoder():
    return tokens._WordEncoder(
        Path(resolve_tokenizer_path(queries.WORD_TOKENIZER)).read_text("utf-8")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(tokens._LETTERS + "   .,;:!?'") | st.text("aA ."),
        min_size=1,
    )
)
def test_word_encoder_matches_text_encoder(word_encoder, texts):
    expected = tokens._TextEncoder.encode(word_encoder, pa.array(texts))
    assert word_encoder.encode(pa.array(texts)).to_pylist() == expected.to_pylist()


def test_query_packs_token_ids_near_optimally(spark, sample_dir, sample_rows):
    packed = queries.packed_pieces(spark, sample_dir).collect()
    assert Counter(row[:5] for row in packed) == Counter(
        split_into_chunks(sample_rows, 2048)
    )
    assert (
        validate_and_count_sequences(packed, 2048)
        <= sum(row.length for row in packed) // 2048 + 1
    )


def test_query_handles_edge_case_rows(spark, saved):
    edge_case_texts = [
        "ΟΔΟΣ ΟΔΟΣ",
        "e ́ é",
        "a<|endoftext|>b <|",
        "it 's it'\ns",
        "\x85  ",
    ]
    edge_case_texts += ["a " * count for count in (2046, 2047, 2048, 4095)]
    rows = [
        *make_edge_case_rows(),
        make_oversized_row(),
        *(make_row(200 + n, text) for n, text in enumerate(edge_case_texts)),
    ]
    packed = queries.packed_pieces(spark, saved(rows)).collect()
    assert Counter(row[:5] for row in packed) == Counter(split_into_chunks(rows, 2048))
    validate_and_count_sequences(packed, 2048)


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(documents, name):
    rows = make_edge_case_rows()[:76]
    chunks_df = tokenize_and_chunk(
        documents(rows), name, 64, 0, by_word=name == queries.WORD_TOKENIZER
    )
    actual = defaultdict(dict)
    for sequence in assemble_sequences(pack_pieces(chunks_df, 64)).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert len(ids) == sequence.length <= 64
        for offset, length, doc_id, start in sequence.pieces:
            actual[doc_id].update(enumerate(ids[offset : offset + length], start))
    expected = encode_texts((row[1] for row in rows), name)
    assert actual == {row[0]: dict(enumerate(ids)) for row, ids in zip(rows, expected)}


def test_extra_columns_are_passed_through_or_overwritten(documents):
    chunks_df = tokenize_and_chunk(
        documents([make_row(1, None)]), queries.WORD_TOKENIZER, 8, 7, carry=["*"]
    )
    (packed,) = pack_pieces(chunks_df, 8).collect()
    input_values = {name: f"own {name}" for name in CONFLICTING_COLUMN_NAMES}
    expected = input_values | {
        "piece": 0,
        "start": 0,
        "length": 1,
        "ids": b"\7\0\0\0",
        "offset": 0,
    }
    assert packed.asDict().items() >= expected.items()


def test_empty_table_produces_no_sequences(spark, saved):
    assert queries.packed_pieces(spark, saved([])).collect() == []


def test_rejects_invalid_lengths_and_unsupported_tokenizer(spark, documents):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.createDataFrame([(0,), (None,), (9,), (8,)], "length int"), 8)
    with pytest.raises(ValueError, match="word by word"):
        tokenize_and_chunk(documents([]), "byte_bpe_50k.json", 8, 0, by_word=True)
