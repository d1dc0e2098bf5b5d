"""Shuffle-free byte-level byte-pair encoding (BPE) and decoding from a token rank file.

Texts are pre-tokenized with a regex, and each distinct piece in a chunk is encoded once. Pieces are
bucketed by length into the rows of a padded matrix. On each pass, every row merges its leftmost
lowest-ranked pair and shifts the remaining tokens left, until no row has a pair in the vocabulary.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from sheetwarden.llm.batches import (
    CHUNK_BYTES,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    to_struct_array,
    text_udf,
)
from sheetwarden.llm.cuckoo import MISSING, build_table, look_up
from sheetwarden.llm.frames import text_of, resolve_tokenizer_path
from sheetwarden.sources.workspace import share

# Pre-tokenization pattern for the 50k byte-level vocabularies: contractions, words, numbers, other
# characters, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letter and number code points added after Unicode 16.0, the version tiktoken uses for splitting.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHAR_CLASS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_NEWER_CODE_POINTS}]"
)
_NONCHARACTER = chr(0xFFFF)

_ID_BITS = 20
PADDING = (1 << _ID_BITS) - 1
# A row of n bytes takes up to n passes over n columns, so pieces longer than the widest bucket use
# an equivalent heap-based merge.
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 48, 64, 128, 256, 512)


class _Vocabulary(NamedTuple):
    ranks: dict[bytes, int]
    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray


class BytePairCodec:
    """BPE column functions for a vocabulary file with one `base64(token) rank` entry per line.

    A bare file name is resolved against `TOKENIZER_DIR`. The file is read on the driver, and its
    ranks, which must be below 2 ** 20 - 1, are broadcast. There are no special tokens. Rows are
    processed independently, so extra columns, duplicate rows and empty input need no special
    handling. A task needs memory of about 50 times the size of the longest text.

    As in tiktoken, the pattern's letter and number classes follow Unicode 16.0. Newer characters
    are treated as unassigned when splitting, but are still encoded from their original bytes.
    """

    def __init__(
        self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        if regex.compile(pattern).groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._shared = share(
            spark, tuple(_read_vocabulary(resolve_tokenizer_path(path)))
        )
        self._pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token IDs. Null or empty text produces an empty array."""
        encode_fn = functools.partial(
            _encode, shared=self._shared, pattern=self._pattern
        )
        return text_udf(encode_fn, "array<int>")(text_of(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes. Return null for a null array or any null or unknown ID."""
        decode_fn = functools.partial(_decode, shared=self._shared)
        return text_udf(decode_fn, "binary", CHUNK_BYTES // 4)(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single UDF call, returning a struct of `ids` and `decoded`."""
        round_trip_fn = functools.partial(
            _round_trip, shared=self._shared, pattern=self._pattern
        )
        return text_udf(round_trip_fn, "struct<ids: array<int>, decoded: binary>")(
            text_of(text)
        )


def _read_vocabulary(path: str) -> _Vocabulary:
    with open(path, "rb") as file:
        lines = [line.split() for line in file if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= PADDING
    ):
        raise ValueError(
            f"{path} must rank every single byte, and all tokens below {PADDING}"
        )
    tokens_by_rank = dict(zip(ranks.values(), ranks, strict=True))
    merges = (
        (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    )
    return _Vocabulary(
        ranks,
        pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        ),
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        build_merge_table(merges),
    )


def build_merge_table(merges: Iterable[tuple[int, int, int]]) -> np.ndarray:
    """Build a hash table from `(left, right, merged)` token IDs. The merged ID is also the rank."""
    left, right, merged = np.fromiter(merges, np.dtype((np.int64, 3))).T
    return build_table(left << _ID_BITS | right, merged)


def _round_trip(texts: pa.Array, shared: Broadcast, pattern: str) -> pa.Array:
    ids = _encode(texts, shared, pattern)
    return to_struct_array(ids=ids, decoded=_decode(ids, shared))


def _pretokenize(texts: pa.Array, pattern: str) -> pa.Array:
    compiled = regex.compile(pattern)

    def split_text(text: str, has_newer_chars: bool) -> list[str]:
        if not has_newer_chars:
            return compiled.findall(text, concurrent=False)
        matches = compiled.finditer(regex.sub(_NEWER_CHAR_CLASS, _NONCHARACTER, text))
        return [text[match.start() : match.end()] for match in matches]

    has_newer_chars = pc.match_substring_regex(texts, _NEWER_CHAR_CLASS).to_pylist()
    return pa.array(
        map(split_text, texts.to_pylist(), has_newer_chars), pa.list_(pa.large_string())
    )


def _encode(texts: pa.Array, shared: Broadcast, pattern: str) -> pa.Array:
    pieces = _pretokenize(texts, pattern)
    dict_array = pieces.flatten().view(pa.large_binary()).dictionary_encode()
    encoded = _encode_pieces(dict_array.dictionary, _Vocabulary(*shared.value)).take(
        dict_array.indices
    )
    return to_list_array(
        encoded.flatten(), encoded.offsets.to_numpy()[pieces.offsets.to_numpy()]
    )


def _decode(ids: pa.Array, shared: Broadcast) -> pa.Array:
    vocabulary = _Vocabulary(*shared.value).tokens
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary)))
    )
    row_offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    unknown_idx = pc.indices_nonzero(tokens.is_null()).to_numpy().astype(np.int64)
    is_decodable = pc.and_(
        ids.is_valid(), np.diff(unknown_idx.searchsorted(row_offsets)) == 0
    )
    data, offsets = to_byte_buffer(tokens)
    return pc.if_else(
        is_decodable,
        to_binary_array(data, offsets[row_offsets]).cast(pa.binary()),
        None,
    )


def _encode_pieces(pieces: pa.Array, vocabulary: _Vocabulary) -> pa.Array:
    """Return the token IDs of each piece. Pieces already in the vocabulary skip merging."""
    data, offsets = to_byte_buffer(pieces)
    lengths = np.diff(offsets)
    exact_match_ids = (
        pc.index_in(pieces, value_set=vocabulary.tokens).fill_null(-1).to_numpy()
    )
    rows = np.flatnonzero(exact_match_ids >= 0)
    results = [(rows, np.ones(len(rows), np.int64), exact_match_ids[rows])]

    buckets = np.where(
        exact_match_ids >= 0, -1, np.searchsorted(_BUCKET_WIDTHS, lengths)
    )
    for bucket, width in enumerate(_BUCKET_WIDTHS):
        rows = np.flatnonzero(buckets == bucket)
        matrix = np.full((len(rows), width + 1), PADDING, np.int32)
        byte_mask = np.arange(width + 1) < lengths[rows, None]
        matrix[byte_mask] = vocabulary.byte_ids[
            data[concat_ranges(offsets[rows], lengths[rows])]
        ]
        merged = merge_rows(matrix, vocabulary.merges)
        results.append(
            (rows, (merged != PADDING).sum(axis=1), merged[merged != PADDING])
        )
    for row in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
        merged = _merge_by_heap(pieces[row].as_py(), vocabulary.ranks)
        results.append(([row], [len(merged)], merged))

    rows, counts, ids = map(np.concatenate, zip(*results, strict=True))
    return to_list_array(ids.astype(np.int32), lengths_to_offsets(counts)).take(
        rows.argsort(kind="stable")
    )


def merge_rows(ids: np.ndarray, merges: np.ndarray) -> np.ndarray:
    """Apply BPE merges to each row of `ids`, using a table from `build_merge_table`.

    The last column of `ids` must be `PADDING`.
    """

    def look_up_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << _ID_BITS | right
        return look_up(merges, pairs.view(np.uint64)).astype(np.int32)

    result = np.full_like(ids, PADDING)
    source_rows = np.arange(len(ids))
    ranks = look_up_ranks(ids[:, :-1], ids[:, 1:])
    while len(source_rows):
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        if (finished := min_ranks == MISSING).any():
            result[source_rows[finished], : ids.shape[1]] = ids[finished]
            active_rows = np.flatnonzero(~finished)
            state = (source_rows, ids, ranks, merge_pos, min_ranks)
            source_rows, ids, ranks, merge_pos, min_ranks = (
                arr.take(active_rows, axis=0) for arr in state
            )

        rows = np.arange(len(merge_pos))
        prev_pos = np.maximum(merge_pos - 1, 0)
        shift_mask = np.arange(ids.shape[1] - 1) > merge_pos[:, None]
        ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
        ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
        ids[rows, merge_pos] = min_ranks
        ranks[rows, merge_pos] = look_up_ranks(min_ranks, ids[rows, merge_pos + 1])
        ranks[rows, prev_pos] = look_up_ranks(
            ids[rows, prev_pos], ids[rows, prev_pos + 1]
        )
    return result


def _merge_by_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges to one long piece, using a heap and a linked list of token start offsets."""
    next_start = list(range(1, len(piece) + 2))
    prev_start = list(range(-1, len(piece)))
    heap: list[int] = []

    def get_pair_rank(start: int) -> int | None:
        has_pair = start >= 0 and 0 <= next_start[start] < len(piece)
        return (
            ranks.get(piece[start : next_start[next_start[start]]])
            if has_pair
            else None
        )

    def push_pair(start: int) -> None:
        if (rank := get_pair_rank(start)) is not None:
            heapq.heappush(heap, rank * len(piece) + start)

    for start in range(len(piece)):
        push_pair(start)
    while heap:
        rank, start = divmod(heapq.heappop(heap), len(piece))
        if rank == get_pair_rank(start):
            right_start = next_start[start]
            next_start[start], next_start[right_start] = next_start[right_start], -1
            prev_start[next_start[start]] = start
            push_pair(start)
            push_pair(prev_start[start])
    starts = (start for start, stop in enumerate(next_start) if stop >= 0)
    return [ranks[piece[start:stop]] for start, stop in itertools.pairwise(starts)]
