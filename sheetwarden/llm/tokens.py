"""Tokenize text with a `tokenizers` file and chunk the token IDs to fit a training sequence.

IDs are stored as binary little-endian uint32 values. Trainers memory-map this format, and Spark
can move it without processing individual IDs.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetwarden.llm.batches import (
    to_byte_buffer,
    iter_chunk_slices,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
    to_binary_array,
    to_struct_array,
)
from sheetwarden.llm.bpe import PADDING, merge_rows, build_merge_table
from sheetwarden.llm.frames import text_of, resolve_tokenizer_path
from sheetwarden.sources.workspace import share

ID_TYPE = np.dtype("<u4")

_PIECE_COLUMNS = ("piece", "start", "length", "ids")
_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
_WORDS_PER_CALL = 1024
# Latin-1 letters, which are unaffected by normalization and have a simple lowercase mapping.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]{{1,32}}[{_PUNCTUATION}]?$"
_PROBE_TEXT = "It's\t3\n" + " ".join(
    f"{char}ing{char}{punct}" for char in _LETTERS for punct in f" {_PUNCTUATION}"
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: str,
    max_length: int,
    end_id: int,
    by_word: bool = False,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split sequences longer than `max_length`.

    Returns one row per chunk with the `carry` columns and the following columns, which replace
    any `carry` columns of the same name:

    - `piece`: zero-based chunk index within the document. Only the last chunk may be short.
    - `start`, `length`: the chunk's token offset within the document and its token count.
    - `ids`: token IDs encoded as `ID_TYPE`. No special tokens are added other than `end_id`.

    If `tokenizer` is a bare file name, it is resolved against `TOKENIZER_DIR`. For a byte-level
    BPE that has an end-of-word suffix and ignores case and whitespace, `by_word` produces the
    same IDs several times faster. It raises `ValueError` for any other tokenizer.

    Null or empty text produces only `end_id`. Rows are processed independently, so duplicate rows
    and empty tables need no special handling. Memory per task is about 50 times the longest text.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    tokenizer_json = Path(resolve_tokenizer_path(tokenizer)).read_text(encoding="utf-8")
    if by_word and not _WordEncoder.suits(tokenizer_json):
        raise ValueError(f"{tokenizer} cannot encode word by word")
    shared_tokenizer_json = share(docs.sparkSession, tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = (_WordEncoder if by_word else _TextEncoder)(
            shared_tokenizer_json.value
        )
        for texts in batches:
            for batch_slice in iter_chunk_slices(texts):
                yield _chunk_tokens(
                    encoder.encode(texts[batch_slice]), max_length, end_id
                )

    chunks = F.arrow_udf(tokenize_batches, _PIECES_SCHEMA)(text_of())
    chunks_df = docs.select(F.struct(*carry).alias("doc"), F.inline_outer(chunks))
    carry_cols = [
        name
        for name in chunks_df.schema["doc"].dataType.names
        if name.lower() not in _PIECE_COLUMNS
    ]
    return chunks_df.select(
        *(F.col("doc")[name].alias(name) for name in carry_cols), *_PIECE_COLUMNS
    )


class _TextEncoder:
    """Encodes each text by calling the tokenizer directly."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array((encoding.ids for encoding in encodings), pa.list_(pa.int32()))


class _WordEncoder(_TextEncoder):
    """Encodes each distinct word once, using vectorized BPE merges for plain words."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        model = json.loads(self._tokenizer.to_str())["model"]
        vocabulary = model["vocab"]
        suffixes = ("", model["end_of_word_suffix"])
        # Byte-level vocabularies map non-printable bytes to code points starting at 256.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_chars = [
            chr(256 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        ]
        self._byte_ids = [
            np.array([vocabulary[char + suffix] for char in byte_chars])
            for suffix in suffixes
        ]
        self._merged_ids = [vocabulary[left + right] for left, right in model["merges"]]
        pair_ids = (
            [vocabulary[pair[side]] for pair in model["merges"]] for side in (0, 1)
        )
        self._merges = build_merge_table(zip(*pair_ids, self._merged_ids, strict=True))

    @classmethod
    def suits(cls, tokenizer_json: str) -> bool:
        if not json.loads(tokenizer_json)["model"].get("end_of_word_suffix"):
            return False
        try:
            encoder = cls(tokenizer_json)
        except KeyError:
            return False
        added_tokens = encoder._tokenizer.get_added_tokens_decoder().values()
        probe = pa.array([_PROBE_TEXT, *(token.content for token in added_tokens)])
        ids_in_rank_order = bool((np.diff(encoder._merged_ids) > 0).all())
        return ids_in_rank_order and encoder.encode(probe).equals(
            _TextEncoder.encode(encoder, probe)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, spelling=None)
        is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
        widths = pc.if_else(is_plain, pc.binary_length(words.vocabulary), 0).to_numpy()
        encoded_groups = [pa.array([], pa.list_(pa.int32()))]
        for width in np.unique(widths):
            word_group = words.vocabulary.filter(widths == width)
            encoded_groups += (
                [self._merge(word_group, width)]
                if width
                else self._hand_over(word_group)
            )
        sorted_positions = widths.argsort(kind="stable").argsort()
        encoded = pa.concat_arrays(encoded_groups).take(sorted_positions[words.codes])
        return to_list_array(
            encoded.flatten(), encoded.offsets.to_numpy()[words.offsets]
        )

    def _merge(self, words: pa.Array, width: int) -> pa.Array:
        word_bytes = to_byte_buffer(pc.utf8_lower(words))[0].reshape(-1, width)
        ids = np.full((len(word_bytes), width + 1), PADDING, np.int32)
        mid_word_ids, end_of_word_ids = self._byte_ids
        ids[:, :width] = mid_word_ids[word_bytes]
        ids[:, width - 1] = end_of_word_ids[word_bytes[:, -1]]
        if (
            ends_with_punct := np.isin(word_bytes[:, -1], list(_PUNCTUATION.encode()))
        ).any():
            ids[ends_with_punct, width - 2] = end_of_word_ids[
                word_bytes[ends_with_punct, -2]
            ]
        merged = merge_rows(ids, self._merges)
        return to_list_array(
            merged[merged != PADDING],
            lengths_to_offsets((merged != PADDING).sum(axis=1)),
        )

    def _hand_over(self, words: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            yield to_list_array(
                np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
            )


def _chunk_tokens(encoded: pa.Array, max_length: int, end_id: int) -> pa.Array:
    end_offsets = encoded.offsets.to_numpy()[1:]
    ids = np.insert(encoded.flatten().to_numpy(), end_offsets, end_id).astype(
        ID_TYPE, copy=False
    )
    doc_lengths = np.diff(end_offsets, prepend=0).astype(np.int64) + 1
    chunk_offsets = lengths_to_offsets(-(-doc_lengths // max_length))
    doc_indices = offsets_to_parent_indices(chunk_offsets)
    chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * max_length, max_length
    )
    chunks = to_struct_array(
        piece=chunk_indices.astype(np.int32),
        start=chunk_indices * max_length,
        length=chunk_lengths,
        ids=to_binary_array(
            ids, lengths_to_offsets(chunk_lengths) * ID_TYPE.itemsize
        ).cast(pa.binary()),
    )
    return to_list_array(chunks, chunk_offsets)
