"""What the corpus operators share within tasks: Arrow batches of texts as NumPy arrays."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 21
ASCII_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

# What a row counts for besides its text, so that a chunk of short texts is bounded as well.
_ROW_OVERHEAD_BYTES = 256


class Words(NamedTuple):
    """The words of several texts: those of text `i` are `codes[offsets[i]:offsets[i + 1]]`."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def text_udf(
    function: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function that applies `function` to chunks of texts and any further columns.

    Working memory is in proportion to `chunk_bytes` or the longest text, whichever is more.
    """

    def over_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_chunk_slices(columns[0], chunk_bytes):
                yield function(*(column[chunk] for column in columns))

    over_chunks.__name__ = getattr(function, "func", function).__name__
    return F.arrow_udf(over_chunks, return_type)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Cut texts, or lists of tokens, into runs of at most `chunk_bytes` or else of one row."""
    length_of = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    before = lengths_to_offsets(
        length_of(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(before.searchsorted(before[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets of the texts in them."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `bytes_of`, as a binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The lists `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Structs whose field names are the keywords."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of `lengths` integers from `starts` on, in a row."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all `columns`."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    changes[[0, -1]] = True
    return np.flatnonzero(changes)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    ordered = np.sort(values)
    offsets = run_offsets(ordered)
    return ordered[offsets[:-1]], np.diff(offsets)


def count_codes_by_text(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Each text's distinct 32-bit codes, in order: the text's number, the code and its count."""
    pairs, counts = count_values(offsets_to_parent_indices(offsets) << 32 | codes)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def split_words(texts: pa.Array, spelling: bytes | None = ASCII_LOWER) -> Words:
    """Translate the bytes of texts by the table `spelling` and split at ASCII white space."""
    data, offsets = to_byte_buffer(texts)
    respelled = to_binary_array(data.tobytes().translate(spelling), offsets).view(
        pa.large_string()
    )
    return encode_nonempty_tokens(pc.ascii_split_whitespace(respelled))


def encode_nonempty_tokens(parts: pa.Array) -> Words:
    """Number the non-empty strings in lists of them."""
    strings = parts.flatten()
    empty = np.flatnonzero(pc.binary_length(strings).to_numpy() == 0)
    encoded = strings.dictionary_encode()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    codes = np.delete(encoded.indices.to_numpy(), empty)
    return Words(codes, offsets - empty.searchsorted(offsets), encoded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def chain_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of 64-bit values. The constants are those of SplitMix64."""
    mixed = earlier * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed += later
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed
