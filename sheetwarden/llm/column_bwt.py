"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of many strings.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation
sequencing datasets" (2012). Each pass extends one suffix of every string by a byte. It reads the
partial BWT from a file, page by page, inserts one entry per string, and writes the next file.
The symbol counts collected during a pass determine the insert positions for the next one.

Each entry represents a suffix. Its low byte is the symbol preceding the suffix. Its high byte is
the longest common prefix (LCP) length with the previous sorted suffix, capped at `MAX_PREFIX`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

MAX_PREFIX = 255

_PAGE_ENTRIES = 1 << 18
_ENTRY_DTYPE = np.dtype("<u2")
_SYMBOLS = np.arange(256, dtype=np.uint8)


class SuffixArray(NamedTuple):
    """Sorted non-empty suffixes: the start offset of each and its LCP with the previous one."""

    starts: np.ndarray
    common: np.ndarray


class _Insertions(NamedTuple):
    """The latest suffix of each string, in sorted order, with its LCP with each neighbour."""

    start: np.ndarray
    place: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_suffix_array(
    data: np.ndarray,
    offsets: np.ndarray,
    files: fs.FileSystem,
    page_entries: int = _PAGE_ENTRIES,
) -> SuffixArray:
    """Sort the suffixes of the byte strings `data[offsets[i]:offsets[i + 1]]`.

    Suffixes do not cross string boundaries. Each pass writes a uniquely named temporary file in
    the root of `files`, which is deleted afterwards.
    """
    lengths = np.diff(offsets)
    pending = _Insertions(
        *(np.empty(0, dtype) for dtype in (np.intp, np.intp, np.uint8, np.uint8))
    )
    ends = np.empty(0, np.intp)
    with _SequentialFile(files) as bwt_file:
        # Add shorter strings in later passes to keep the file small for as long as possible.
        for column in range(lengths.max(initial=0), 0, -1):
            new_ends = offsets[1:][lengths == column]
            ends = np.concatenate([new_ends, ends])
            pending = _add_empty_suffixes(pending, new_ends)
            with bwt_file.rewrite() as (source, sink):
                pending = _insert_suffixes(pending, data, source, sink, page_entries)
        entries = _merge(
            np.frombuffer(bwt_file.read(), _ENTRY_DTYPE), pending, np.uint8(0)
        )
    starts = _invert_bwt(entries.astype(np.uint8), pending.place, ends)
    return SuffixArray(
        starts[len(ends) :], (entries[len(ends) :] >> 8).astype(np.uint8)
    )


class _SequentialFile:
    """A temporary file that is read sequentially while its replacement is written."""

    def __init__(self, files: fs.FileSystem) -> None:
        self._files = files
        self._names: list[str] = []

    def __enter__(self) -> _SequentialFile:
        return self

    def __exit__(self, *_: object) -> None:
        for name in self._names:
            self._files.delete_file(name)

    @contextmanager
    def rewrite(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        name = uuid.uuid4().hex
        with self._open() as source, self._files.open_output_stream(name, None) as sink:
            self._names.append(name)
            yield source, sink
        if len(self._names) > 1:
            self._files.delete_file(self._names.pop(0))

    def read(self) -> bytes:
        with self._open() as stream:
            return stream.read()

    def _open(self) -> pa.NativeFile:
        if not self._names:
            return pa.BufferReader(b"")
        return self._files.open_input_stream(self._names[-1], None)


def _add_empty_suffixes(insertions: _Insertions, ends: np.ndarray) -> _Insertions:
    """Prepend the empty suffixes of the strings ending at `ends`, which sort before all others."""
    zero_lcp = np.zeros(len(ends), np.uint8)
    empty_suffixes = (ends, np.arange(len(ends)), zero_lcp, zero_lcp)
    shifted = insertions._replace(place=insertions.place + len(ends))
    return _Insertions(*map(np.concatenate, zip(empty_suffixes, shifted, strict=True)))


def _merge(
    existing: np.ndarray, insertions: _Insertions, symbols: np.ndarray
) -> np.ndarray:
    """Merge `insertions` into the `existing` entries and update the affected LCP values."""
    merged = np.empty(len(existing) + len(insertions.place) + 1, _ENTRY_DTYPE)
    is_existing = np.ones(len(merged) - 1, bool)
    is_existing[insertions.place] = False
    merged[:-1][is_existing] = existing
    byte_view = merged.view(np.uint8)
    byte_view[0::2][insertions.place] = symbols
    byte_view[3::2][insertions.place] = insertions.below
    byte_view[1::2][insertions.place] = insertions.above
    return merged[:-1]


def _insert_suffixes(
    pending: _Insertions,
    data: np.ndarray,
    source: pa.NativeFile,
    sink: pa.NativeFile,
    page_entries: int,
) -> _Insertions:
    """Copy `source` to `sink`, inserting the `pending` suffixes; return them extended by a byte."""
    symbols = data[pending.start - 1]
    source_positions = pending.place - np.arange(len(symbols))
    scanner = _RankScanner(len(symbols))
    num_read = start = 0
    while True:
        page = np.frombuffer(
            source.read(page_entries * _ENTRY_DTYPE.itemsize), _ENTRY_DTYPE
        )
        is_last = len(page) < page_entries
        # Every page but the last ends with an existing entry, so an inserted entry's successor
        # is in the same page.
        stop = (
            len(symbols)
            if is_last
            else source_positions.searchsorted(num_read + len(page))
        )
        page_insertions = _Insertions(*(column[start:stop] for column in pending))
        page_insertions = page_insertions._replace(
            place=page_insertions.place - (num_read + start)
        )
        merged = _merge(page, page_insertions, symbols[start:stop])
        if len(merged):
            sink.write(merged.data)
            scanner.read_page(merged, page_insertions.place, start)
        if is_last:
            return scanner.lengthened(pending.start, symbols)
        num_read, start = num_read + len(page), stop


class _RankScanner:
    """Finds each inserted entry's rank and neighbours among the entries with the same symbol.

    Prepending the same symbol preserves suffix order, so those neighbours become adjacent to the
    extended suffix. State from earlier pages is carried over as a summary: the last entry of each
    symbol, and the minimum LCP between consecutive summary entries.
    """

    def __init__(self, num_insertions: int) -> None:
        self._counts = np.zeros(256, np.intp)
        self._rank = np.empty(num_insertions, np.intp)
        self._above = np.empty(num_insertions, np.uint8)
        self._below = np.empty(num_insertions, np.uint8)
        self._summary = np.empty(0, _ENTRY_DTYPE)
        # Inserted entries in the summary whose next entry with the same symbol is not yet known.
        self._waiting = self._waiting_places = np.empty(0, np.intp)

    def read_page(self, page: np.ndarray, positions: np.ndarray, first_id: int) -> None:
        """Scan a page whose inserted entries are at `positions`, numbered from `first_id`."""
        summary_size = len(self._summary)
        entries = np.concatenate([self._summary, page])
        symbols = entries.astype(np.uint8)
        lcp = (entries >> 8).astype(np.uint8)
        ids = np.concatenate(
            [self._waiting, np.arange(first_id, first_id + len(positions))]
        )
        positions = np.concatenate([self._waiting_places, positions + summary_size])

        by_symbol = symbols.argsort(kind="stable")
        is_inserted = np.zeros(len(entries), bool)
        is_inserted[positions] = True
        slots = np.empty(len(positions), np.intp)
        inserted_symbols = symbols[positions]
        slots[inserted_symbols.argsort(kind="stable")] = is_inserted.take(
            by_symbol, mode="wrap"
        ).nonzero()[0]
        bucket_ends = symbols.searchsorted(_SYMBOLS, "right", by_symbol)
        bucket_starts = np.concatenate([[0], bucket_ends[:-1]])

        local_rank = slots - bucket_starts[inserted_symbols]
        predecessors = by_symbol[slots - (local_rank > 0)]
        successors = by_symbol[slots + (slots + 1 < bucket_ends[inserted_symbols])]
        reversed_lcp = np.append(lcp[::-1], np.uint8(0))
        self._below[ids] = _extended_lcp(reversed_lcp, positions, successors)
        self._counts[symbols[:summary_size]] -= 1
        in_page = slice(len(self._waiting), None)
        page_ids = slice(first_id, first_id + len(positions) - len(self._waiting))
        self._above[page_ids] = _extended_lcp(
            reversed_lcp, predecessors[in_page], positions[in_page]
        )
        self._rank[page_ids] = (self._counts[inserted_symbols] + local_rank)[in_page]
        self._counts += bucket_ends - bucket_starts

        last_positions = np.sort(
            by_symbol[bucket_ends[bucket_ends > bucket_starts] - 1]
        )
        min_lcp = np.minimum.reduceat(
            lcp, np.concatenate([[0], last_positions[:-1] + 1])
        )
        self._summary = symbols[last_positions] | min_lcp.astype(_ENTRY_DTYPE) << 8
        self._waiting = ids[successors == positions]
        self._waiting_places = is_inserted[last_positions].nonzero()[0]

    def lengthened(self, starts: np.ndarray, symbols: np.ndarray) -> _Insertions:
        """Return the inserted suffixes with their `symbols` prepended, positioned by LF mapping."""
        bucket_starts = len(symbols) + np.cumsum(self._counts) - self._counts
        order = symbols.argsort(kind="stable")
        columns = (
            starts - 1,
            bucket_starts[symbols] + self._rank,
            self._above,
            self._below,
        )
        return _Insertions(*(column[order] for column in columns))


def _extended_lcp(
    reversed_lcp: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP of entries `left` and `right` plus one, or 0 where they are the same entry.

    The LCP array is passed in reverse so that `reduceat` skips the gaps between ranges.
    """
    if not len(left):
        return np.empty(0, np.uint8)
    bounds = len(reversed_lcp) - 2 - np.stack([right, left], axis=1).ravel()
    min_lcp = np.minimum.reduceat(reversed_lcp, bounds)[::2]
    return (np.minimum(min_lcp, MAX_PREFIX - 1) + 1) * (left != right)


def _invert_bwt(
    symbols: np.ndarray, full_string_rows: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Recover each suffix's start offset by walking every string back from its empty suffix.

    The entries at `full_string_rows` represent whole strings, which have no preceding symbol.
    """
    keys = symbols.astype(np.uint16)
    keys[full_string_rows] = 256
    lf_mapping = np.empty(len(keys), np.intp)
    lf_mapping[keys.argsort(kind="stable")] = np.arange(
        len(ends), len(ends) + len(keys)
    )
    starts = np.empty(len(keys), np.intp)
    rows, offsets = np.arange(len(ends)), ends
    while len(rows):
        starts[rows] = offsets
        rows = lf_mapping[rows]
        is_active = rows < len(keys)
        rows = rows[is_active]
        offsets = offsets[is_active] - 1
    return starts
