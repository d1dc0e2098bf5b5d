"""Remove repeated passages from a corpus using suffix arrays (exact substring deduplication).

Building one suffix array over the whole corpus column by column is infeasible: it would take a full
pass over the data for each byte of the longest text. Instead, the corpus is partitioned into
bounded collections of short strings, such that identical windows always land in the same one.

1. A window's anchor (minimizer) is its half-window substring with the smallest hash, so identical
   windows have identical anchors. Consecutive windows that share an anchor form a piece. Only
   hashes and positions are shuffled.
2. Pieces whose anchor occurs only once contain no repeats and are dropped. Pieces with the same
   hash are represented by two occurrences. Within a long duplicate passage, pieces already covered
   by their neighbours are skipped.
3. The bytes of the remaining pieces are fetched, and `column_bwt` sorts their suffixes. A window is
   repeated if it is a common prefix of two adjacent suffixes. This is the only criterion for
   removing bytes.
4. If an anchor has too many pieces for one collection, they are split recursively using longer
   anchors. In the base case the anchor is the whole window, leaving nothing to compare.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import struct_of
from sheetwarden.llm.batches import (
    to_byte_buffer,
    chain_hashes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    to_binary_array,
    to_struct_array,
    text_udf,
)
from sheetwarden.llm.column_bwt import MAX_PREFIX, build_suffix_array
from sheetwarden.llm.frames import checkpoint, document_key, text_of
from sheetwarden.operators.skew import lookup_join
from sheetwarden.sources.files import open_folder
from sheetwarden.sources.workspace import release_materialized, create_scratch_folder

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_PIECES_TYPE = "array<struct<anchor: bigint, digest: bigint, start: int, length: int, lead: int, reach: int>>"
_HASHED_WORD = 8
# Within a collection, a core is encoded as a tag: a byte invalid in UTF-8, then 3 base-255 digits.
_TAG_MARK, _TAG_BYTES = 255, 4
_MAX_WINDOW = 2 * (MAX_PREFIX - _TAG_BYTES)
_WINDOWS_PER_BATCH = 1 << 15


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 200,
    output: str = "passages",
    collection_pieces: int = 1 << 15,
) -> DataFrame:
    """Add or replace the struct column `output`, describing the repeated parts of the full `text`.

    A UTF-8 byte is removed if it lies in a `window`-byte substring that also occurs elsewhere, in
    the same text or another. Occurrences may overlap, and all are removed, including the first.

    - `spans`: the maximal removed ranges, in order, as `start` and `stop` byte offsets.
    - `kept`: the remaining bytes, which may be cut in the middle of a multi-byte character.

    Null text is treated as empty. Every row is returned, even if its `doc_id` is null or
    duplicated; duplicate rows count as repeats of each other. `collection_pieces` controls task
    size and does not affect the result. Empty input gives empty output. Each task needs memory of
    about 20 times the size of the longest text.
    """
    if not 2 * _HASHED_WORD <= window <= _MAX_WINDOW:
        raise ValueError(
            f"window must be between {2 * _HASHED_WORD} and {_MAX_WINDOW} bytes"
        )
    texts = docs.select(
        document_key().alias("key"), text_of().cast("binary").alias("data")
    )
    repeated_spans = _find_repeated_spans(texts, window, window // 2, collection_pieces)

    rows = docs.select(document_key().alias("key"), F.struct("*").alias("doc"))
    result = text_udf(_remove_spans, f"struct<spans: {_SPANS_TYPE}, kept: binary>")(
        text_of("doc.text"), "spans"
    )
    doc_with_result = F.col("doc").withField(f"`{output}`", result).alias("doc")
    return (
        lookup_join(rows, repeated_spans, ["key"])
        .select(doc_with_result)
        .select("doc.*")
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor: int, capacity: int
) -> DataFrame:
    """Return possibly overlapping `spans` covering the repeated windows in each `key`'s `data`."""
    split_udf = text_udf(
        functools.partial(_split_into_pieces, window=window, anchor=anchor),
        _PIECES_TYPE,
    )
    pieces = checkpoint(
        texts.select("key", F.inline_outer(split_udf("data"))).dropna(subset="anchor")
    )
    copies = F.sum(F.when(F.col("reach") > F.col("length"), 2).otherwise(1))
    has_variants = (F.min("digest") < F.max("digest")).alias("differ")
    anchor_stats = pieces.groupBy("anchor").agg(copies.alias("copies"), has_variants)
    repeated_anchors = checkpoint(anchor_stats.where("copies > 1"))
    shared = checkpoint(
        lookup_join(pieces, repeated_anchors.drop("copies"), ["anchor"], "inner")
    )
    release_materialized(pieces, repeated_anchors)

    covering = checkpoint(_select_covering_pieces(shared, window))
    representatives = _select_representatives(shared, covering, copies, window, anchor)
    piece_bytes = checkpoint(_with_piece_bytes(representatives, texts))
    release_materialized(shared)
    piece_spans = _compare_pieces(piece_bytes, window, anchor, capacity)

    def to_text_offsets(span: Column) -> Column:
        # Extend a span that reaches the end of a piece over the run of identical pieces it represents.
        stop = F.when(span["stop"] == F.col("length"), F.col("reach")).otherwise(
            span["stop"]
        )
        return struct_of(
            start=F.col("start") + span["start"], stop=F.col("start") + stop
        )

    repeated_spans = checkpoint(
        lookup_join(covering, piece_spans, ["anchor", "digest"], "inner")
        .groupBy("key")
        .agg(
            F.flatten(F.collect_set(F.transform("spans", to_text_offsets))).alias(
                "spans"
            )
        )
    )
    release_materialized(covering, piece_bytes)
    return repeated_spans


def _select_covering_pieces(shared: DataFrame, window: int) -> DataFrame:
    """Select the pieces needed to cover all repeated spans.

    If all pieces with an anchor are identical, each is repeated in full. Among such pieces starting
    in the same `window`-byte bucket, the first and last overlap and so cover all those in between.
    """
    piece = F.struct("start", "anchor", "digest", "length", "reach")
    buckets = shared.where("NOT differ").groupBy(
        "key", F.floor(F.col("start") / window)
    )
    endpoints = buckets.agg(
        F.array_distinct(F.array(F.min(piece), F.max(piece))).alias("ends")
    )
    fully_repeated = endpoints.select("key", F.inline("ends"))
    return fully_repeated.unionByName(
        shared.where("differ").select(*fully_repeated.columns)
    )


def _select_representatives(
    shared: DataFrame, covering: DataFrame, copies: Column, window: int, anchor: int
) -> DataFrame:
    """Select the first occurrence of each covering piece, plus the last if there are several.

    Every window that can repeat contains the piece's core: the `core` bytes at offset `lead`. The
    core is the anchor or, if all pieces with that anchor are identical, the intersection of the
    piece's windows.
    """
    first = struct_of(key="key", start="start")
    last = struct_of(key="key", start=F.col("start") + F.col("reach") - F.col("length"))
    occurrences = F.slice(
        F.array(F.min(first), F.max(last)), 1, F.least(copies, F.lit(2)).cast("int")
    )
    length = F.col("length")
    has_variants = F.col("differ")
    return (
        lookup_join(
            shared, covering.select("anchor").distinct(), ["anchor"], "left_semi"
        )
        .groupBy("anchor", "digest", "differ", "length", "lead")
        .agg(occurrences.alias("places"))
        .withColumn("core", F.when(has_variants, anchor).otherwise(2 * window - length))
        .withColumn(
            "lead", F.when(has_variants, F.col("lead")).otherwise(length - window)
        )
        .select("anchor", "digest", "length", "lead", "core", F.inline("places"))
    )


def _with_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each piece's bytes, grouping pieces by text so each text is shuffled only once."""
    piece = F.struct("start", "length", "anchor", "digest", "lead", "core")
    pieces_by_text = pieces.groupBy("key").agg(
        F.sort_array(F.collect_list(piece)).alias("piece")
    )
    data = text_udf(_slice_texts, "array<binary>")(
        "data", "piece.start", "piece.length"
    ).alias("data")
    return (
        texts.dropDuplicates(["key"])
        .join(pieces_by_text, "key")
        .select("piece", data)
        .select(F.inline_outer(F.arrays_zip("piece", "data")))
        .select("piece.anchor", "piece.digest", "piece.lead", "piece.core", "data")
    )


def _compare_pieces(
    pieces: DataFrame, window: int, anchor: int, capacity: int
) -> DataFrame:
    """Return the repeated `spans` within each piece, keyed by `anchor` and `digest`."""
    scratch_folder = create_scratch_folder(pieces.sparkSession, "transform")

    def find_repeats(collection: pa.Table) -> pa.Table:
        return _find_repeats_in_collection(collection, window, scratch_folder)

    exceeds_capacity = F.col("count") > max(capacity, 2)
    skewed_anchors = checkpoint(
        pieces.groupBy("anchor").count().where(exceeds_capacity)
    )
    piece_spans = (
        lookup_join(pieces, skewed_anchors, ["anchor"], "left_anti")
        .withColumn(
            "collection", F.pmod(F.xxhash64("anchor"), pieces.count() // capacity + 1)
        )
        .groupBy("collection")
        .applyInArrow(
            find_repeats, f"anchor bigint, digest bigint, spans {_SPANS_TYPE}"
        )
    )
    if skewed_anchors.isEmpty():
        return piece_spans
    skewed_pieces = lookup_join(pieces, skewed_anchors, ["anchor"], "left_semi").select(
        F.struct("anchor", "digest").alias("key"), "data"
    )
    skewed_spans = _find_repeated_spans(
        skewed_pieces, window, window - (window - anchor) // 4, capacity
    )
    return piece_spans.union(skewed_spans.select("key.*", "spans"))


def _find_anchors(
    data: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position (leftmost minimum hash) and the hashes by position."""
    words = np.ndarray(len(data) - _HASHED_WORD + 1, "<u8", data, strides=1)
    hashes, n_hashed = words.copy(), _HASHED_WORD
    while step := min(n_hashed, anchor - n_hashed):
        hashes = chain_hashes(hashes[:-step], hashes[step:])
        n_hashed = n_hashed + step

    position_mask = np.uint64(2 * _WINDOWS_PER_BATCH - 1)
    rolling_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    n_compared = 1
    while step := min(n_compared, window - anchor + 1 - n_compared):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_compared = n_compared + step
    return (rolling_min & position_mask).view(np.int64), hashes


def _split_into_pieces(texts: pa.Array, window: int, anchor: int) -> pa.Array:
    """Split each text into pieces, where `lead` is the offset of the anchor within the piece.

    Periodic text produces runs of identical pieces. Each run is collapsed into one item whose
    `reach` is greater than its `length`.
    """
    data, offsets = to_byte_buffer(texts)
    n_windows = max(len(data) - window + 1, 0)
    runs = [np.empty((3, 0), np.int64)]
    for base in range(0, n_windows, _WINDOWS_PER_BATCH):
        positions, hashes = _find_anchors(
            data[base : base + _WINDOWS_PER_BATCH + window - 1], window, anchor
        )
        run_starts = run_offsets(positions)[:-1]
        runs.append(
            [
                run_starts + base,
                positions[run_starts] + base,
                hashes[positions[run_starts]].view(np.int64),
            ]
        )
    runs = np.concatenate(runs, axis=1)
    run_starts, positions, hashes = runs[:, run_offsets(runs[1])[:-1]]

    # Windows can cross text boundaries. Keep only those fully inside their anchor's text.
    text_indices = offsets.searchsorted(positions, "right") - 1
    starts = np.maximum(run_starts, offsets[text_indices])
    stops = np.minimum(
        np.append(run_starts, n_windows)[1:] + window - 1, offsets[text_indices + 1]
    )
    valid_pieces = np.stack([text_indices, starts, stops, positions, hashes])[
        :, stops - starts >= window
    ]
    text_indices, starts, stops, positions, hashes = valid_pieces

    raw_bytes = data.tobytes()
    byte_ranges = zip(starts.tolist(), stops.tolist(), strict=True)
    contents = (raw_bytes[start:stop] for start, stop in byte_ranges)
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(starts)
    )
    repeat_offsets = run_offsets(text_indices, digests)
    first = repeat_offsets[:-1]
    last = repeat_offsets[1:] - 1
    pieces = to_struct_array(
        anchor=hashes[first],
        digest=digests[first].view(np.int64),
        start=(starts - offsets[text_indices])[first].astype(np.int32),
        length=(stops - starts)[first].astype(np.int32),
        lead=(positions - starts)[first].astype(np.int32),
        reach=(stops[last] - starts[first]).astype(np.int32),
    )
    return to_list_array(
        pieces, text_indices[first].searchsorted(np.arange(len(offsets)))
    )


def _slice_texts(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    list_offsets = lengths_to_offsets(starts.value_lengths().to_numpy())
    sizes = lengths.flatten().to_numpy()
    sliced = data[
        concat_ranges(
            offsets[offsets_to_parent_indices(list_offsets)]
            + starts.flatten().to_numpy(),
            sizes,
        )
    ]
    return to_list_array(
        to_binary_array(sliced, lengths_to_offsets(sizes)).cast(pa.binary()),
        list_offsets,
    )


def _find_repeats_in_collection(
    pieces: pa.Table, window: int, scratch_folder: str
) -> pa.Table:
    pieces = pieces.sort_by([("anchor", "ascending"), ("digest", "ascending")])
    data, offsets = _replace_cores_with_tags(pieces)
    tagged_window_sizes = (window - pieces["core"].to_numpy() + _TAG_BYTES).astype(
        np.uint8
    )
    # Positions that do not start a full window get an unreachable longest common prefix (LCP).
    required_lcp = np.full(len(data), MAX_PREFIX + 1, np.uint16)
    n_windows = np.diff(offsets) - tagged_window_sizes + 1
    required_lcp[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
        tagged_window_sizes, n_windows
    )

    suffix_array, lcp = build_suffix_array(data, offsets, open_folder(scratch_folder))
    match_ranks = np.flatnonzero(lcp >= required_lcp[suffix_array])
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_array[match_ranks]] = is_repeated[
        suffix_array[match_ranks - 1]
    ] = True

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    list_offsets = run_starts.searchsorted(offsets)
    piece_starts = offsets[offsets_to_parent_indices(list_offsets)]
    spans = _to_span_lists(
        run_starts - piece_starts, run_stops - 1 + window - piece_starts, list_offsets
    )
    piece_keys = pieces.select(["anchor", "digest"])
    distinct_indices = run_offsets(
        *(column.to_numpy() for column in piece_keys.columns)
    )[:-1]
    return piece_keys.append_column("spans", spans).take(distinct_indices)


def _replace_cores_with_tags(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Replace each piece's core, shared by all its windows, with a short tag to save sort passes."""
    tags: dict[bytes, bytes] = {}
    tagged_pieces = []
    for data, lead, core in zip(
        *pieces.select(["data", "lead", "core"]).to_pydict().values()
    ):
        digits = (
            len(tags) // _TAG_MARK**power % _TAG_MARK for power in range(_TAG_BYTES - 1)
        )
        tag = tags.setdefault(data[lead : lead + core], bytes([_TAG_MARK, *digits]))
        tagged_pieces.append(data[:lead] + tag + data[lead + core :])
    return to_byte_buffer(pa.array(tagged_pieces, pa.large_binary()))


def _to_span_lists(
    starts: np.ndarray, stops: np.ndarray, list_offsets: np.ndarray
) -> pa.Array:
    return to_list_array(
        to_struct_array(start=starts.astype(np.int32), stop=stops.astype(np.int32)),
        list_offsets,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    text_indices = offsets_to_parent_indices(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    # Shift each text by one extra byte so that spans from adjacent texts are never merged.
    shifts = offsets[text_indices] + text_indices
    starts, stops = (
        np.sort(endpoints.to_numpy() + shifts)
        for endpoints in spans.flatten().flatten()
    )
    is_gap = np.append(starts, np.inf) > np.append(-1, stops)
    starts = (starts - shifts)[is_gap[:-1]]
    stops = (stops - shifts)[is_gap[1:]]
    text_indices = text_indices[is_gap[1:]]

    list_offsets = text_indices.searchsorted(np.arange(len(offsets)))
    boundaries = (np.stack([starts, stops]) + offsets[text_indices]).ravel("F")
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0, np.diff([0, *boundaries, len(data)])
    )
    kept_bytes = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(stops - starts)[list_offsets]
    )
    return to_struct_array(
        spans=_to_span_lists(starts, stops, list_offsets),
        kept=kept_bytes.cast(pa.binary()),
    )
