"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Pieces are sorted by length and assigned round-robin to pools of bounded size, so each pool mirrors
the length distribution of the corpus even when it is skewed. Each pool is packed with
`bin_completion`. Sequences with spare capacity are then pooled again and repacked to recover the
space lost to partitioning. Packing uses only the lengths; the other columns are shuffled once.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from sheetwarden.llm.bin_completion import pack_by_bin_completion
from sheetwarden.llm.frames import checkpoint
from sheetwarden.operators.skew import repartition_across_cores, with_running_aggregates
from sheetwarden.sources.workspace import release_materialized

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_PLACEMENT_SCHEMA = (
    "row bigint, length bigint, sequence_id bigint, offset bigint, room bigint"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pool_pieces: int = 1 << 14,
    steps_per_piece: int = 128,
) -> DataFrame:
    """Assign each row to a sequence whose total `length` is at most `capacity`.

    Adds or replaces `sequence_id` (an arbitrary number) and `offset` (contiguous from 0, longest
    piece first). Pieces of equal length are assigned to bins in input order. Duplicate rows count
    as separate pieces, other columns may have any type, and empty input gives empty output.
    Raises `ValueError` if any `length` is null or outside the range 1 to `capacity`.

    `pool_pieces` limits the work per task. The search in a pool stops when it reaches its lower
    bound or exhausts `steps_per_piece`, and uses the best packing found, never worse than best fit.
    """
    nested = pieces.select(F.struct("*").alias("piece"), F.col("length").cast("bigint"))
    rows = checkpoint(nested.withColumn("row", F.monotonically_increasing_id()))
    has_valid_length = F.col("length").between(1, capacity)
    total_count, valid_count = rows.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool.sort_by("row"), capacity, steps_per_piece)

    def pack_in_pools(df: DataFrame, partition_key: Column, n_rows: int) -> DataFrame:
        pooled = df.withColumn(
            "pool", F.pmod(partition_key, F.lit(max(-(-n_rows // pool_pieces), 1)))
        )
        return (
            repartition_across_cores(pooled, "pool")
            .groupBy("pool")
            .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
        )

    ranked = with_running_aggregates(
        rows.select("row", "length"), [], ["length", "row"], {"turn": F.lit(1)}
    )
    placements = checkpoint(pack_in_pools(ranked, F.col("turn"), total_count))
    if total_count > pool_pieces:
        first_pass = placements
        underfilled = placements.where("room > 0")
        repacked = pack_in_pools(
            underfilled, F.xxhash64("sequence_id"), underfilled.count()
        )
        placements = checkpoint(first_pass.where("room = 0").unionByName(repacked))
        release_materialized(first_pass)

    piece = F.col("piece")
    for name in _PLACEMENT_COLUMNS:
        piece = piece.withField(name, F.col(name))
    joined = rows.join(
        placements.select("row", *_PLACEMENT_COLUMNS).hint("shuffle_hash"), "row"
    )
    return joined.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_and_chunk` output into one row per `sequence_id`.

    Each row has the total `length`, the concatenated `ids`, and `pieces`, which lists the `offset`,
    `length`, `doc_id` and `start` of each piece for building attention masks.
    """
    metadata = F.struct("offset", "length", "doc_id", "start")
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct(metadata.alias("piece"), "ids"))
    )
    ids = F.aggregate(
        sorted_pieces["ids"],
        F.lit(b""),
        lambda acc, piece_ids: F.concat(acc, piece_ids),
    )
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        ids.alias("ids"),
        sorted_pieces["piece"].alias("pieces"),
    )


def _pack_pool(pool: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Pack one pool, keeping any existing placements unless repacking uses fewer sequences."""
    lengths = pool["length"].to_numpy()
    bins = pack_by_bin_completion(
        lengths.tolist(), capacity, steps_per_piece * len(pool)
    )
    if "sequence_id" in pool.column_names and len(pool["sequence_id"].unique()) <= len(
        bins
    ):
        return pool.drop_columns("pool")

    packed_lengths = np.fromiter(itertools.chain.from_iterable(bins), np.int64)
    row_ids = np.empty_like(packed_lengths)
    row_ids[packed_lengths.argsort(kind="stable")] = pool["row"].to_numpy()[
        lengths.argsort(kind="stable")
    ]
    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    token_offsets = lengths_to_offsets(packed_lengths)
    bin_indices = offsets_to_parent_indices(bin_offsets)
    return pa.table(
        {
            "row": row_ids,
            "length": packed_lengths,
            "sequence_id": row_ids[bin_offsets[bin_indices]],
            "offset": token_offsets[:-1] - token_offsets[bin_offsets[bin_indices]],
            "room": capacity - np.diff(token_offsets[bin_offsets])[bin_indices],
        }
    )
