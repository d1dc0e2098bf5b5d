"""Exact top-k search by inner product in a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it (Jagadish et al., "iDistance: An
adaptive B+-tree based indexing method for nearest neighbor search", 2005). Sorted by key, they form
annuli around the pivots, and consecutive annuli are packed into shards of bounded size.

By the triangle inequality, the distance from a query to any vector in an annulus is at least the
difference between their distances to the pivot. Since `2 q.x = |q|^2 + |x|^2 - |q - x|^2`, this
gives an upper bound on the score. Queries are grouped into blocks, and each block first scans the
seed shards that cover its keys. The k-th best score from that pass sets the search radius, and only
shards within it are scanned next. Within a shard, annuli are scanned in descending order of their
bound, and a query terminates once every remaining bound is below its k-th best score.

Pruning depends on the data: it is effective for clustered vectors and skips nothing for uniform
high-dimensional ones. The result is exact in both cases.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwarden.functions.columns import struct_of
from sheetwarden.llm.batches import (
    to_list_array,
    run_offsets,
    to_struct_array,
    text_udf,
)
from sheetwarden.llm.frames import checkpoint
from sheetwarden.operators.skew import lookup_join, with_running_aggregates

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_ANNULI_PER_SHARD = 16
_BLOCKS_PER_SHARD = 16
_KMEANS_ITERATIONS = 8
_MIN_PIVOTS = 64
# Widen bounds by this fraction of the squared norms to absorb rounding error in the distances.
_ROUNDING_TOLERANCE = 1e-6
_SHARD_SCHEMA = """shard bigint, ids array<bigint>, vectors binary,
    annuli array<struct<pivot: int, inner: double, outer: double, square: double, stop: int>>"""
_MATCHES_SCHEMA = (
    "block bigint, query int, query_id bigint, vec_id bigint, score bigint"
)


@dataclass(frozen=True)
class PivotIndex:
    """Broadcast pivots and a checkpointed table with one row per shard of `shard_rows` vectors."""

    pivots: Broadcast
    shards: DataFrame
    shard_rows: int


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`.

    Returns null if the vector is null or has a null or non-finite component.
    """
    all_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def build_index(
    vectors: DataFrame,
    n_pivots: int | None = None,
    sample_rows: int = 4096,
    shard_values: int = 1 << 19,
) -> PivotIndex:
    """Build an index over the `vec_id` and integer `vector` columns; other columns are ignored.

    The pivots are the k-means centroids of a hash-based sample of at most `sample_rows` rows. Rows
    with a null id, vector or component are dropped. Shorter vectors are zero-padded, and duplicate
    rows are kept. Each shard holds about `shard_values` components. `n_pivots` defaults to one per
    shard, capped at a quarter of `sample_rows`, with a minimum of 64.
    """
    valid_df = _filter_valid_vectors(vectors)
    n_rows, dim = valid_df.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    bucket = F.pmod(F.xxhash64("vec_id", "vector"), max(n_rows, 1))
    sample = (
        valid_df.where(bucket < 2 * sample_rows)
        .orderBy(bucket, "vector")
        .limit(sample_rows)
    )
    points = _to_matrix(sample.toArrow()["vector"].combine_chunks(), dim).astype(float)
    shard_rows = max(shard_values // dim, _BLOCKS_PER_SHARD)
    n_pivots = n_pivots or max(min(n_rows // shard_rows, sample_rows // 4), _MIN_PIVOTS)
    pivots = vectors.sparkSession.sparkContext.broadcast(_fit_kmeans(points, n_pivots))
    return PivotIndex(
        pivots, _build_sorted_shards(valid_df, pivots, shard_rows), shard_rows
    )


def search(
    index: PivotIndex, queries: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return up to `k` matches with the highest inner product for each query (`vec_id`, `vector`).

    The result has `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties are broken by the
    smaller id. With `skip_own_id`, indexed rows with the query's id are excluded. Queries that
    share an id are ranked independently. Scores are clamped to the int64 range. Nulls and vector
    lengths are handled as in `build_index`. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    blocks = _build_sorted_shards(
        _filter_valid_vectors(queries),
        index.pivots,
        index.shard_rows // _BLOCKS_PER_SHARD,
    )
    blocks = blocks.toDF("block", "query_ids", "queries", "keys")
    annuli_df = index.shards.select("shard", F.inline("annuli"))
    scan_fn = functools.partial(
        _scan_shards, pivots=index.pivots, k=k, skip_own_id=skip_own_id
    )

    def find_matches(
        block_shard_pairs: DataFrame, query_blocks: DataFrame
    ) -> DataFrame:
        with_queries = lookup_join(block_shard_pairs, query_blocks, ["block"], "inner")
        with_shards = lookup_join(with_queries, index.shards, ["shard"], "inner")
        return with_shards.drop("keys").mapInArrow(scan_fn, _MATCHES_SCHEMA)

    seed_shards = checkpoint(_find_seed_shards(blocks, annuli_df))
    null_thresholds = F.lit(None).cast("array<struct<query: int, score: bigint>>")
    seed_matches = checkpoint(
        _top_k(
            find_matches(seed_shards, blocks.withColumn("floors", null_thresholds)), k
        )
    )
    thresholds = F.collect_list(F.struct("query", "score")).alias("floors")
    kth_scores = seed_matches.where(F.col("rank") == k).groupBy("block").agg(thresholds)
    blocks = blocks.join(kth_scores, "block", "left")

    remaining_shards = _find_candidate_shards(blocks, annuli_df, index.pivots).subtract(
        seed_shards
    )
    all_matches = seed_matches.drop("rank").union(
        find_matches(remaining_shards, blocks)
    )
    return _top_k(all_matches, k).select("query_id", "rank", "vec_id", "score")


def _top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("block", "query").orderBy(
        F.desc("score"), "vec_id"
    )
    return matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _build_sorted_shards(
    df: DataFrame, pivots: Broadcast, shard_rows: int
) -> DataFrame:
    """Sort rows by key and pack them into equal-sized shards, regardless of key skew."""
    key_udf = text_udf(
        functools.partial(_assign_pivot_keys, pivots=pivots),
        "struct<pivot: int, radius: double>",
    )
    keyed = df.withColumn("key", key_udf("vector")).select("vec_id", "vector", "key.*")
    numbered = with_running_aggregates(
        keyed, [], ["pivot", "radius", "vec_id"], {"place": F.lit(1)}
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _serialize_shard(shard.sort_by("place"), pivots.value.shape[1])

    sharded = numbered.withColumn("shard", F.floor(F.col("place") / shard_rows))
    return checkpoint(sharded.groupBy("shard").applyInArrow(pack_shard, _SHARD_SCHEMA))


def _find_shards_in_ranges(ranges: DataFrame, annuli_df: DataFrame) -> DataFrame:
    """Map each `block` to the shards that overlap its radius range (`pivot`, `least`, `most`).

    Shards are contiguous in key order, so this range join sorts the range endpoints together with
    the shard boundaries and never compares a range with a shard it does not overlap. A range that
    falls in the gap between two shards matches both.
    """

    def make_endpoint(radius_col: str, side: int) -> Column:
        return struct_of(pivot="pivot", radius=radius_col, side=F.lit(side))

    # On equal keys, range starts sort before all shard boundaries and range ends sort after them.
    endpoints = F.array(
        F.min(make_endpoint("inner", 1)), F.max(make_endpoint("outer", 2))
    ).alias("ends")
    shard_bounds = (
        annuli_df.groupBy("shard").agg(endpoints).select("shard", F.inline("ends"))
    )
    range_bounds = ranges.select(
        "block",
        "least",
        F.inline(F.array(make_endpoint("least", 0), make_endpoint("most", 3))),
    )
    side, shard = F.col("side"), F.col("shard")
    merged = with_running_aggregates(
        range_bounds.unionByName(shard_bounds, allowMissingColumns=True),
        [],
        ["pivot", "radius", "side", "shard"],
        latest={
            "last_begun": F.when(side == 1, shard),
            "first_open": F.when(side == 2, shard + 1),
        },
    )
    first_shard = F.zeroifnull(F.max(F.when(side == 0, F.col("first_open"))))
    shard_ids = F.sequence(first_shard, F.zeroifnull(F.max("last_begun"))).alias(
        "shards"
    )
    overlaps = (
        merged.where(shard.isNull()).groupBy("block", "pivot", "least").agg(shard_ids)
    )
    return overlaps.select("block", F.explode("shards").alias("shard"))


def _find_seed_shards(blocks: DataFrame, annuli_df: DataFrame) -> DataFrame:
    """Map each query block to the shards that cover the midpoints of its annuli."""
    midpoint_range = dict.fromkeys(
        ("least", "most"), (F.col("inner") + F.col("outer")) / 2
    )
    ranges = blocks.select("block", F.inline("keys")).withColumns(midpoint_range)
    return _find_shards_in_ranges(ranges, annuli_df).distinct()


def _find_candidate_shards(
    blocks: DataFrame, annuli_df: DataFrame, pivots: Broadcast
) -> DataFrame:
    squares = np.zeros(len(pivots.value))
    radii = np.full(len(pivots.value), np.nan)
    for pivot, *maxima in (
        annuli_df.groupBy("pivot").agg(F.max("square"), F.max("outer")).collect()
    ):
        squares[pivot], radii[pivot] = maxima
    ranges_fn = functools.partial(
        _candidate_radius_ranges, pivots=pivots, squares=squares, radii=radii
    )
    ranges = blocks.mapInArrow(
        ranges_fn, "block bigint, pivot int, least double, most double"
    )
    return _find_shards_in_ranges(ranges, annuli_df)


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to `dim` components.

    Truncation is safe because the extra components would only be multiplied by zeros in the index.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points, dtype=float).sum(axis=1)


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        _squared_norms(points)[:, None]
        + _squared_norms(pivots)
        - 2 * points.astype(float) @ pivots.T
    )
    return np.sqrt(squared.clip(0))


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[:n_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _pivot_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return centroids


def _assign_pivot_keys(vectors: pa.Array, pivots: Broadcast) -> pa.Array:
    distances = _pivot_distances(
        _to_matrix(vectors, pivots.value.shape[1]), pivots.value
    )
    return to_struct_array(
        pivot=distances.argmin(axis=1).astype(np.int32), radius=distances.min(axis=1)
    )


def _serialize_shard(rows: pa.Table, dim: int) -> pa.Table:
    """Serialize a shard to one row, storing components in the smallest integer type that fits."""
    vectors = _to_matrix(rows["vector"].combine_chunks(), dim)
    min_dtype = np.min_scalar_type(min(int(vectors.min()), -int(vectors.max()) - 1))
    pivots = rows["pivot"].to_numpy()
    radii = rows["radius"].to_numpy()
    offsets = run_offsets(pivots, np.arange(len(rows)) * _ANNULI_PER_SHARD // len(rows))
    annuli = to_struct_array(
        pivot=pivots[offsets[:-1]],
        inner=radii[offsets[:-1]],
        outer=radii[offsets[1:] - 1],
        square=np.maximum.reduceat(_squared_norms(vectors), offsets[:-1]),
        stop=offsets[1:].astype(np.int32),
    )
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "ids": to_list_array(rows["vec_id"].to_numpy(), [0, len(rows)]),
            "vectors": [vectors.astype(min_dtype.newbyteorder("<")).tobytes()],
            "annuli": to_list_array(annuli, [0, len(annuli)]),
        }
    )


def _deserialize_vectors(
    ids: pa.Scalar, vectors: pa.Scalar, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    buffer = vectors.as_buffer()
    matrix = np.frombuffer(buffer, f"<i{buffer.size // (len(ids) * dim)}").reshape(
        -1, dim
    )
    return ids.values.to_numpy(), matrix


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _score_thresholds(row: pa.StructScalar) -> np.ndarray:
    """Return the minimum score a match needs, for each query in a block."""
    thresholds = np.full(len(row["query_ids"]), _LOWEST)
    if row["floors"].is_valid:
        query_idx, scores = row["floors"].values.flatten()
        thresholds[query_idx.to_numpy()] = scores.to_numpy()
    return thresholds


def _squared_search_radius(
    queries: np.ndarray, thresholds: np.ndarray, squares: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return the largest squared distance at which a vector can still meet a query's threshold.

    The result has one row per query and one column per squared vector norm in `squares`.
    """
    norm_sums = _squared_norms(queries)[:, None] + squares
    min_scores = np.where(thresholds == _LOWEST, -np.inf, thresholds)[:, None]
    return (
        norm_sums
        + _ROUNDING_TOLERANCE * (norm_sums + _squared_norms(pivots))
        - 2 * min_scores
    )


def _candidate_radius_ranges(
    batches: Iterator[pa.RecordBatch],
    pivots: Broadcast,
    squares: np.ndarray,
    radii: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        _, queries = _deserialize_vectors(
            row["query_ids"], row["queries"], pivots.value.shape[1]
        )
        search_radii = np.sqrt(
            _squared_search_radius(
                queries, _score_thresholds(row), squares, pivots.value
            ).clip(0)
        )
        distances = _pivot_distances(queries, pivots.value)
        lower_bounds = (distances - search_radii).min(axis=0)
        yield pa.record_batch(
            {
                "block": np.full(len(squares), row["block"].as_py()),
                "pivot": np.arange(len(squares), dtype=np.int32),
                "least": lower_bounds,
                "most": (distances + search_radii).max(axis=0),
            }
        ).filter(lower_bounds <= radii)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, in float64 if all sums fit in 53 bits, else in Python ints."""
    if _squared_norms(queries).max() * _squared_norms(vectors).max() < 2.0**104:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    products = queries.astype(object) @ vectors.astype(object).T
    return products.clip(_LOWEST, _HIGHEST).astype(np.int64)


def _scan_shards(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        query_idx, vec_ids, scores = _search_annuli(row, pivots.value, k, skip_own_id)
        yield pa.record_batch(
            {
                "block": np.full(len(query_idx), row["block"].as_py()),
                "query": query_idx.astype(np.int32),
                "query_id": row["query_ids"].values.take(query_idx),
                "vec_id": vec_ids,
                "score": scores,
            }
        )


def _search_annuli(
    row: pa.StructScalar, pivots: np.ndarray, k: int, skip_own_id: bool
) -> np.ndarray:
    """Return a block's top-k matches in a shard as three rows: query indices, ids and scores."""
    query_ids, queries = _deserialize_vectors(
        row["query_ids"], row["queries"], pivots.shape[1]
    )
    ids, vectors = _deserialize_vectors(row["ids"], row["vectors"], pivots.shape[1])
    pivot_idx, inner, outer, squares, stops = map(
        np.asarray, row["annuli"].values.flatten()
    )
    distances = _pivot_distances(queries, pivots[pivot_idx])
    squared_gaps = np.maximum(inner - distances, distances - outer).clip(0) ** 2

    thresholds = _score_thresholds(row)
    top_k = np.empty((3, 0), np.int64)
    for i in np.argsort(squared_gaps.mean(axis=0) - squares):
        squared_radii = _squared_search_radius(
            queries, thresholds, squares[[i]], pivots[pivot_idx[[i]]]
        )
        active = np.flatnonzero(squared_gaps[:, [i]] <= squared_radii)
        if not len(active):
            continue
        annulus = slice(stops[i - 1] if i else 0, stops[i])
        scores = _inner_products(queries[active], vectors[annulus])
        is_candidate = scores >= thresholds[active, None]
        if skip_own_id:
            is_candidate &= query_ids[active, None] != ids[annulus]
        query_idx, vector_idx = np.nonzero(is_candidate)
        top_k = np.concatenate(
            [
                top_k,
                [active[query_idx], ids[annulus][vector_idx], scores[is_candidate]],
            ],
            axis=1,
        )
        top_k = top_k[:, np.lexsort([top_k[1], ~top_k[2], top_k[0]])]
        rank = np.arange(top_k.shape[1]) - top_k[0].searchsorted(top_k[0])
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k = top_k[:, rank < k]
    return top_k
