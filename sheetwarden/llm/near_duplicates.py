"""Near-duplicate detection using bottom-k MinHash sketches.

1. Sketch each document as the `k` smallest hashes of its shingles, using a single hash function.
   Documents with identical shingle sets are collapsed into one representative.
2. Prefix filtering: index each document under its rarest sketch values, using just enough of them
   that any two sketches similar enough for step 4 share a posting list. This keeps boilerplate out
   of the index.
3. Group similar documents into blocks of bounded size. A tile holds the documents from a pair of
   blocks that share a posting list, so document pairs are never shuffled.
4. Within a tile, estimate each candidate pair's similarity from its union sketch, then verify it
   with the exact Jaccard similarity. Pairs that are already connected are skipped.

Steps 3 and 4 run twice. The first pass compares each block only with itself and the first block of
each posting list, which connects most of a cluster of any size at linear cost. The second pass
covers all tiles that still have unconnected candidate pairs. Posting lists are never truncated.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.analytics.components import find_component_roots
from sheetwarden.llm.batches import (
    Words,
    chain_hashes,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_words,
    to_struct_array,
    count_values,
    count_codes_by_text,
    text_udf,
)
from sheetwarden.llm.frames import (
    checkpoint,
    distinct_texts,
    document_key,
    document_sort_key,
    text_of,
)
from sheetwarden.operators.skew import lookup_join, with_running_aggregates
from sheetwarden.sources.workspace import release_materialized

_SKETCH_TYPE = "struct<n_shingles: bigint, digest: binary, sketch: array<bigint>>"
# Minimum size a document counts for in a block, which also caps the documents per block.
_DOCUMENT_BYTES = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their shingles is at least `percent`.

    A shingle is `shingle_words` consecutive words, or all words of a shorter text. Words are split
    on ASCII whitespace, and A-Z is lowercased. There are no false positives. With sketches of
    `sketch_size` values, the false negative probability is at most `miss_chance`, and zero for
    pairs of short texts.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not (
            0 < self.percent <= 100 and 0 < self.sketch_size <= 1000
        ):
            raise ValueError(
                "needs shingle_words from 1, percent 1 to 100, sketch_size 1 to 1000"
            )

    @property
    def max_unshared(self) -> int:
        """Maximum unshared values in a matching pair's union sketch, as a binomial quantile."""
        size = self.sketch_size
        threshold = self.percent / 100
        tail_prob = 0.0
        for count in range(size, 0, -1):
            tail_prob += (
                math.comb(size, count)
                * (1 - threshold) ** count
                * threshold ** (size - count)
            )
            if tail_prob > self.miss_chance:
                return count
        return 0

    def max_difference(self, n_shingles: Column | np.ndarray) -> Column | np.ndarray:
        """Return the maximum symmetric difference of a matching pair if either has `n_shingles`."""
        return n_shingles * (100 - self.percent) / self.percent


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Assign each row to a near-duplicate cluster, returning only `doc_id` and these columns:

    - `n_shingles`: the number of distinct shingles in the full text. Null or blank texts have none
      and never match.
    - `component_id`: the smallest `doc_id` in the row's connected component, including its own;
      null if all are null.
    - `kept`: whether `doc_id` equals `component_id`.
    - `key`, `survivor`: the `document_key`, and whether it is the one to retain. `survivor` differs
      from `kept` only when different texts in a cluster share its smallest id.

    Duplicate rows get identical results. `block_bytes` controls task size and does not affect the
    result. Empty input gives empty output. Each task needs memory of about 50 times the size of the
    longest text.
    """
    members, probes = _build_inverted_index(docs, similarity)
    candidates = members.select("node", "key").join(probes, "node")
    texts = checkpoint(
        distinct_texts(docs)
        .join(candidates, "key")
        .select("node", "probes", "text", F.octet_length("text").alias("bytes"))
    )

    nodes = texts.drop("text")
    tiles = _build_tiles(
        nodes.withColumn("label", F.col("node")), _first_entries, block_bytes
    )
    roots = find_component_roots(_links(tiles, texts, similarity))
    labelled = nodes.join(roots, "node", "left").withColumn(
        "label", F.coalesce("parent", "node")
    )
    tiles = _build_tiles(labelled.drop("parent"), _minority_entries, block_bytes)
    roots = find_component_roots(roots.union(_links(tiles, texts, similarity)))

    with_roots = lookup_join(members, roots.withColumnRenamed("node", "head"), ["head"])
    clustered = with_roots.withColumn("group", F.coalesce("parent", "head", "node"))
    survivor_keys = clustered.groupBy("group").agg(
        F.min(document_sort_key(F.col("key")))["key"].alias("first")
    )
    return lookup_join(clustered, survivor_keys, ["group"], "inner").select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
        "key",
        (F.col("key") == F.col("first")).alias("survivor"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster, unchanged.

    Documents without words are always kept. Rows with the same `doc_id` and text count as one
    document and are deduplicated deterministically.
    """
    survivors = find_near_duplicates(docs, similarity).where("survivor").select("key")
    rows = docs.select(document_key().alias("key"), F.struct("*").alias("doc"))
    tie_breaker = F.col("doc").withField("text", F.isnull("doc.text")).cast("string")
    deduplicated = rows.groupBy("key").agg(F.min_by("doc", tie_breaker).alias("doc"))
    return deduplicated.join(survivors.distinct(), "key", "left_semi").select("doc.*")


def _build_inverted_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return `(members, probes)`.

    `members` gives each row a `node` id and a `head`, the representative node for its shingle set.
    `probes` lists the sketch values that each representative is indexed under.
    """
    sketch_udf = text_udf(
        functools.partial(_compute_sketches, similarity=similarity), _SKETCH_TYPE
    )
    rows = checkpoint(
        docs.select(
            document_key().alias("key"), sketch_udf(text_of()).alias("sketched")
        ).select("key", "sketched.*", F.monotonically_increasing_id().alias("node"))
    )
    representatives = (
        rows.where("n_shingles > 0").groupBy("digest").agg(F.min("node").alias("head"))
    )
    members = checkpoint(
        lookup_join(rows.drop("sketch"), representatives, ["digest"]).drop("digest")
    )

    deduplicated = rows.join(members.where("node = head"), "node", "left_semi")
    postings = deduplicated.select(
        "node", "n_shingles", F.explode("sketch").alias("value")
    )
    shared_values = checkpoint(postings.groupBy("value").count().where("count > 1"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "value")))["value"]
    max_mismatches = F.least(
        F.floor(similarity.max_difference(F.col("n_shingles"))),
        F.lit(similarity.max_unshared),
    )
    # Values unique to one sketch are the rarest. They count toward the prefix but are not indexed.
    n_singletons = F.least("n_shingles", F.lit(similarity.sketch_size)) - F.count("*")
    probes = checkpoint(
        lookup_join(postings, shared_values, ["value"], "inner")
        .groupBy("node", "n_shingles")
        .agg(
            rarest_first.alias("values"),
            (max_mismatches + 1 - n_singletons).cast("int").alias("needed"),
        )
        .where("needed > 0")
        .select("node", F.slice("values", 1, F.col("needed")).alias("probes"))
    )
    release_materialized(rows, shared_values)
    return members, probes


def _build_tiles(
    nodes: DataFrame, select_pivots: Callable[[DataFrame], DataFrame], block_bytes: int
) -> DataFrame:
    """Assign nodes to tiles. Nodes with the same `label` are already known to be connected.

    An entry is the part of a posting list that falls in one block. It is paired with itself and
    with the list's pivot entries, unless all nodes involved have the same label.
    """
    with_min_probe = nodes.withColumn("home", F.array_min("probes"))
    weight = F.greatest("bytes", F.lit(_DOCUMENT_BYTES))
    running_totals = with_running_aggregates(
        with_min_probe, [], ["home", "label", "node"], {"before": weight}
    )
    block = F.floor(F.col("before") / block_bytes).alias("block")
    node_blocks = checkpoint(running_totals.select("node", "label", "probes", block))

    only_label = F.when(F.min("label") == F.max("label"), F.min("label"))
    entries = checkpoint(
        node_blocks.withColumn("value", F.explode("probes"))
        .groupBy("value", "block")
        .agg(
            F.sort_array(F.collect_list("node")).alias("nodes"),
            only_label.alias("only_label"),
        )
    )
    pivots = select_pivots(entries).select(
        "value", F.struct("block", "nodes", "only_label").alias("lead")
    )
    is_connected = F.coalesce(
        F.col("only_label") == F.col("lead.only_label"), F.lit(False)
    )
    cross_block = (
        lookup_join(entries, pivots, ["value"], "inner")
        .where((F.col("block") != F.col("lead.block")) & ~is_connected)
        .select(
            F.sort_array(F.array("block", "lead.block")),
            F.concat("nodes", "lead.nodes"),
        )
    )
    within_block = entries.where("only_label IS NULL").select(
        F.array("block").alias("tile"), "nodes"
    )
    nodes_by_tile = (
        within_block.union(cross_block)
        .groupBy("tile")
        .agg(F.collect_set("nodes").alias("nodes"))
    )
    assignments = nodes_by_tile.select(
        "tile", F.explode(F.array_distinct(F.flatten("nodes"))).alias("node")
    )
    return lookup_join(assignments, node_blocks.drop("probes"), ["node"], "inner")


def _first_entries(entries: DataFrame) -> DataFrame:
    first_entry = F.min(F.struct("block", "nodes", "only_label")).alias("first")
    posting_lists = entries.groupBy("value").agg(
        first_entry, F.count("*").alias("blocks")
    )
    return posting_lists.where("blocks > 1").select("value", "first.*")


def _minority_entries(entries: DataFrame) -> DataFrame:
    """Select entries with any node outside their posting list's most common label.

    Every pair of entries with unconnected nodes includes at least one such entry.
    """
    posting_lists = entries.groupBy("value").agg(
        F.mode("only_label", deterministic=True).alias("commonest"),
        F.count("*").alias("blocks"),
    )
    matches_mode = F.coalesce(F.col("only_label") == F.col("commonest"), F.lit(False))
    return lookup_join(
        entries, posting_lists.where("blocks > 1"), ["value"], "inner"
    ).where(~matches_mode)


def _links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return _connect_tile_components(tile, similarity)

    tile_texts = lookup_join(tiles, texts.drop("bytes"), ["node"], "inner")
    return tile_texts.groupBy("tile").applyInArrow(
        verify_tile, "node bigint, parent bigint"
    )


def _build_shingles(
    words: Words, width: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return per-text shingle offsets and one array of word codes per position in the shingle.

    A text shorter than `width` has one shingle, padded with the first out-of-vocabulary code.
    """
    sizes = np.diff(words.offsets)
    pad_lengths = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    padded_codes = np.insert(
        words.codes, np.repeat(words.offsets[1:], pad_lengths), len(words.vocabulary)
    )
    counts = np.maximum(sizes + pad_lengths - width + 1, 0)
    starts = concat_ranges(lengths_to_offsets(sizes + pad_lengths)[:-1], counts)
    return lengths_to_offsets(counts), (
        padded_codes[starts + position] for position in range(width)
    )


def _hashed_shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    word_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))
    offsets, columns = _build_shingles(words, width)
    hashes = functools.reduce(chain_hashes, (word_hashes[column] for column in columns))
    return [
        count_values(text_hashes)[0]
        for text_hashes in np.split(hashes.view(np.int64), offsets[1:-1])
    ]


def _exact_shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as collision-free integer ids."""

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return pc.dictionary_encode(
            left.astype(np.int64) << 32 | right
        ).indices.to_numpy()

    offsets, columns = _build_shingles(words, width)
    text_indices, shingle_ids, _ = count_codes_by_text(
        functools.reduce(encode_pairs, columns), offsets
    )
    return np.split(
        shingle_ids, text_indices.searchsorted(np.arange(1, len(offsets) - 1))
    )


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    hash_sets = _hashed_shingle_sets(split_words(texts), similarity.shingle_words)
    sketches = [hashes[: similarity.sketch_size] for hashes in hash_sets]
    return to_struct_array(
        n_shingles=pa.array(map(len, hash_sets), pa.int64()),
        digest=pa.array(map(xxhash.xxh3_128_digest, hash_sets), pa.binary()),
        sketch=to_list_array(
            np.concatenate(sketches), lengths_to_offsets(list(map(len, sketches)))
        ),
    )


def _connect_tile_components(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Map each non-root label to the smallest label in its connected component within the tile."""
    words = split_words(tile["text"].combine_chunks())
    shingle_sets = _exact_shingle_sets(words, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = _SketchMatrix(
        _hashed_shingle_sets(words, similarity.shingle_words), similarity.sketch_size
    )
    max_mismatches = np.minimum(
        similarity.max_difference(sizes), similarity.max_unshared
    )

    blocks = tile["block"].to_numpy()
    labels = tile["label"].to_numpy()
    candidate_pairs = np.triu(_find_candidate_pairs(tile["probes"].combine_chunks()), 1)
    if blocks.min() < blocks.max():
        candidate_pairs &= blocks[:, None] != blocks
    roots = labels.copy()
    shingle_mask = np.zeros(len(words.codes) + 2, bool)
    for i, is_candidate in enumerate(candidate_pairs):
        candidates = np.flatnonzero(is_candidate & (roots != roots[i]))
        if not len(candidates):
            continue
        shingle_mask[shingle_sets[i]] = True
        passes_filter = sketches.unshared(i, candidates) <= np.minimum(
            max_mismatches[i], max_mismatches[candidates]
        )
        for j in candidates[passes_filter]:
            if roots[j] != roots[i]:
                n_shared = np.count_nonzero(shingle_mask[shingle_sets[j]])
                if 100 * n_shared >= similarity.percent * (
                    sizes[i] + sizes[j] - n_shared
                ):
                    min_root, max_root = sorted((roots[i], roots[j]))
                    roots[roots == max_root] = min_root
        shingle_mask[shingle_sets[i]] = False
    return pa.table({"node": labels, "parent": roots}).filter(labels != roots)


def _find_candidate_pairs(probes: pa.Array) -> np.ndarray:
    """Return a boolean matrix of documents that share a posting list, using one bitset per list."""
    offsets = probes.offsets.to_numpy() - probes.offsets[0].as_py()
    doc_indices = offsets_to_parent_indices(offsets)
    values = probes.flatten().dictionary_encode()
    value_ids = values.indices.to_numpy()
    posting_bitsets = np.zeros((len(values.dictionary), len(probes) // 8 + 1), np.uint8)
    np.bitwise_or.at(
        posting_bitsets,
        (value_ids, doc_indices >> 3),
        (128 >> (doc_indices & 7)).astype(np.uint8),
    )
    candidate_bitsets = np.bitwise_or.reduceat(posting_bitsets[value_ids], offsets[:-1])
    return np.unpackbits(candidate_bitsets, axis=1, count=len(probes)).astype(bool)


class _SketchMatrix:
    """Sketches stored as rows of dense value ranks, padded with an unused sentinel rank."""

    def __init__(self, hash_sets: list[np.ndarray], size: int) -> None:
        self._lengths = np.array([min(len(hashes), size) for hashes in hash_sets])
        sketch_values = np.concatenate([hashes[:size] for hashes in hash_sets])
        self._ranks = np.full((len(hash_sets), size), len(sketch_values))
        valid_mask = np.arange(size) < self._lengths[:, None]
        self._ranks[valid_mask] = np.unique(sketch_values, return_inverse=True)[1]

    def unshared(self, index: int, others: np.ndarray) -> np.ndarray:
        """Count the unshared values in the union sketch of row `index` with each of `others`."""
        ranks = self._ranks[index, : self._lengths[index]]
        other_ranks = self._ranks[others]
        size = other_ranks.shape[1]
        insertion_points = ranks.searchsorted(other_ranks)
        is_shared = ranks.take(insertion_points, mode="clip") == other_ranks
        union_positions = (
            np.arange(size) + insertion_points - (is_shared.cumsum(axis=1) - 1)
        )
        union_sizes = np.minimum(
            len(ranks) + self._lengths[others] - is_shared.sum(axis=1), size
        )
        return union_sizes - (is_shared & (union_positions < size)).sum(axis=1)
