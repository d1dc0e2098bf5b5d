"""Exact BM25 search by sequential reads of impact-sorted posting lists.

The index is partitioned by document into shards of bounded size and is built without a shuffle, so
common terms cause no skew. Within a shard, a term's postings are sorted by score contribution.

A query scans its posting lists in order, with no random access (the NRA algorithm of Fagin, Lotem
and Naor, "Optimal aggregation algorithms for middleware", 2001). A document's partial score is a
lower bound, and the next impacts in its other lists give an upper bound. A list is scanned only
while some remaining candidate has not been seen in it, so scanning stops as soon as the top-k
documents, ties and scores are all final.

Shards are searched in waves, and the top results are merged after each. A query's current `k`-th
score is the threshold for the next wave, where a shard stops early once no document can reach it.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import functools
import itertools
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwarden.llm.batches import (
    ASCII_LOWER,
    to_byte_buffer,
    iter_chunk_slices,
    to_list_array,
    concat_ranges,
    run_offsets,
    split_words,
    count_codes_by_text,
    text_udf,
)
from sheetwarden.llm.frames import checkpoint, text_of
from sheetwarden.operators.skew import repartition_across_cores, lookup_join
from sheetwarden.sources.folders import Folder

_SPACE = ord(" ")
_TERM_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters + string.digits else _SPACE
    for byte in range(256)
).translate(ASCII_LOWER)
# Terms are never empty, so the empty string marks the row that holds a shard's document ids.
_DIRECTORY_TERM = ""
_POSTINGS_SCHEMA = """shard bigint, term string, df bigint, docs array<int>, impacts array<int>,
    doc_ids array<bigint>"""
_HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"
_DOC_COUNT_FILE = "_documents"

# Each posting is packed into one integer sort key: term, inverted impact, document index.
_DOC_BITS, _IMPACT_BITS = 16, 20
_MAX_IMPACT = (1 << _IMPACT_BITS) - 1
# A shard is flushed once it reaches this many documents. Its last chunk adds at most 8,192.
_MAX_SHARD_DOCS = 1 << _DOC_BITS - 1
_FIRST_READ = 64
# Each wave multiplies the total number of shards searched by 2^3.
_WAVE_BITS = 3
# Estimated overhead in bytes per query term, used to size query blocks and broadcasts.
_TERM_OVERHEAD = 32
_MAX_BROADCAST_BYTES = 1 << 24


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order.

    Let `N` be the number of documents with terms, `L` their total term count, `df` a term's
    document frequency, and `tf` its frequency in a document of `n` terms. The term contributes
    `weight * impact` to that document's score, where

        weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
        norm   = 100 - b_percent + b_percent * n * N // L
        impact = 10 ** 9 * tf // (1000 * tf + k1_tenths * norm)
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("needs k1_tenths from 0, and b_percent from 0 to 100")


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index that can be saved and reused. `documents` counts the documents with terms.

    `lists` has one row per `shard` and `term`, with the matching `docs`, their count `df` and their
    `impacts` in descending order. `docs` are indices into `doc_ids` in the shard's empty-term row.
    """

    lists: DataFrame
    documents: int

    def save(self, path: str) -> None:
        """Write the index to a new folder, with the document count last as a completion marker."""
        self.lists.write.parquet(path, compression="zstd")
        Folder(self.lists.sparkSession, path).write_text(
            _DOC_COUNT_FILE, str(self.documents)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LexicalIndex:
        """Load an index written by `save`."""
        if not (doc_count := Folder(spark, path).read_text(_DOC_COUNT_FILE)):
            raise FileNotFoundError(f"no complete index under {path}")
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path), int(doc_count))


class Ranking(NamedTuple):
    """A query's top documents in one shard, their scores, and the number of postings read."""

    docs: np.ndarray
    scores: np.ndarray
    postings_read: int


class _PostingsChunk(NamedTuple):
    """A chunk of documents, with each posting's document index, term code and term frequency."""

    doc_ids: pa.Array
    sizes: np.ndarray
    vocabulary: pa.Array
    owners: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def index_documents(
    docs: DataFrame, scoring: Bm25 = Bm25(), shard_postings: int = 1 << 20
) -> LexicalIndex:
    """Build an inverted index of all terms in `text`. `shard_postings` does not affect results.

    Null or empty texts have no terms and never match. Duplicate rows and rows with a null `doc_id`
    are indexed as separate documents. A task needs memory of about 100 bytes times
    `shard_postings`, plus 20 times the size of the longest text.
    """
    lengths_df = docs.select(text_udf(_count_terms, "bigint")(text_of()).alias("size"))
    doc_count, term_count = lengths_df.agg(
        F.count_if(F.col("size") > 0), F.sum("size")
    ).first()
    build_shard = functools.partial(
        _build_shard_index, scoring=scoring, documents=doc_count, terms=term_count or 1
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Bit-reverse the partition id so that a shard id range is spread across tasks and files.
        first_shard = int(f"{TaskContext.get().partitionId():031b}"[::-1], 2) << 32
        for shard, chunks in enumerate(
            _group_into_shards(batches, shard_postings), first_shard
        ):
            yield build_shard(shard, chunks)

    texts_df = docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text"))
    return LexicalIndex(
        checkpoint(texts_df.mapInArrow(build_shards, _POSTINGS_SCHEMA)), doc_count
    )


def search_index(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    query_id: str = "query_id",
    block_bytes: int = 1 << 20,
    waves: int = 2,
) -> DataFrame:
    """Return the top `k` documents with a positive score for each query's full `text`.

    The output columns are `query_id`, `rank` (1-based), `doc_id` and `score`. Ties are broken by
    ascending `doc_id`, nulls last. Repeated query terms count once, and queries are deduplicated
    by id and text. A null or empty query, or an empty index, returns no results.

    Queries are joined to shards in blocks of about `block_bytes` of terms, so their number is not
    limited. Only the first of the `waves` runs without a score threshold, and each additional wave
    shrinks that first wave by a factor of eight. Neither setting affects results.
    """
    if min(k, waves) < 1:
        raise ValueError("k and waves must be at least 1")
    terms = text_udf(_distinct_terms, "array<string>")("text").alias("terms")
    distinct_df = queries.select(
        F.col(query_id).alias("id"), text_of().alias("text")
    ).distinct()
    query_key = F.monotonically_increasing_id().alias("query")
    keyed_queries_df = checkpoint(distinct_df.select("id", terms, query_key))
    query_terms_df = keyed_queries_df.select(
        "query", F.explode(F.array_append("terms", _DIRECTORY_TERM)).alias("term")
    )
    query_bytes = (
        query_terms_df.agg(F.sum(F.octet_length("term") + _TERM_OVERHEAD)).first()[0]
        or 0
    )

    def join_on_term(lists: DataFrame, terms_df: DataFrame, how: str) -> DataFrame:
        can_broadcast = query_bytes <= _MAX_BROADCAST_BYTES
        return lookup_join(
            lists, F.broadcast(terms_df) if can_broadcast else terms_df, ["term"], how
        )

    weight = F.floor(
        1000 * F.ln(F.lit(2.0 * index.documents + 2) / (2 * F.sum("df") + 1))
    )
    by_term = join_on_term(
        index.lists, query_terms_df.select("term").distinct(), "left_semi"
    ).groupBy("term")
    weights_df = by_term.agg(weight.alias("weight"))
    weighted_terms_df = checkpoint(
        lookup_join(query_terms_df, weights_df, ["term"], "inner")
    )
    block = F.pmod(F.xxhash64("query"), F.lit(query_bytes // block_bytes + 1)).alias(
        "block"
    )
    term_queries = F.collect_list(
        F.struct("query", F.zeroifnull("floor").alias("floor"))
    )
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )

    def search_shard(lists: pa.Table) -> pa.Table:
        return _search_shard(lists, k)

    top_k_df = queries.sparkSession.range(0).selectExpr(
        "id query", "id doc_id", "id score", "0 rank"
    )
    for in_wave in _wave_predicates(waves):
        thresholds_df = top_k_df.where(F.col("rank") == k).select(
            "query", F.col("score").alias("floor")
        )
        by_block = weighted_terms_df.join(thresholds_df, "query", "left").groupBy(
            block, "term", "weight"
        )
        matched_df = join_on_term(
            index.lists.where(in_wave),
            by_block.agg(term_queries.alias("askers")),
            "inner",
        )
        tasks_df = repartition_across_cores(
            matched_df.withColumn("task", F.array("block", "shard")), "task"
        )
        hits_df = (
            tasks_df.groupBy("task")
            .applyInArrow(search_shard, _HITS_SCHEMA)
            .union(top_k_df.drop("rank"))
        )
        ranked_df = hits_df.withColumn("rank", F.row_number().over(rank_window))
        top_k_df = checkpoint(ranked_df.where(F.col("rank") <= k))
    result_df = top_k_df.join(keyed_queries_df.select("query", "id"), "query")
    return result_df.select(F.col("id").alias(query_id), "rank", "doc_id", "score")


def top_k_with_early_termination(
    docs: np.ndarray,
    contributions: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    doc_count: int,
    k: int,
    floor: int = 0,
) -> Ranking:
    """Return the top `k` documents by summed `contributions` over the given posting lists.

    Each list spans `starts` to `stops` and is sorted by descending contribution. Ties go to the
    smaller document index. Documents scoring below `floor` are excluded.
    """
    lower_bounds = np.zeros(doc_count, np.int64)
    is_candidate = np.ones(doc_count, bool)
    cursors = starts.copy()
    active_lists = np.arange(len(starts))
    batch_size = _FIRST_READ
    seen_docs = seen_lists = top_docs = np.empty(0, np.int64)
    while len(active_lists):
        read_counts = np.minimum(
            stops[active_lists] - cursors[active_lists], batch_size
        )
        positions = concat_ranges(cursors[active_lists], read_counts)
        cursors[active_lists] += read_counts
        np.add.at(lower_bounds, docs[positions], contributions[positions])
        seen_docs = np.concatenate([seen_docs, docs[positions]])
        seen_lists = np.concatenate([seen_lists, np.repeat(active_lists, read_counts)])

        next_contributions = np.where(
            cursors < stops, contributions.take(cursors, mode="clip"), 0
        )
        upper_bounds = lower_bounds + next_contributions.sum()
        np.subtract.at(upper_bounds, seen_docs, next_contributions[seen_lists])
        is_candidate &= upper_bounds >= floor
        top_docs = _top_k(
            np.flatnonzero(is_candidate & (lower_bounds > 0)), lower_bounds, k
        )
        kth_score, kth_doc = (
            (lower_bounds[top_docs[-1]], top_docs[-1])
            if len(top_docs) == k
            else (0, -1)
        )
        is_candidate[: kth_doc + 1] &= upper_bounds[: kth_doc + 1] >= kth_score
        is_candidate[kth_doc + 1 :] &= upper_bounds[kth_doc + 1 :] > kth_score

        keep_mask = is_candidate[seen_docs]
        seen_docs = seen_docs[keep_mask]
        seen_lists = seen_lists[keep_mask]
        has_unseen = np.bincount(seen_lists, minlength=len(starts)) < np.count_nonzero(
            is_candidate
        )
        active_lists = np.flatnonzero(has_unseen & (next_contributions > 0))
        batch_size = 2 * batch_size
    return Ranking(top_docs, lower_bounds[top_docs], int((cursors - starts).sum()))


def _wave_predicates(count: int) -> list[Column]:
    """Return a shard id range predicate per wave, so that scans can skip other waves' files."""
    upper_bounds = [
        (1 << 63) - 1 >> _WAVE_BITS * waves_left
        for waves_left in reversed(range(count))
    ]
    return [
        F.col("shard").between(low + 1, high)
        for low, high in itertools.pairwise([-1, *upper_bounds])
    ]


def _top_k(candidates: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    if len(candidates) > k:
        candidates = candidates[
            scores[candidates] >= np.partition(scores[candidates], -k)[-k]
        ]
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _search_shard(lists: pa.Table, k: int) -> pa.Table:
    doc_ids = pc.list_flatten(lists["doc_ids"])
    lengths = lists["df"].to_numpy()
    stops = lengths.cumsum()
    docs = pc.list_flatten(lists["docs"]).to_numpy().astype(np.int64)
    weights = lists["weight"].to_numpy().repeat(lengths)
    contributions = pc.list_flatten(lists["impacts"]).to_numpy() * weights

    term_queries = lists["askers"].combine_chunks()
    queries, thresholds = (
        field.to_numpy() for field in term_queries.flatten().flatten()
    )
    rows, order = term_queries.value_parent_indices().to_numpy(), np.argsort(
        queries, kind="stable"
    )
    order = order[lengths[rows[order]] > 0]
    query_offsets = run_offsets(queries[order])

    def rank_query(indices: np.ndarray) -> Ranking:
        term_rows = rows[indices]
        threshold = thresholds[indices].max(initial=0)
        starts = stops[term_rows] - lengths[term_rows]
        return top_k_with_early_termination(
            docs, contributions, starts, stops[term_rows], len(doc_ids), k, threshold
        )

    rankings = [rank_query(indices) for indices in np.split(order, query_offsets[1:-1])]
    hit_counts = [len(ranking.docs) for ranking in rankings]
    return pa.table(
        {
            "query": np.repeat(queries[order[query_offsets[:-1]]], hit_counts),
            "doc_id": doc_ids.take(
                np.concatenate([ranking.docs for ranking in rankings])
            ),
            "score": np.concatenate([ranking.scores for ranking in rankings]),
        }
    )


def _count_terms(texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    in_term = (
        np.frombuffer(data.tobytes().translate(_TERM_TRANSLATION), np.uint8) != _SPACE
    )
    prev_in_term = np.concatenate([[False], in_term])
    prev_in_term[offsets] = False
    return pa.array(
        np.diff(np.flatnonzero(in_term & ~prev_in_term[:-1]).searchsorted(offsets))
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = split_words(texts, _TERM_TRANSLATION)
    text_indices, codes, _ = count_codes_by_text(words.codes, words.offsets)
    terms = words.vocabulary.take(codes).cast(pa.string())
    return to_list_array(terms, text_indices.searchsorted(np.arange(len(texts) + 1)))


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_postings: int
) -> Iterator[list[_PostingsChunk]]:
    chunks, doc_count, posting_count = [], 0, 0
    for batch in batches:
        for chunk_slice in iter_chunk_slices(
            batch["text"], min(2 * shard_postings, 1 << 21)
        ):
            words = split_words(batch["text"][chunk_slice], _TERM_TRANSLATION)
            doc_lengths = np.diff(words.offsets)
            postings = count_codes_by_text(words.codes, words.offsets)
            chunk = _PostingsChunk(
                batch["doc_id"][chunk_slice], doc_lengths, words.vocabulary, *postings
            )
            chunks.append(chunk)
            doc_count = doc_count + len(chunk.sizes)
            posting_count = posting_count + len(chunk.codes)
            if posting_count >= shard_postings or doc_count >= _MAX_SHARD_DOCS:
                yield chunks
                chunks, doc_count, posting_count = [], 0, 0
    if chunks:
        yield chunks


def _build_shard_index(
    shard: int, chunks: list[_PostingsChunk], scoring: Bm25, documents: int, terms: int
) -> pa.RecordBatch:
    """Build a shard's rows: a directory row of sorted document ids, then one row per term."""
    doc_ids = pa.concat_arrays([chunk.doc_ids for chunk in chunks])
    id_order = pc.sort_indices(doc_ids).to_numpy()
    doc_indices = np.argsort(id_order)
    vocabulary = pa.concat_arrays(
        [chunk.vocabulary for chunk in chunks]
    ).dictionary_encode()
    term_ids = vocabulary.indices.to_numpy().astype(np.int64)
    b = scoring.b_percent

    keys = []
    for chunk in chunks:
        # Use Python integers, since the product overflows 64 bits on a large corpus.
        norms = np.array(
            [100 - b + b * size * documents // terms for size in chunk.sizes.tolist()]
        )
        denominators = 1000 * chunk.counts + scoring.k1_tenths * norms[chunk.owners]
        inverted_impacts = _MAX_IMPACT - 10**9 * chunk.counts // denominators
        key = (
            term_ids[chunk.codes] << _IMPACT_BITS | inverted_impacts
        ) << _DOC_BITS | doc_indices[chunk.owners]
        keys.append(key)
        term_ids = term_ids[len(chunk.vocabulary) :]
        doc_indices = doc_indices[len(chunk.sizes) :]
    postings = np.sort(np.concatenate(keys))

    codes = postings >> _IMPACT_BITS + _DOC_BITS
    offsets = np.append(0, run_offsets(codes))
    shard_terms = vocabulary.dictionary.take(codes[offsets[1:-1]]).cast(pa.string())
    impacts = _MAX_IMPACT - (postings >> _DOC_BITS & _MAX_IMPACT)
    return pa.record_batch(
        {
            "shard": np.full(len(offsets) - 1, shard),
            "term": pa.concat_arrays([pa.array([_DIRECTORY_TERM]), shard_terms]),
            "df": np.diff(offsets),
            "docs": to_list_array(
                (postings & (1 << _DOC_BITS) - 1).astype(np.int32), offsets
            ),
            "impacts": to_list_array(impacts.astype(np.int32), offsets),
            "doc_ids": to_list_array(
                doc_ids.take(id_order), (np.arange(len(offsets)) > 0) * len(doc_ids)
            ),
        }
    )
