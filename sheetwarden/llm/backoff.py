"""Score documents with a stupid backoff n-gram model, implemented as joins on count tables.

A word's score is the count of its n-gram divided by the count of that n-gram's context. For an
unseen n-gram, it is a fixed factor times the score with one less word of context (Brants et al.,
"Large Language Models in Machine Translation", 2007).

For each order, the corpus is exploded into n-grams, identified by 64-bit hashes. These are
partitioned by hash, aggregated into a per-partition count table, and joined to it. The counts are
then shuffled back and aggregated per document. No table is pruned, collected or broadcast.

Documents are processed in blocks of a few megabytes. Each block pre-aggregates its n-grams, so even
the most frequent n-gram contributes only one value per block. The shuffle carries one row of arrays
per block and partition, and the join returns only the counts, in the same order. Because frequent
n-grams occur in every block, counts are tree-aggregated over salt groups ("teams"), so that no
single task reads from all blocks.

To score several corpora against one training corpus, call `count_ngrams` once and reuse the result.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetwarden.llm.batches import (
    chain_hashes,
    iter_chunk_slices,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    split_words,
    count_values,
)
from sheetwarden.llm.frames import checkpoint, text_of
from sheetwarden.sources.folders import Folder
from sheetwarden.sources.workspace import release_materialized

_ORDER_FILE = "_order"
_COUNTS_SCHEMA = "length int, ngram bigint, count bigint"
_EXPLODED_SCHEMA = "part int, block bigint, ngrams array<bigint>, counts array<int>"
_SUMMED_SCHEMA = "part int, block bigint, ngrams array<bigint>, counts array<bigint>"
_JOINED_SCHEMA = "part int, block bigint, counts array<bigint>"
_SCORES_SCHEMA = (
    "doc_id bigint, n_words bigint, log10_score double, matched array<bigint>"
)


@dataclass(frozen=True)
class NgramCounts:
    """Corpus counts for all n-grams of up to `order` words.

    `table` has one row per n-gram, with columns `length` (in words), `ngram` (see `ngram_id`) and
    `count`.
    """

    table: DataFrame
    order: int

    def __add__(self, other: NgramCounts) -> NgramCounts:
        """Merge the counts of two corpora, up to the lower of their orders."""
        order = min(self.order, other.order)
        combined_df = self.table.unionByName(other.table).where(
            F.col("length") <= order
        )
        return NgramCounts(_sum_counts(combined_df), order)

    def save(self, path: str) -> None:
        """Write the table to a new directory as Parquet, partitioned by `length`."""
        self.table.write.partitionBy("length").parquet(path)
        Folder(self.table.sparkSession, path).write_text(_ORDER_FILE, str(self.order))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramCounts:
        """Load counts written by `save`."""
        if not (order := Folder(spark, path).read_text(_ORDER_FILE)):
            raise FileNotFoundError(f"no complete n-gram counts under {path}")
        table = spark.read.schema(_COUNTS_SCHEMA).parquet(path)
        return cls(table.select("length", "ngram", "count"), int(order))


def ngram_id(phrase: str) -> int:
    """Return the hash that identifies a phrase of one or more words in `NgramCounts`."""
    words = split_words(pa.array([phrase]))
    if not len(words.codes):
        raise ValueError("an n-gram has at least one word")
    word_hashes = hash_strings(words.vocabulary)[words.codes].reshape(-1, 1)
    return functools.reduce(chain_hashes, word_hashes).view(np.int64).item()


def count_ngrams(
    docs: DataFrame, order: int = 3, block_bytes: int = 1 << 22
) -> NgramCounts:
    """Count the n-grams in each row's full `text`, tokenized as in `score_documents`.

    Null and blank texts have no n-grams, and duplicate rows are counted separately. Empty input
    produces an empty count table.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    blocks = _tokenize_into_blocks(
        docs.select(F.lit(0).alias("doc_id"), "text"), block_bytes
    )
    pairs = F.inline(F.arrays_zip("ngrams", "counts")).alias("ngram", "count")
    block_count_dfs = (
        _explode_blocks(blocks, length, parts=1).select(
            F.lit(length).alias("length"), pairs
        )
        for length in range(1, order + 1)
    )
    tables = [checkpoint(_sum_counts(counts_df)) for counts_df in block_count_dfs]
    release_materialized(blocks)
    return NgramCounts(functools.reduce(DataFrame.union, tables), order)


def score_documents(
    docs: DataFrame,
    training: DataFrame | NgramCounts | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 1 << 22,
    partition_words: int = 1 << 20,
    team_blocks: int = 1 << 16,
) -> DataFrame:
    """Score each row's full `text` against a `training` corpus or its precomputed `NgramCounts`.

    Without `training`, scoring is leave-one-out over `docs`, since a text would otherwise match
    all of its own n-grams. Duplicate rows still contribute to each other's counts.

    Texts are split on ASCII whitespace, with A to Z lowercased. The first words of a text use the
    context available. An out-of-vocabulary word backs off once more, to a count of one. The result
    has one row per input row, even for null or duplicate `doc_id` values, and only these columns:

    - `doc_id`, `n_words`, and `log10_score`, the sum of the per-word log scores.
    - `matched`: the number of unknown words, then of words matched at length 1, 2, ... `order`.
    - `perplexity`: `10 ** -(log10_score / n_words)`.

    A null or blank text has no words, a score of 0 and a null perplexity. Empty input produces an
    empty result. `block_bytes`, `partition_words` and `team_blocks` control task size and do not
    affect the result. Texts are never split across blocks, so a block can exceed `block_bytes`.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    if team_blocks < 2:
        raise ValueError("team_blocks must be at least 2")
    if isinstance(training, NgramCounts) and training.order < order:
        raise ValueError(
            f"counts of order {training.order} cannot score at order {order}"
        )
    blocks = _tokenize_into_blocks(docs, block_bytes)
    leave_one_out = training is None
    n_doc_words, n_doc_blocks = n_train_words, n_train_blocks = _count_words_and_blocks(
        blocks
    )
    if isinstance(training, NgramCounts):
        n_train_words = (
            training.table.where("length = 1")
            .agg(F.zeroifnull(F.sum("count")))
            .first()[0]
        )
        get_train_counts = functools.partial(_partition_counts, training.table)
    elif not leave_one_out:
        train_blocks = _tokenize_into_blocks(
            training.select(F.lit(0).alias("doc_id"), "text"), block_bytes
        )
        n_train_words, n_train_blocks = _count_words_and_blocks(train_blocks)
        get_train_counts = functools.partial(_explode_blocks, train_blocks)
    parts = max(n_train_words, n_doc_words) // partition_words + 1
    n_blocks = max(n_train_blocks, n_doc_blocks)

    def look_up_counts(length: int) -> DataFrame:
        query_df = _explode_blocks(blocks, length, parts)
        # When a corpus is scored against itself, both sides of the join reuse one shuffle.
        train_df = query_df if leave_one_out else get_train_counts(length, parts)
        counts_df = checkpoint(
            _join_ngram_counts(
                query_df, train_df, n_blocks, team_blocks, _JOINED_SCHEMA
            )
        )
        return counts_df.withColumn("length", F.lit(length))

    # Process one order at a time so that only one large shuffle is on disk at once.
    count_dfs = [look_up_counts(length) for length in range(order, 0, -1)]

    def sum_per_document(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, order, backoff, n_train_words, leave_one_out)

    counts_by_block = functools.reduce(DataFrame.union, count_dfs).groupBy("block")
    scores_df = (
        blocks.groupBy("block")
        .cogroup(counts_by_block)
        .applyInArrow(sum_per_document, _SCORES_SCHEMA)
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _tokenize_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize documents once into blocks, checkpointed to keep block IDs stable across retries."""

    def pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _serialize_block(batch[chunk])
                for chunk in iter_chunk_slices(batch["text"], block_bytes)
            )

    texts_df = docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text"))
    blocks_df = texts_df.mapInArrow(pack_words, "n_words bigint, words binary")
    return checkpoint(blocks_df.withColumn("block", F.monotonically_increasing_id()))


def _count_words_and_blocks(blocks: DataFrame) -> tuple[int, int]:
    """Return the total word count and the number of blocks."""
    return tuple(blocks.agg(F.zeroifnull(F.sum("n_words")), F.count("*")).first())


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("length", "ngram").agg(F.sum("count").alias("count"))


def _partition_counts(table: DataFrame, length: int, parts: int) -> DataFrame:
    """Reshape a count table to match `_explode_blocks`, treating each record batch as a block."""

    def split_by_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ngrams, counts = (column.to_numpy() for column in batch.columns)
            sort_idx = ngrams.view(np.uint64).argsort()
            yield _split_by_hash_range(
                ngrams[0], ngrams.view(np.uint64)[sort_idx], counts[sort_idx], parts
            )

    counts_df = table.where(F.col("length") == length).select("ngram", "count")
    return counts_df.mapInArrow(split_by_hash, _SUMMED_SCHEMA)


def _explode_blocks(blocks: DataFrame, length: int, parts: int) -> DataFrame:
    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(
                batch["block"].to_pylist(), batch["words"], strict=True
            ):
                yield _explode_block(
                    block_id, _deserialize_block(payload), length, parts
                )

    return blocks.mapInArrow(explode_ngrams, _EXPLODED_SCHEMA)


def _join_ngram_counts(
    query_df: DataFrame, seen: DataFrame, n_blocks: int, team_blocks: int, schema: str
) -> DataFrame:
    """Join each row of `query_df` to the total counts of its n-grams in `seen`.

    If `n_blocks` exceeds `team_blocks`, blocks are salted into groups. Each group aggregates its
    n-grams and is joined recursively as a single block. The result is then used as the count table
    for the blocks in that group.
    """
    keys, output_cols = ["part"], StructType.fromDDL(schema).names
    if (n_salts := -(-n_blocks // team_blocks)) > 1:
        keys, salt = ["part", "team"], F.pmod(F.xxhash64("block"), n_salts)

        def sum_by_salt(df: DataFrame) -> DataFrame:
            return (
                df.withColumn("team", salt)
                .groupBy(*keys)
                .applyInArrow(_sum_salt_group, _SUMMED_SCHEMA)
            )

        query_agg_df = sum_by_salt(query_df)
        seen_agg_df = query_agg_df if seen is query_df else sum_by_salt(seen)
        totals_df = _join_ngram_counts(
            query_agg_df, seen_agg_df, n_salts, team_blocks, _SUMMED_SCHEMA
        )
        query_df, seen = query_df.withColumn("team", salt), totals_df.withColumnRenamed(
            "block", "team"
        )

    def join_to_count_table(left: pa.Table, right: pa.Table) -> pa.Table:
        return _join_partition_totals(left, right).select(output_cols)

    grouped = [df.toDF(*df.columns).groupBy(*keys) for df in (query_df, seen)]
    return grouped[0].cogroup(grouped[1]).applyInArrow(join_to_count_table, schema)


def _serialize_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"])
    columns = {"doc_id": docs["doc_id"], **words._asdict()}
    row = pa.record_batch(
        {name: to_list_array(arr, [0, len(arr)]) for name, arr in columns.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, row.schema, options=options) as stream:
        stream.write(row)
    return pa.record_batch(
        {"n_words": [len(words.codes)], "words": [sink.getvalue().to_pybytes()]}
    )


def _deserialize_block(payload: pa.Scalar) -> dict[str, pa.Array]:
    row = pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
    return {name: row[name].flatten() for name in row.schema.names}


def _iter_ngram_hashes(
    words: dict[str, pa.Array], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and hashes of the n-grams of each length up to `order`."""
    offsets = words["offsets"].to_numpy()
    word_hashes = hashes = hash_strings(words["vocabulary"])[words["codes"].to_numpy()]
    pos_in_doc = np.arange(len(word_hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    for context_len in range(order):
        if context_len:
            hashes = chain_hashes(np.roll(hashes, 1), word_hashes)
        ends = np.flatnonzero(pos_in_doc >= context_len)
        yield ends, hashes[ends]


def _explode_block(
    block_id: int, words: dict[str, pa.Array], length: int, parts: int
) -> pa.RecordBatch:
    *_, (_, hashes) = _iter_ngram_hashes(words, length)
    ngrams, counts = count_values(hashes)
    return _split_by_hash_range(block_id, ngrams, counts.astype(np.int32), parts)


def _split_by_hash_range(
    block_id: int, ngrams: np.ndarray, counts: np.ndarray, parts: int
) -> pa.RecordBatch:
    """Split a block's `ngrams` (sorted ascending) and `counts` into one row per hash range."""
    partition_ids = (
        (ngrams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    ).astype(np.int32)
    offsets = run_offsets(partition_ids)
    return pa.record_batch(
        {
            "part": partition_ids[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block_id),
            "ngrams": to_list_array(ngrams.view(np.int64), offsets),
            "counts": to_list_array(counts, offsets),
        }
    )


def _build_count_table(seen: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams in `seen` and their total counts."""
    ngrams = pc.list_flatten(seen["ngrams"]).to_numpy()
    sort_idx = ngrams.argsort(kind="stable")
    offsets = run_offsets(ngrams[sort_idx])
    totals = np.diff(
        lengths_to_offsets(pc.list_flatten(seen["counts"]).to_numpy()[sort_idx])[
            offsets
        ]
    )
    return ngrams[sort_idx[offsets[:-1]]], totals


def _sum_salt_group(members: pa.Table) -> pa.Table:
    ngrams, counts = (
        to_list_array(arr, [0, len(arr)]) for arr in _build_count_table(members)
    )
    group_key = (
        members.select(["part", "team"]).slice(0, 1).rename_columns(["part", "block"])
    )
    return group_key.append_column("ngrams", ngrams).append_column("counts", counts)


def _join_partition_totals(exploded: pa.Table, seen: pa.Table) -> pa.Table:
    """Left join `exploded` to the n-gram totals of `seen` within one hash partition."""
    seen_ngrams, totals = _build_count_table(seen)
    query_ngrams = pc.list_flatten(exploded["ngrams"]).to_numpy()
    positions = seen_ngrams.searchsorted(query_ngrams)
    counts = np.append(totals, 0)[positions] * (
        np.append(seen_ngrams, 0)[positions] == query_ngrams
    )
    row_offsets = lengths_to_offsets(
        pc.list_value_length(exploded["ngrams"]).to_numpy()
    )
    return exploded.drop_columns("counts").append_column(
        "counts", to_list_array(counts, row_offsets)
    )


def _score_block(
    block: pa.Table,
    joined: pa.Table,
    order: int,
    backoff: float,
    n_train_words: int,
    leave_one_out: bool,
) -> pa.Table:
    words = _deserialize_block(block["words"][0])
    offsets = words["offsets"].to_numpy()
    doc_idx = offsets_to_parent_indices(offsets)
    doc_lengths = np.diff(offsets)
    context_counts = np.maximum(n_train_words - doc_lengths * leave_one_out, 1)[doc_idx]
    scores = -np.log10(context_counts)
    match_lengths = np.zeros(len(doc_idx), np.int64)
    for length, (ends, hashes) in enumerate(_iter_ngram_hashes(words, order), 1):
        partition_totals = joined.filter(pc.field("length") == length).sort_by("part")[
            "counts"
        ]
        totals = pc.list_flatten(partition_totals).to_numpy()
        counts = np.zeros(len(doc_idx), np.int64)
        counts[ends] = _expand_totals(totals, hashes, doc_idx[ends], leave_one_out)
        scores[ends] += math.log10(backoff)
        found = np.flatnonzero((counts > 0) & (context_counts > 0))
        scores[found], match_lengths[found] = (
            np.log10(counts[found] / context_counts[found]),
            length,
        )
        context_counts = np.roll(counts, 1)

    match_counts = np.bincount(
        doc_idx * (order + 1) + match_lengths, minlength=len(doc_lengths) * (order + 1)
    )
    return pa.table(
        {
            "doc_id": words["doc_id"],
            "n_words": doc_lengths,
            "log10_score": np.bincount(doc_idx, scores, len(doc_lengths)).astype(float),
            "matched": to_list_array(
                match_counts, np.arange(len(doc_lengths) + 1) * (order + 1)
            ),
        }
    )


def _expand_totals(
    totals: np.ndarray, hashes: np.ndarray, doc_idx: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Map `totals`, given in hash order, back to each n-gram occurrence.

    With `leave_one_out`, subtract the n-gram's count within the same document.
    """
    sort_idx = hashes.argsort(kind="stable")
    sorted_hashes = hashes[sort_idx]
    counts = np.repeat(totals, np.diff(run_offsets(sorted_hashes)))
    if leave_one_out:
        in_doc_counts = np.diff(run_offsets(sorted_hashes, doc_idx[sort_idx]))
        counts -= np.repeat(in_doc_counts, in_doc_counts)
    result = np.empty_like(counts)
    result[sort_idx] = counts
    return result
