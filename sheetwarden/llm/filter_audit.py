"""Audit how document filters overlap and what each one removes in every possible order.

The filters are evaluated once. Rows are numbered, and each corpus part stores, per range of row
numbers, a sorted posting list of the rows that fail each filter. What a filter removes depends
only on the set of preceding filters: it is its posting list minus the union of theirs. Unions and
differences are computed per range, and only their sizes are aggregated. Ranges are bounded in
size, so a part of any size is distributed across the cluster.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwarden.functions.columns import as_column
from sheetwarden.llm.batches import (
    to_byte_buffer,
    split_words,
    to_struct_array,
    count_codes_by_text,
    text_udf,
)
from sheetwarden.llm.frames import checkpoint, text_of
from sheetwarden.llm.galloping import galloping_merge
from sheetwarden.operators.skew import lookup_join

# The table of all filter permutations is broadcast. With 8 filters it has 322,560 small rows.
_MAX_FILTERS = 8
_IS_UPPERCASE = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_METRICS_TYPE = (
    "struct<words: bigint, distinct_words: bigint, capitals: bigint, symbols: bigint>"
)
_COUNTS_SCHEMA = "part string, earlier int, filter_no int, sizes array<bigint>"
_REMOVALS_SCHEMA = "part string, step int, number bigint"


@dataclass(frozen=True)
class PostingLists:
    """The result of `build_failure_postings`.

    Attributes:
        rows: Each row's `number` and `doc_id`.
        lists: One row per `part` and `range`, with its `documents` count. `failing` and `marked`
            hold the sorted row numbers for each of the `filters` and `marks` respectively.
    """

    rows: DataFrame
    lists: DataFrame
    filters: tuple[str, ...]
    marks: tuple[str, ...]


def compute_text_metrics(
    docs: DataFrame,
    carry: Sequence[str] = ("*",),
    symbols: str = "#$%&*|",
    output: str = "measures",
) -> DataFrame:
    """Return the `carry` columns of every row, plus a struct `output` of common filter metrics.

    - `words`, `distinct_words`: case-sensitive counts for the full text, split on ASCII whitespace.
    - `chars`, `capitals`, `symbols`: counts of code points, letters A to Z, and ASCII `symbols`.
    - `is_copy`: whether a row with a smaller `doc_id` has the same text, compared by SHA-256. Null
      ids are unordered, and rows with the same id and text are not flagged as copies of each other.

    Null text is treated as empty. Task memory is about 20 times the size of the longest text.
    """
    metrics_udf = text_udf(
        functools.partial(_compute_metrics, symbols=symbols.encode("ascii")),
        _METRICS_TYPE,
    )
    metrics_df = checkpoint(
        docs.select(
            F.struct(*carry).alias("doc"),
            "doc_id",
            F.unhex(F.sha2(text_of(), 256)).alias("digest"),
            F.char_length(text_of()).cast("bigint").alias("chars"),
            metrics_udf(text_of()).alias("measured"),
        )
    )
    digest_stats_df = metrics_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    )
    is_duplicate = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    metrics = (
        F.col("measured")
        .withField("chars", F.col("chars"))
        .withField("is_copy", is_duplicate)
    )
    joined_df = lookup_join(metrics_df, digest_stats_df.where("rows > 1"), ["digest"])
    doc_with_metrics = F.col("doc").withField(f"`{output}`", metrics).alias("doc")
    return joined_df.select(doc_with_metrics).select("doc.*")


def build_failure_postings(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: Column | str,
    marks: Mapping[str, Column] | None = None,
    range_rows: int = 1 << 16,
) -> PostingLists:
    """Build, for each `part`, posting lists of the rows matching each of the `filters` and `marks`.

    A filter is true for the rows that fail it. A mark flags rows whose removal is counted
    separately, such as those labelled good. A null predicate is treated as false, and a null part
    as the empty string. Rows with null or duplicate ids are counted like any others. `range_rows`
    controls task size and does not affect results.
    """
    if not 0 < len(filters) <= _MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {_MAX_FILTERS} filters, not {len(filters)}"
        )
    marks = marks or {}
    flagged_df = docs.select(
        "doc_id",
        F.coalesce(as_column(part).cast("string"), F.lit("")).alias("part"),
        F.array(*filters.values(), *marks.values()).alias("flags"),
    )
    # Checkpoint the row numbers: a rescan may be partitioned differently if executors change.
    numbered_df = checkpoint(
        flagged_df.withColumn("number", F.monotonically_increasing_id())
    )
    posting_lists = [
        F.sort_array(F.collect_list(F.when(F.col("flags")[i], F.col("number"))))
        for i in range(len(filters) + len(marks))
    ]
    postings_df = numbered_df.groupBy(
        "part", F.expr(f"number div {range_rows:d}").alias("range")
    ).agg(
        F.count("*").alias("documents"),
        F.array(*posting_lists[: len(filters)]).alias("failing"),
        F.array(*posting_lists[len(filters) :])
        .cast("array<array<bigint>>")
        .alias("marked"),
    )
    return PostingLists(
        numbered_df.select("number", "doc_id"),
        postings_df,
        tuple(filters),
        tuple(marks),
    )


def audit_filter_orders(postings: PostingLists, separator: str = "") -> DataFrame:
    """Return one row per `part`, `filter_order` (names joined by `separator`) and 1-based `step`.

    Each row has that step's `filter` and these document counts for the part, including zeros:

    - `kept`: remaining after the step. `removed`: removed by the step.
    - `redundant`: failing this filter, but removed by an earlier step.
    - `unique_fails`: failing this filter and no other.
    - `<mark>_lost`, for each mark: marked, and removed by the step.
    - `shapley`: this filter's removals summed over all orders. Dividing by the number of orders
      gives the filter's Shapley value, its average marginal contribution to removals.

    Empty input has no parts, so it produces no rows.
    """
    num_filters = len(postings.filters)
    lost_cols = [f"{mark}_lost" for mark in postings.marks]
    count_cols = ["kept", "removed", "redundant", *lost_cols]
    totals_df = (
        postings.lists.mapInArrow(_count_outcomes_by_range, _COUNTS_SCHEMA)
        .groupBy("part", "earlier", "filter_no")
        .agg(
            *(F.sum(F.col("sizes")[i]).alias(name) for i, name in enumerate(count_cols))
        )
    )
    # For each set size, the number of permutations in which exactly that set precedes a filter.
    weights = [
        math.factorial(size) * math.factorial(num_filters - 1 - size)
        for size in range(num_filters)
    ]
    num_earlier = F.bit_count("earlier")
    filter_window = Window.partitionBy("part", "filter_no")
    filter_stats = {
        "unique_fails": F.max(
            F.when(num_earlier == num_filters - 1, F.col("removed"))
        ).over(filter_window),
        "shapley": F.sum(F.col("removed") * F.get(F.lit(weights), num_earlier)).over(
            filter_window
        ),
    }
    steps_df = totals_df.sparkSession.createDataFrame(
        _enumerate_steps(postings.filters, separator)
    )
    audit_df = totals_df.withColumns(filter_stats).join(
        F.broadcast(steps_df), ["earlier", "filter_no"]
    )
    output_cols = [
        "part",
        "filter_order",
        "step",
        *count_cols[:3],
        "unique_fails",
        *lost_cols,
        "shapley",
        "filter",
    ]
    return audit_df.select(*(f"`{name}`" for name in output_cols))


def find_removed_documents(postings: PostingLists, order: Sequence[str]) -> DataFrame:
    """Return the rows the audit counts as `removed` when some or all filters run in `order`.

    Each row appears once, with its `doc_id`, `part`, and the `step` and `filter` that remove it.
    """
    if not order or len(set(order) & set(postings.filters)) < len(order):
        raise ValueError(f"an order names some of {postings.filters}, each once")
    filter_indices = [postings.filters.index(name) for name in order]

    def find_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, failing in zip(batch["part"], batch["failing"], strict=True):
                yield from _iter_removals(
                    part, [failing[i].values.to_numpy() for i in filter_indices]
                )

    removals_df = postings.lists.select("part", "failing").mapInArrow(
        find_removals, _REMOVALS_SCHEMA
    )
    filter_name = F.get(F.lit(list(order)), F.col("step") - 1).alias("filter")
    return removals_df.join(postings.rows, "number").select(
        "doc_id", "part", "step", filter_name
    )


def _iter_removals(
    part: pa.Scalar, failing: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    already_removed = np.empty(0, np.int64)
    for step, ids in enumerate(failing, 1):
        (merge,) = galloping_merge(already_removed, [ids])
        row_numbers = merge.difference()
        already_removed = merge.union()
        parts = pa.repeat(part, len(row_numbers))
        steps = np.full(len(row_numbers), step, np.int32)
        yield pa.record_batch({"part": parts, "step": steps, "number": row_numbers})


def _enumerate_steps(names: Sequence[str], separator: str) -> pa.Table:
    """List every step of every permutation, with the preceding filters as the bitmask `earlier`."""
    return pa.Table.from_pylist(
        [
            {
                "filter_order": separator.join(names[i] for i in order),
                "step": position + 1,
                "filter": names[filter_index],
                "filter_no": filter_index,
                "earlier": sum(1 << i for i in order[:position]),
            }
            for order in itertools.permutations(range(len(names)))
            for position, filter_index in enumerate(order)
        ],
        pa.schema(
            dict.fromkeys(("filter_order", "filter"), pa.string())
            | dict.fromkeys(("step", "filter_no", "earlier"), pa.int32())
        ),
    )


def _count_outcomes_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch[name] for name in ("part", "documents", "failing", "marked"))
        for part, documents, *posting_groups in zip(*columns, strict=True):
            failing, marked = (
                [ids.values.to_numpy() for ids in group] for group in posting_groups
            )
            outcomes = _count_filter_outcomes(documents.as_py(), failing, marked)
            earlier_masks, filter_indices, counts = zip(*outcomes, strict=True)
            yield pa.record_batch(
                {
                    "part": pa.repeat(part, len(counts)),
                    "earlier": pa.array(earlier_masks, pa.int32()),
                    "filter_no": pa.array(filter_indices, pa.int32()),
                    "sizes": pa.array(counts, pa.list_(pa.int64())),
                }
            )


def _count_filter_outcomes(
    documents: int, failing: list[np.ndarray], marked: list[np.ndarray]
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield kept, removed, redundant and lost counts per set of earlier filters and next filter."""
    unmarked_masks = [
        [merge.absent for merge in galloping_merge(ids, failing)] for ids in marked
    ]
    unions = {0: np.empty(0, np.int64)}
    for earlier_mask in range((1 << len(failing)) - 1):
        already_removed = unions.pop(earlier_mask)
        remaining_filters = [
            i for i in range(len(failing)) if not earlier_mask >> i & 1
        ]
        merges = galloping_merge(
            already_removed, [failing[i] for i in remaining_filters]
        )
        for filter_index, merge in zip(remaining_filters, merges, strict=True):
            if earlier_mask < 1 << filter_index:
                unions[earlier_mask | 1 << filter_index] = merge.union()
            num_removed = len(merge.difference())
            lost_counts = [
                np.count_nonzero(merge.absent & ~unmarked[filter_index])
                for unmarked in unmarked_masks
            ]
            num_kept = documents - len(already_removed) - num_removed
            yield earlier_mask, filter_index, [
                num_kept,
                num_removed,
                len(merge.ids) - num_removed,
                *lost_counts,
            ]


def _compute_metrics(texts: pa.Array, symbols: bytes) -> pa.Array:
    words, (data, offsets) = split_words(texts, spelling=None), to_byte_buffer(texts)
    text_indices = count_codes_by_text(words.codes, words.offsets)[0]

    def count_matching_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(byte_mask[data]).searchsorted(offsets))

    return to_struct_array(
        words=np.diff(words.offsets),
        distinct_words=np.bincount(text_indices, minlength=len(texts)),
        capitals=count_matching_bytes(_IS_UPPERCASE),
        symbols=count_matching_bytes(np.isin(np.arange(256), list(symbols))),
    )
