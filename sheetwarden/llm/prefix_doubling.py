"""Suffix array construction over many symbol sequences, by prefix doubling in the DataFrame API.

A suffix's `rank` is the number of suffixes that sort before it, so equal suffixes share a rank and
the gap to the next rank is their count. Each iteration doubles the prefix length used for ranking
(Manber and Myers, "Suffix arrays: a new method for on-line string searches", 1993). A rank is final
once the prefix covers the whole suffix, so finished sequences are excluded from later iterations.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sheetwarden.llm.frames import checkpoint
from sheetwarden.operators.skew import lookup_join
from sheetwarden.sources.workspace import release_materialized


def rank_suffixes(symbols_df: DataFrame) -> DataFrame:
    """Rank the suffixes of sequences given as rows of `seq`, consecutive `pos` and any `symbol`.

    A symbol that occurs only once cannot be part of a repeat. Its row is dropped, and it terminates
    the preceding suffixes like the end of a sequence. Other rows keep their extra columns and get:

    - `symbol`, encoded as an integer, and `previous`, the preceding symbol or null.
    - `remaining`: the length of the suffix.
    - `rank`, and `split`: a power of two, or 0. The longest common prefix with the suffixes of the
      previous rank is at least `split` and less than `2 * split` symbols long.
    """
    n_buckets = math.isqrt(symbols_df.count()) + 1
    initial = checkpoint(_rank_by_first_symbol(symbols_df, n_buckets))
    state = initial.select("seq", "pos", "remaining", "length", "rank", "split")
    max_length = state.agg(F.max("length")).first()[0] or 0

    checkpoints = [initial]
    finished = []
    prefix_len = 1
    while prefix_len < max_length:
        next_rank = F.when(
            F.col("remaining") > prefix_len,
            F.lead("rank", prefix_len).over(_sequence_window()),
        )
        paired = checkpoint(state.withColumn("next", next_rank))
        pair_counts = (
            paired.where(F.col("remaining") >= prefix_len)
            .groupBy("rank", "next")
            .count()
        )
        bucket = F.coalesce(F.floor(F.col("next") / n_buckets), F.lit(-1))
        rank_offsets = (
            _with_pair_offsets(pair_counts, bucket)
            .where("offset > 0")
            .hint("shuffle_hash")
        )
        state = (
            lookup_join(
                paired.where(F.col("length") >= prefix_len),
                rank_offsets,
                ["rank", "next"],
            )
            .withColumn(
                "split",
                F.when(F.isnull("offset"), F.col("split")).otherwise(prefix_len),
            )
            .withColumn("rank", F.col("rank") + F.zeroifnull("offset"))
            .drop("next", "offset")
        )
        checkpoints.append(paired)
        finished.append(paired.where(F.col("length") < prefix_len).drop("next"))
        prefix_len *= 2

    ranked = functools.reduce(DataFrame.unionByName, finished, state).drop(
        "remaining", "length"
    )
    unranked = initial.drop("length", "rank", "split")
    suffixes = checkpoint(unranked.join(ranked.hint("shuffle_hash"), ["seq", "pos"]))
    release_materialized(*checkpoints)
    return suffixes


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Build the longest common prefix (LCP) array from the output of `rank_suffixes`.

    Returns one row per `rank`, with its `symbol`. `common` is the LCP length with the previous
    rank. `longest_repeat` is the length of the longest prefix shared with any other suffix. `seq`
    and `pos` locate the rank's first occurrence.
    """
    occurrence = F.struct("seq", "pos", "previous")
    ranks = checkpoint(
        suffixes.groupBy("rank", "symbol", "split", "remaining").agg(
            F.count("*").alias("count"),
            F.min(occurrence).alias("first"),
            F.max(occurrence).alias("last"),
        )
    )
    predecessors = ranks.select(
        (F.col("rank") + F.col("count")).alias("rank"),
        F.col("rank").alias("above"),
        "last",
    )
    adjacent_pairs = (
        ranks.where("split > 0")
        .select("rank", "split", "first")
        .join(predecessors, "rank")
    )
    lcp_df = checkpoint(_compute_adjacent_lcp(adjacent_pairs, suffixes))

    next_lcp_df = lcp_df.select(
        F.col("above").alias("rank"), F.col("common").alias("common_below")
    )
    duplicate_length = F.when(F.col("count") > 1, F.col("remaining"))
    return (
        ranks.join(lcp_df, "rank", "left")
        .join(next_lcp_df, "rank", "left")
        .withColumn(
            "longest_repeat", F.greatest("common", "common_below", duplicate_length)
        )
        .withColumn("common", F.zeroifnull("common"))
        .select("rank", "symbol", "common", "longest_repeat", "first.seq", "first.pos")
    )


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("seq").orderBy("pos")


def _rank_by_first_symbol(symbols_df: DataFrame, n_buckets: int) -> DataFrame:
    counts = (
        symbols_df.groupBy(F.col("symbol").alias("next")).count().where("count > 1")
    )
    offsets = _with_pair_offsets(
        counts.withColumn("rank", F.lit(0)), F.pmod(F.xxhash64("next"), n_buckets)
    )
    symbol_ranks = offsets.select(
        F.col("next").alias("symbol"), F.col("offset").alias("rank")
    )

    pos, seq_window = F.col("pos"), _sequence_window()
    run_window = Window.partitionBy("seq", "stretch")
    is_consecutive = F.lag(pos).over(seq_window) == pos - 1
    return (
        lookup_join(symbols_df, symbol_ranks.hint("shuffle_hash"), ["symbol"], "inner")
        .withColumns(
            {
                "symbol": F.col("rank"),
                "previous": F.when(is_consecutive, F.lag("rank").over(seq_window)),
                "stretch": pos - F.row_number().over(seq_window),
                "split": F.lit(0),
            }
        )
        .withColumn("remaining", F.max(pos).over(run_window) - pos + 1)
        .withColumn("length", F.count("*").over(run_window))
        .drop("stretch")
    )


def _with_pair_offsets(pair_counts: DataFrame, bucket: Column) -> DataFrame:
    """Compute `offset` per (`rank`, `next`): the exclusive prefix sum of `count` within the rank.

    A skewed rank can have many `next` values, so the sum runs in two stages: within buckets, then
    over the bucket totals. With about sqrt(row count) buckets, both window partitions stay small.
    """

    def exclusive_prefix_sum(partition_cols: list[str], order_col: str) -> Column:
        preceding = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum("count").over(preceding))

    bucketed = pair_counts.withColumn("slice", bucket)
    bucket_totals = bucketed.groupBy("rank", "slice").agg(F.sum("count").alias("count"))
    bucket_offsets = bucket_totals.select(
        "rank", "slice", exclusive_prefix_sum(["rank"], "slice").alias("carried")
    )
    return (
        bucketed.withColumn("offset", exclusive_prefix_sum(["rank", "slice"], "next"))
        .join(bucket_offsets.where("carried > 0"), ["rank", "slice"], "left")
        .select(
            "rank", "next", (F.col("offset") + F.zeroifnull("carried")).alias("offset")
        )
    )


def _compute_adjacent_lcp(adjacent_pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute `common`, the LCP length of each rank's `first` suffix and the previous rank's `last`.

    If the same symbol precedes both suffixes, the LCP is reducible: the suffixes starting one
    position earlier are also adjacent, and their match ends at the same position. Only irreducible
    pairs are compared symbol by symbol, which is O(n log n) in the worst case (Karkkainen, Manzini
    and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    is_reducible = F.coalesce(
        F.col("first.previous") == F.col("last.previous"), F.lit(False)
    )
    steps = F.explode(F.sequence("split", 2 * F.col("split") - 1))
    comparisons = adjacent_pairs.where(~is_reducible).withColumn("step", steps)
    for side in ("first", "last"):
        join_keys = {
            "seq": F.col(f"{side}.seq"),
            "pos": F.col(f"{side}.pos") + F.col("step"),
        }
        symbols = suffixes.select("seq", "pos", F.col("symbol").alias(f"{side}_symbol"))
        comparisons = lookup_join(
            comparisons, symbols, list(join_keys), computed=join_keys
        )

    mismatch_step = F.when(
        F.col("first_symbol") == F.col("last_symbol"), None
    ).otherwise(F.col("step"))
    key_cols = ["rank", "above", "first.seq", "first.pos"]
    irreducible_lcp = comparisons.groupBy(*key_cols).agg(
        F.min(mismatch_step).alias("common")
    )
    all_pairs = irreducible_lcp.unionByName(
        adjacent_pairs.where(is_reducible).select(*key_cols), True
    )
    match_end = F.last(F.col("pos") + F.col("common"), ignorenulls=True).over(
        _sequence_window()
    )
    return all_pairs.select("rank", "above", (match_end - F.col("pos")).alias("common"))
