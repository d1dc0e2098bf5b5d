"""Mix data sources according to target weights.

Each source gets a word budget, which is first filled with as many full epochs as fit. The remainder
is filled by weighted sampling without replacement: each document gets an exponentially distributed
key divided by its quality weight, and the smallest keys are selected (Efraimidis and Spirakis,
"Weighted random sampling with a reservoir", 2006).

Only sizes and keys are sorted, in evenly sized partitions regardless of source size. This yields
one cutoff key per source, which is then compared with each document's key.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import first_match, struct_of
from sheetwarden.llm.batches import (
    to_byte_buffer,
    split_words,
    to_struct_array,
    count_codes_by_text,
    text_udf,
)
from sheetwarden.llm.frames import checkpoint, unique_column_name, text_of
from sheetwarden.operators.skew import lookup_join, with_running_aggregates

_MIN_QUALITY = 1e-6
_IS_DIGIT_OR_PUNCTUATION = np.isin(
    np.arange(256), list((string.digits + string.punctuation).encode())
)


@dataclass(frozen=True)
class Mixture:
    """Split a budget of `share` times the corpus word count across sources by `weights`.

    A mapping gives the weight of each source; unlisted sources are excluded. A sequence is assigned
    round-robin to the sources in code point order, with the null source last. Each source is capped
    at `max_epochs` times its word count, and the excess is redistributed to the others by weight.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (1.0,)
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    quality: Column | None = None,
    carry: Sequence[str] = ("*",),
    output: str = "mix",
) -> DataFrame:
    """Return the `carry` columns of every row, adding or replacing the struct column `output`:

    - `size`: the word count of the text, split on ASCII whitespace; 0 for null or empty text.
    - `source_size`, `target`: the total and target word counts of the row's source.
    - `copies`: how many times the row appears in the mix; 0 if its source has no words.

    Each source deviates from its target by at most half its longest document. `quality` is the
    row's sampling weight in the final, partial epoch; null, NaN and non-positive values get the
    minimum weight. It defaults to lexical diversity times the fraction of the text that is neither
    digits nor punctuation. Duplicate rows count as separate documents, and a null `source` is its
    own source. Sampling is deterministic: keys are derived from a hash of id, text and seed, with
    ties broken by a hash of the row's other columns. Empty input gives empty output. Each task
    needs memory of about 20 times the size of the longest text.
    """
    text_stats = text_udf(
        _compute_size_and_quality, "struct<size: bigint, quality: double>"
    )(text_of())
    weight = F.nanvl(
        text_stats["quality"] if quality is None else quality.cast("double"), F.lit(0.0)
    )
    random_bits = F.shiftrightunsigned(
        F.xxhash64("doc_id", text_of(), F.lit(mixture.seed)), 11
    )
    sampling_key = -F.log((random_bits + 1) / 2.0**53) / F.greatest(
        weight, F.lit(_MIN_QUALITY)
    )
    # Cast to string so the row can be hashed regardless of its column types.
    row_hash = F.xxhash64(
        F.struct("*").withField("text", F.isnull("text")).cast("string")
    )
    columns = (F.struct(*carry), "source", text_stats["size"], sampling_key, row_hash)
    keyed = docs.select(*columns).toDF("doc", "source", "size", "key", "row")
    tie_breaker = struct_of(others="row", number=F.monotonically_increasing_id())
    rows = checkpoint(keyed.withColumn("row", tie_breaker))
    cutoffs = _with_cutoffs(_compute_source_budgets(rows, mixture), rows.drop("doc"))
    is_sampled = F.coalesce(F.struct("key", "row") <= F.col("cutoff"), F.lit(False))
    copies = F.col("epochs") + is_sampled.cast("int")
    plan = struct_of(
        size="size", source_size="source_size", target="target", copies=copies
    )
    doc_with_plan = F.col("doc").withField(f"`{output}`", plan).alias("doc")
    return lookup_join(rows, cutoffs, ["source"]).select(doc_with_plan).select("doc.*")


def mix_sources(
    docs: DataFrame, mixture: Mixture, quality: Column | None = None
) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged as many times as `plan_mix` specifies."""
    plan_col = unique_column_name(docs, "mix")
    planned = plan_mix(docs, mixture, quality, output=plan_col)
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["copies"]))
    return planned.withColumn(plan_col, exploded_copies).drop(plan_col)


def _compute_source_budgets(rows: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's size, target and full epoch count, for any number of sources."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = checkpoint(_with_weights(sizes, mixture.weights))
    max_words = F.col("source_size") * float(mixture.max_epochs)
    target = F.least(
        max_words,
        F.col("weight") * _solve_words_per_weight(sources, max_words, mixture.share),
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _with_weights(sources: DataFrame, weights: Sequence[float] | Mapping) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            (F.col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
        )
        return sources.withColumn("weight", first_match(cases, 0.0))
    flagged = sources.withColumn("unnamed", F.isnull("source"))
    ranked = with_running_aggregates(
        flagged, [], ["unnamed", "source"], {"place": F.lit(1)}
    )
    weight_index = (F.col("place") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(w) for w in weights]), weight_index)
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, share: float
) -> float:
    """Solve for words per unit weight, redistributing capped sources' excess until convergence."""
    level = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * level
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, max_words).otherwise(0.0)
        )
        next_level_df = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        )
        previous_level = level
        level = next_level_df.first()[0] or 0.0
        if level <= previous_level:
            return previous_level


def _with_cutoffs(budgets: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each source's `cutoff`: the largest key that moves its running total closer to target."""
    running_totals = with_running_aggregates(
        rows, ["source"], ["key", "row"], {"before": F.col("size")}
    )
    remaining_budget = F.col("target") - F.col("epochs") * F.col("source_size")
    is_closer_to_target = F.col("before") + F.col("size") / 2 < remaining_budget
    sampled = lookup_join(running_totals, budgets, ["source"]).where(
        is_closer_to_target
    )
    cutoffs = sampled.groupBy("source").agg(
        F.max(F.struct("key", "row")).alias("cutoff")
    )
    return checkpoint(lookup_join(budgets, cutoffs, ["source"]))


def _compute_size_and_quality(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    sizes = np.diff(words.offsets)
    distinct_counts = np.bincount(
        count_codes_by_text(words.codes, words.offsets)[0], minlength=len(texts)
    )
    data, offsets = to_byte_buffer(texts)
    digit_punct_counts = np.diff(
        np.flatnonzero(_IS_DIGIT_OR_PUNCTUATION[data]).searchsorted(offsets)
    )
    # Use Herdan's C (log type-token ratio), which unlike the plain ratio barely drops with length.
    diversity = np.log1p(distinct_counts) / np.log1p(np.maximum(sizes, 1))
    return to_struct_array(
        size=sizes,
        quality=diversity * (1 - digit_punct_counts / np.maximum(np.diff(offsets), 1)),
    )
