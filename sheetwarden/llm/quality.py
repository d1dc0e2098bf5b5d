"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model, the probability that one document is preferred over another is the
sigmoid of the difference between their strengths. Strength is a weighted sum of features, so the
weights are fitted by minimising the logistic loss on each pair's feature differences. The features
are piecewise linear functions of statistics computed from the text alone. The corpus is then
thresholded at a quantile of its strengths.

Only the statistics of a bounded sample are collected to the driver. Scoring does not shuffle text.
"""

from __future__ import annotations

import functools
import math
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import struct_of
from sheetwarden.llm.batches import (
    Words,
    to_byte_buffer,
    chain_hashes,
    hash_strings,
    to_list_array,
    offsets_to_parent_indices,
    split_words,
    count_codes_by_text,
    text_udf,
    encode_nonempty_tokens,
)
from sheetwarden.llm.frames import checkpoint, text_of

# Each byte class and word pattern yields one statistic: the fraction of bytes or words matching it.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
)
_WORD_PATTERNS = (
    r"^\pL\p{Ll}*[.,;:!?]?$",
    r"^\p{Ll}{1,3}$",
    r"^\PL+$",
    r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    r"[.!?]$",
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + len(_WORD_PATTERNS) + 9

_KNOT_QUANTILES = (0, 0.05, 0.2, 0.4, 0.6, 0.8, 0.95, 1)
_PAIRS_PER_DOCUMENT = 4
_RIDGE_PENALTY = 1.0
# Strengths are clipped to this magnitude and binned at 1 / 100, which bounds the histogram size.
_MAX_STRENGTH, _BINS_PER_UNIT = 100.0, 100


class QualityModel(NamedTuple):
    """A linear spline model: knots per statistic, one weight per knot interval, and a bias."""

    knots: np.ndarray
    weights: np.ndarray
    bias: float = 0.0


def fit_preferences(pairs: DataFrame, max_pairs: int = 20_000) -> QualityModel:
    """Fit a model on a hash-based sample of at most `max_pairs` (`better`, `worse`) text pairs.

    The sampled documents have a mean strength of 0. With no pairs, every strength is 0.
    """
    sample = (
        pairs.select("better", "worse")
        .orderBy(F.xxhash64("better", "worse"))
        .limit(max_pairs)
    )
    table = sample.select(
        _statistics_column("better"), _statistics_column("worse")
    ).toArrow()
    better, worse = (_to_matrix(column) for column in table.columns)
    return _fit_pairwise_model(better, worse)


def fit_labels(
    docs: DataFrame, labels: DataFrame, max_per_label: int = 5_000
) -> QualityModel:
    """Fit a model on `labels` (`doc_id`, `quality`) by pairing positives (1) with negatives (0).

    At most `max_per_label` documents per class are sampled by hash. Null, non-binary and
    conflicting labels are ignored, as are labels for unknown documents. Strengths are calibrated to
    the log odds of label 1. If either class is missing, there are no pairs and every strength is 0.
    """
    valid_labels = checkpoint(
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_dfs = [valid_labels.where(F.col("label") == label) for label in (1, 0)]
    samples = [
        df.orderBy(F.xxhash64("doc_id")).limit(max_per_label) for df in class_dfs
    ]
    table = (
        docs.select("doc_id", "text")
        .join(F.broadcast(samples[0].union(samples[1])), "doc_id")
        .select("doc_id", "label", _statistics_column("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
    )
    positives, negatives = (
        _to_matrix(table.filter(pc.field("label") == label)["statistics"])
        for label in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return _fit_pairwise_model(positives[:0], negatives[:0])

    positives, negatives = (rows[np.lexsort(rows.T)] for rows in (positives, negatives))
    permute = np.random.default_rng(0).permutation
    n_pairs = _PAIRS_PER_DOCUMENT * max(len(positives), len(negatives))
    model = _fit_pairwise_model(
        positives[permute(n_pairs) % len(positives)],
        negatives[permute(n_pairs) % len(negatives)],
    )
    return _calibrate_model(
        model,
        positives,
        negatives,
        prior_odds=class_dfs[0].count() / class_dfs[1].count(),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    reject_share: float | None = None,
    pass_mark: float = 0.5,
    carry: Sequence[str] = ("*",),
    output: str = "quality",
) -> DataFrame:
    """Score every row, returning the `carry` columns and a struct column named `output`.

    The struct replaces any existing column of that name and has these fields:

    - `strength`: the raw model output for the whole text. Null text is scored as an empty string.
    - `score`: a value from 0 to 1 that increases with strength and is `pass_mark` at the threshold.
    - `passed`: whether the score is at least `pass_mark`.

    The threshold is the `reject_share` quantile of the strengths of all rows, including duplicates.
    `reject_share` defaults to the fraction of rows the model expects to have label 0. Rows tied at
    the threshold all pass or all fail, whichever is closer to that fraction; if both are equally
    close, they pass. Empty input gives empty output. Each task needs memory of about 30 times the
    size of the longest text.
    """
    strength_udf = text_udf(functools.partial(_score_texts, model=model), "double")
    scored_df = checkpoint(
        docs.select(
            F.struct(*carry).alias("doc"), strength_udf(text_of()).alias("strength")
        )
    )
    logit_offset = math.log(pass_mark / (1 - pass_mark)) - _select_threshold(
        scored_df, reject_share
    )
    score = 1 / (1 + F.exp(-(F.col("strength") + logit_offset)))
    result = struct_of(strength="strength", score=score, passed=score >= pass_mark)
    return scored_df.select(
        F.col("doc").withField(f"`{output}`", result).alias("doc")
    ).select("doc.*")


def _select_threshold(scored_df: DataFrame, reject_share: float | None) -> float:
    """Return the threshold closest to 0 (even odds) among those that reject the target fraction."""
    clipped = F.greatest(
        F.least("strength", F.lit(_MAX_STRENGTH)), F.lit(-_MAX_STRENGTH)
    )
    histogram = scored_df.groupBy(F.floor(clipped * _BINS_PER_UNIT)).count().collect()
    bins, counts = np.array(sorted(histogram), float).reshape(-1, 2).T
    lower_edges = bins / _BINS_PER_UNIT
    upper_edges = (bins + 1) / _BINS_PER_UNIT
    target_rejects = (
        counts @ _sigmoid(-lower_edges)
        if reject_share is None
        else counts.sum() * reject_share
    )
    cutoff_idx = np.abs(
        np.concatenate([[0], counts.cumsum()]) - target_rejects
    ).argmin()
    return float(
        np.clip(
            0,
            [-np.inf, *upper_edges][cutoff_idx],
            [*(lower_edges - 1e-9), np.inf][cutoff_idx],
        )
    )


def _fit_pairwise_model(better: np.ndarray, worse: np.ndarray) -> QualityModel:
    if not len(better):
        return QualityModel(np.zeros((_NUM_STATISTICS, 1)), np.empty(0))
    statistics = np.concatenate([better, worse])
    knots = np.quantile(statistics, _KNOT_QUANTILES, axis=0).T
    differences = _build_spline_features(better, knots) - _build_spline_features(
        worse, knots
    )
    model = QualityModel(
        knots, _fit_logistic(differences, np.ones(len(better)), _RIDGE_PENALTY)
    )
    return model._replace(bias=-float(_predict_strengths(statistics, model).mean()))


def _calibrate_model(
    model: QualityModel, positives: np.ndarray, negatives: np.ndarray, prior_odds: float
) -> QualityModel:
    """Apply Platt scaling, correcting for the sample's class ratio differing from `prior_odds`."""
    strengths = _predict_strengths(np.concatenate([positives, negatives]), model)
    targets = np.repeat(
        [1 - 1 / (len(positives) + 2), 1 / (len(negatives) + 2)],
        [len(positives), len(negatives)],
    )
    features = np.column_stack([strengths, np.ones(len(targets))])
    scale, offset = _fit_logistic(features, targets, ridge=1e-6)
    bias = (
        model.bias * scale
        + offset
        + math.log(prior_odds * len(negatives) / len(positives))
    )
    return QualityModel(model.knots, model.weights * scale, float(bias))


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + ridge * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-8:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _build_spline_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each statistic as its relative position in each knot interval, clipped to [0, 1]."""
    widths = np.diff(knots)
    features = (statistics[:, :, None] - knots[:, :-1]) / np.where(
        widths > 0, widths, np.inf
    )
    return features.clip(0, 1, out=features).reshape(len(statistics), widths.size)


def _predict_strengths(statistics: np.ndarray, model: QualityModel) -> np.ndarray:
    # Sum per row for determinism: a matrix product would round differently from batch to batch.
    return (_build_spline_features(statistics, model.knots) * model.weights).sum(
        axis=1
    ) + model.bias


def _score_texts(texts: pa.Array, model: QualityModel) -> pa.Array:
    return pa.array(_predict_strengths(_compute_statistics(texts), model))


def _statistics_column(text_col: str) -> Column:
    return text_udf(_compute_statistic_lists, "array<double>")(text_of(text_col)).alias(
        text_col
    )


def _compute_statistic_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        _compute_statistics(texts).ravel(), np.arange(len(texts) + 1) * _NUM_STATISTICS
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, _NUM_STATISTICS)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of length, byte, word, line and repetition statistics per text."""
    data, offsets = to_byte_buffer(texts)
    words = split_words(texts, None)
    lines = encode_nonempty_tokens(pc.split_pattern(texts, "\n"))
    n_bytes, n_words, n_lines = (
        np.diff(bounds) for bounds in (offsets, words.offsets, lines.offsets)
    )
    text_idx, _, counts = count_codes_by_text(words.codes, words.offsets)
    max_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_counts, text_idx, counts)
    return np.column_stack(
        [
            *(
                _flagged_fraction(_byte_mask(data, byte_class), offsets)
                for byte_class in _BYTE_CLASSES
            ),
            *(_matching_word_fraction(words, pattern) for pattern in _WORD_PATTERNS),
            np.log1p(n_words),
            np.log1p(n_bytes / np.maximum(n_words, 1)),
            np.log1p(n_words / np.maximum(n_lines, 1)),
            np.log1p(np.bincount(text_idx, minlength=len(texts)))
            / np.log1p(np.maximum(n_words, 1)),
            np.maximum(max_word_counts - 1, 0) / np.maximum(n_words, 1),
            _repeated_ngram_fraction(words, 2),
            _repeated_ngram_fraction(words, 5),
            _repeated_ngram_fraction(lines, 1),
            _matching_word_fraction(lines, r"""[.!?"']\s*$"""),
        ]
    )


def _byte_mask(data: np.ndarray, characters: str) -> np.ndarray:
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _flagged_fraction(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(flags).searchsorted(offsets)) / np.maximum(
        np.diff(offsets), 1
    )


def _matching_word_fraction(words: Words, pattern: str) -> np.ndarray:
    matches = pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
        zero_copy_only=False
    )
    return _flagged_fraction(matches[words.codes], words.offsets)


def _repeated_ngram_fraction(words: Words, n: int) -> np.ndarray:
    """Return the fraction of each text's n-grams that duplicate an earlier one in the same text."""
    text_idx = offsets_to_parent_indices(words.offsets)
    word_hashes = ngram_hashes = hash_strings(words.vocabulary)[words.codes]
    for step in range(1, n):
        ngram_hashes = chain_hashes(ngram_hashes[:-1], word_hashes[step:])
    starts = np.flatnonzero(text_idx[: len(ngram_hashes)] == text_idx[n - 1 :])
    offsets = starts.searchsorted(words.offsets)
    text_idx, _, counts = count_codes_by_text(
        ngram_hashes[starts].astype(np.uint32), offsets
    )
    return np.bincount(text_idx, counts - 1, len(offsets) - 1) / np.maximum(
        np.diff(offsets), 1
    )
